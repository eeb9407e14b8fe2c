"""Test payload, number and time parsing, and tokenization. All malformed payloads are synthetic."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at
from tillstream.functions.json_text import skeleton, with_json_fields
from tillstream.functions.numbers import amount, epoch_millis, quantity
from tillstream.functions.times import age_on, real_date, real_time_millis
from tillstream.functions.words import tokens
from tillstream.sources.topics import (
    DETAIL,
    MESSAGE_SCHEMA,
    ORDER,
    STARTUP,
    parse_messages,
)


def create_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def parse_json_field(spark, payloads):
    parsed_df = with_json_fields(
        create_text_df(spark, payloads), "text", ["a", "b"], "fields"
    )
    return parsed_df.selectExpr("text", "fields IS NOT NULL AS is_object", "fields.a")


def test_json_fields_preserve_original_formatting(spark):
    cases = {
        '{"a":"7"}': "7",
        '{"a":7}': "7",
        '{"a":12345678.90}': "12345678.90",
        '{"a":1e2,"b":1}': "1e2",
        '{"a":-0}': "-0",
        '{"a":123456789012345678901234567890}': "123456789012345678901234567890",
        '{"a":true}': "true",
        '{"a":null,"b":1.5}': None,
        '{"a":{"x": [1, 2.50, "}"]}}': '{"x": [1, 2.50, "}"]}',
        '{"a":1,"a":2.50}': "2.50",
        '{"a":2.50,"a":null}': None,
        '{"A":1,"x":{"a":2}}': None,
        '{"\\u0061":"\\u624b \\"q\\""}': '手 "q"',
        '{"a":"x:1.50,"}': "x:1.50,",
        '{"a":1,"_broken":"no","_end":"here"}': "1",
        ' \n{ "a" : 1.0 }\t': "1.0",
        "{}": None,
        '{"x":"' + '\\"y' * 100_000 + '","a":1.50}': "1.50",
        '{"a":1.5,"x":' + "[" * 50 + "]" * 50 + ',"a":2.5}': "2.5",
        '{"x":'
        + '[{"y":' * 50
        + '"]}"'
        + "}, 1]" * 50
        + ',"a":12345678.90}': "12345678.90",
        '{"a": '
        + "[ " * 500
        + "1.50"
        + "]" * 500
        + "\n}": "[ " * 500
        + "1.50"
        + "]" * 500,
    }
    assert_rows_equal(
        parse_json_field(spark, cases),
        [(payload, True, value) for payload, value in cases.items()],
    )


def test_rejects_payloads_that_are_not_a_single_valid_json_object(spark):
    payloads = [
        None,
        "",
        " ",
        "null",
        "42",
        '"a"',
        "[]",
        '[{"a":1}]',
        "{'a':1}",
        "{a:1}",
        '{"a":01}',
        '{"a":NaN}',
    ]
    payloads += [
        '{"a":1',
        '{"a":{"b":1.5}',
        '{"a":1,}',
        '{"a":1}x',
        '{"a":1}}',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
    ]
    payloads += [
        '{"a":1}]',
        '{"a":"\t"}',
        '{"a":1,"x":"\\q"}',
        '{"a":1,"x":[1,}',
        '{"a":1},{"_end":"here"}]',
    ]
    assert_rows_equal(
        parse_json_field(spark, payloads),
        [(payload, False, None) for payload in payloads],
    )


def generate_malformed_payloads():
    # Fuzz a synthetic payload with small random mutations.
    rng = random.Random(1)
    valid_payload = '{"b":[1,{"a":"]"}], "a":10.50,"c":"x\\"y}"}'
    payloads = set()
    for _ in range(1500):
        pos = rng.randrange(len(valid_payload) + 1)
        payloads.add(
            valid_payload[:pos]
            + rng.choice(["", *'{}[]",:\\ 0.e-a'])
            + valid_payload[pos + rng.choice([0, 1, 1, 5]) :]
        )
    return payloads


def test_parser_matches_json_module_on_fuzzed_payloads(spark):
    def get_expected_row(payload):
        try:
            value = json.loads(payload, parse_int=str, parse_float=str)
        except ValueError:
            value = None
        return (
            (payload, True, value.get("a"))
            if isinstance(value, dict)
            else (payload, False, None)
        )

    assert_rows_equal(
        parse_json_field(spark, generate_malformed_payloads()),
        map(get_expected_row, generate_malformed_payloads()),
    )


def test_skeleton_preserves_payload_structure_and_syntax_errors(spark):
    def describe_fields(payload):
        try:
            return {
                name: (type(value), value == "")
                for name, value in json.loads(payload).items()
            }
        except (ValueError, AttributeError):
            return None

    valid_payload = '{"mid": "d7","ts":1710,"uid":""}'
    skeletons = dict(
        create_text_df(spark, [valid_payload, *generate_malformed_payloads()])
        .select("text", skeleton("text"))
        .collect()
    )
    assert skeletons[valid_payload] == '{"mid": "1","ts":1,"uid":""}'
    assert list(map(describe_fields, skeletons.values())) == list(
        map(describe_fields, skeletons)
    )


@pytest.mark.parametrize(
    "topic, reasons",
    [
        (
            STARTUP,
            {
                None: "empty",
                "": "empty",
                " ": "not_object",
                '{"mid":"","ts":"x"}': "missing_key",
            },
        ),
        (
            STARTUP,
            {
                '{"mid":1,"ts":"0"}': None,
                '{"mid":1,"ts":1.0}': "bad_time",
                '{"mid":1}': "bad_time",
            },
        ),
        (
            ORDER,
            {
                '{"id":1,"create_time":"2024-02-29 00:00:00"}': None,
                '{"id":1,"create_time":""}': "bad_time",
            },
        ),
        (
            DETAIL,
            {
                '{"id":1}': "missing_key",
                '{"id":1,"order_id":2,"order_price":"n/a"}': None,
            },
        ),
    ],
)
def test_invalid_message_gets_first_matching_rejection_reason(spark, topic, reasons):
    messages_df = spark.createDataFrame(
        [(1, None, at(0), payload) for payload in reasons], MESSAGE_SCHEMA
    )
    assert_rows_equal(
        parse_messages(messages_df, topic).select("payload", "reason"), reasons.items()
    )


@pytest.mark.parametrize(
    "read, accepted, refused",
    [
        (
            amount,
            {"12.5": 12.5, "-0.25": -0.25, "007": 7},
            ["1.", ".5", "+1", "1.234", "1e2", " 1", "1\n", "9" * 13],
        ),
        (quantity, {"0": 0, "999999999": 999_999_999}, ["-1", "1.0", "1" * 10, "٣"]),
        (epoch_millis, {"0": 0, "9" * 13: 10**13 - 1}, ["-1", "9" * 14]),
        (
            real_date,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
            ["2023-02-29", "0000-01-01", "2024-1-1"],
        ),
        (
            real_time_millis,
            {"1970-01-01 00:00:01": 1000, "1969-12-31 23:59:59": -1000},
            [
                "2024-01-01 24:00:00",
                "2024-01-01 23:59:60",
                "2024-01-01T00:00:00",
                "2024-01-01 00:00:00.0",
            ],
        ),
    ],
)
def test_value_parsers_enforce_strict_formats(spark, read, accepted, refused):
    cases = accepted | dict.fromkeys([*refused, "", None])
    assert_rows_equal(
        create_text_df(spark, cases).select("text", read("text")), cases.items()
    )


def test_age_uses_365_day_years_and_truncates_toward_zero(spark):
    cases = {
        "2004-03-17": 20,
        "2004-03-18": 19,
        "2025-03-11": 0,
        "2025-03-12": -1,
        "2004-02-30": 0,
        None: 0,
    }
    dates_df = create_text_df(spark, cases).withColumn("day", F.lit(date(2024, 3, 12)))
    assert_rows_equal(dates_df.select("text", age_on("text", "day")), cases.items())


def test_tokens_are_han_characters_and_alphanumeric_runs(spark):
    cases = {
        "智能Phone5G手机": ["智", "能", "phone5g", "手", "机"],
        "CAFÉ_2-pack": ["café", "2", "pack"],
        " ?": [],
        None: [],
    }
    assert_rows_equal(
        create_text_df(spark, cases).select("text", tokens("text")), cases.items()
    )
