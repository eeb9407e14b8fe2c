"""Strict JSON object parsing with built-in Spark expressions.

``from_json`` alone is too lenient in two ways. It ignores trailing content after the first value, and
it reserializes unquoted values, so the price ``12345678.90`` becomes ``1.23456789E7``. Parsing dominates
the warehouse's workload, so cheap checks select the few messages that need to be parsed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_broken')"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"{_STRING_BODY_PATTERN}"'
# Matches a bracket, a comma, or everything between two such delimiters.
_TOKEN_PATTERN = rf'[\[\]{{}},]|(?:{_STRING_PATTERN}|[^"\[\]{{}},]++)++'
# Captures a member's name with its colon (group 1) and its value (group 2).
_MEMBER_PATTERN = rf"(?s)\A(\s*+{_STRING_PATTERN}\s*+:\s*+)(.*\S)"
# Matches a non-empty string value without escapes, or the leading digits of a positive number.
_SIMPLE_VALUE_PATTERN = (
    r'(?<colon>"(?<=\w")\s*+:\s*+)(?:(?<quote>")[^"\\\x00-\x1f]++"|[1-9]\d*+)'
)
# Matches the start of a value that reserialization may change.
_UNQUOTED_VALUE_PATTERN = r":\s*+(?:[\[{]|-0|-?\d++[.eE])"


def _has_no_trailing_content(json_col: str) -> str:
    """Build a SQL predicate that checks that nothing follows a well-formed JSON object.

    This is trivially true if the first closing brace is the last character. Otherwise the text is
    wrapped in an array with a trailing sentinel, which must parse as the second element. The sentinel
    holds the text's MD5 digest, which the text itself cannot contain.
    """
    array_sql = f"""from_json(concat('[', {json_col}, ',{{"_end":"', md5({json_col}), '"}}]'), 'array<struct<_end: string>>')"""
    # With OR instead of CASE, Spark would compute the digest for every row because it is a common subexpression.
    return (
        f"CASE WHEN octet_length(substring_index({json_col}, '}}', 1)) + 1 = octet_length({json_col}) THEN true"
        f" ELSE get({array_sql}._end, 1) <=> md5({json_col}) END"
    )


def _may_be_reserialized(value: str) -> str:
    """Build a SQL predicate for parsed values that look like a reserialized number, array or object."""
    prefix_checks = " OR ".join(f"startswith({value}, '{prefix}')" for prefix in '{["')
    return f"contains({value}, '.') OR {value} = '0' OR {prefix_checks}"


def _quote_top_level_values(json_col: str) -> str:
    """Build SQL that converts every non-null top-level value of a well-formed JSON object to a string."""
    # Track nesting depth to find the positions of the tokens that delimit top-level members.
    delimiter_positions = """aggregate(
        tokens,
        named_struct('seen', 0, 'depth', 0, 'cuts', CAST(array() AS ARRAY<INT>)),
        (at, token) -> named_struct(
            'seen', at.seen + 1,
            'depth', at.depth + CASE WHEN token IN ('{', '[') THEN 1 WHEN token IN ('}', ']') THEN -1 ELSE 0 END,
            'cuts', IF(at.depth = 0 AND token = '{' OR at.depth = 1 AND token IN (',', '}'),
                       concat(at.cuts, array(at.seen + 1)), at.cuts)),
        at -> at.cuts)"""
    members = f"""transform(array(regexp_extract_all({json_col}, r'{_TOKEN_PATTERN}', 0)), tokens ->
        transform(array({delimiter_positions}), cuts -> transform(slice(cuts, 2, size(cuts)), (cut, i) ->
            array_join(slice(tokens, cuts[i] + 1, cut - cuts[i] - 1), '')))[0])[0]"""
    key_prefix, value = (
        f"regexp_extract(member, r'{_MEMBER_PATTERN}', {group})" for group in (1, 2)
    )
    is_unquoted = rf"""member RLIKE r'\A\s*+{_STRING_PATTERN}\s*+:\s*+[^"n]'"""
    quoted = f"IF({is_unquoted}, concat({key_prefix}, btrim(to_json(array({value})), '[]')), member)"
    return (
        f"concat('{{', array_join(transform({members}, member -> {quoted}), ','), '}}')"
    )


def with_json_fields(
    df: DataFrame, json_col: str, field_names: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of the given top-level fields, or null unless ``json_col`` is exactly one JSON object.

    Strings are decoded and other values keep their original text. For duplicate keys, the last
    value is used.
    """
    schema = ", ".join(f"`{name}` string" for name in (*field_names, "_broken"))
    maybe_reserialized = " OR ".join(
        ["false", *(_may_be_reserialized(f"_parsed.`{name}`") for name in field_names)]
    )
    fields_sql = f"""CASE
        WHEN _parsed IS NULL OR _parsed._broken IS NOT NULL OR NOT {_has_no_trailing_content(json_col)} THEN NULL
        WHEN ({maybe_reserialized}) AND {json_col} RLIKE r'{_UNQUOTED_VALUE_PATTERN}'
            THEN from_json({_quote_top_level_values(json_col)}, '{schema}', {_STRICT_JSON_OPTIONS})
        ELSE _parsed END"""
    parsed_df = df.selectExpr(
        "*", f"from_json({json_col}, '{schema}', {_STRICT_JSON_OPTIONS}) AS _parsed"
    )
    validated_df = parsed_df.selectExpr(
        "* EXCEPT (_parsed)", f"{fields_sql} AS _checked"
    )
    # The generator blocks predicate pushdown, so the JSON is parsed once instead of once per reference.
    return validated_df.selectExpr(
        "* EXCEPT (_checked)", f"explode(array(_checked)) AS {output_col}"
    )


def with_json_struct(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Add a struct with the given DDL schema, or null unless ``json_col`` is exactly one conforming JSON object."""
    parsed_df = df.selectExpr(
        "*",
        f"explode(array(from_json({json_col}, '{schema}, _broken string', {_STRICT_JSON_OPTIONS}))) AS {output_col}",
    )
    return parsed_df.withColumn(
        output_col,
        F.expr(
            f"IF({output_col}._broken IS NULL AND {_has_no_trailing_content(json_col)}, {output_col}, NULL)"
        ),
    )


def skeleton(json_col: str) -> Column:
    """Normalize JSON by replacing simple string and integer values with the placeholder ``1``.

    Member names, value types and well-formedness are preserved, so expensive structural checks can
    run on a few distinct skeletons instead of millions of messages.
    """
    return F.regexp_replace(
        json_col, _SIMPLE_VALUE_PATTERN, "${colon}${quote}1${quote}"
    )


def parse_json_members(json_col: str) -> Column:
    """Return ``(name, is_empty, is_string)`` for each top-level member of a well-formed JSON object.

    JSON null is treated as an empty string. For duplicate keys, the last value is used.
    """
    # Prefix every string with "s" to distinguish "7" from 7 after parsing.
    tagged_json = (
        f"""regexp_replace({json_col}, r'"({_STRING_BODY_PATTERN})"', '"s$1"')"""
    )
    members = f"""transform(
        map_entries(from_json({tagged_json}, 'map<string, string>')),
        member -> struct(
            substr(member.key, 2) AS name,
            coalesce(member.value = 's', true) AS is_empty,
            coalesce(startswith(member.value, 's'), true) AS is_string))"""
    return deduplicate_by_name(members)


def deduplicate_by_name(entries: str) -> Column:
    """Deduplicate an array of structs by their non-null ``name``, keeping the last occurrence."""
    return F.expr(
        f"""transform(array({entries}), items -> IF(
            size(array_distinct(items.name)) = size(items),
            items,
            filter(items, (item, i) -> NOT array_contains(slice(items.name, i + 2, size(items)), item.name))))[0]"""
    )
