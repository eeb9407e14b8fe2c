"""Definitions of the five message topics, and parsers that convert their JSON payloads to typed rows.

A message is identified by ``msg_id`` and may be delivered more than once. Messages derived from the change
log share the ``msg_id`` of their entry and differ in ``row_pos``, which is null for all other messages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.json_text import with_json_fields
from tillstream.functions.numbers import amount, epoch_millis, quantity
from tillstream.functions.times import (
    DAY_US,
    HOUR_MS,
    HOUR_US,
    micros_to_date,
    millis_to_date,
    format_hour,
    real_time_millis,
    to_local_micros,
)
from tillstream.operators.ranking import first_per_key

MESSAGE_SCHEMA = "msg_id bigint, row_pos int, arrived_at timestamp_ltz, payload string"
# Message metadata stored with each row for deduplication and version ordering.
IDENTITY_SCHEMA = "msg_id bigint, row_pos int, arrived_us bigint"


@dataclass(frozen=True)
class Topic:
    """A topic's payload fields, and which of them a valid message requires."""

    name: str
    members: tuple[str, ...]
    required: tuple[str, ...]
    time_member: str | None = None


# Payload fields that the app and the shop database send on each topic.
STARTUP = Topic(
    "startup",
    ("mid", "uid", "appid", "area", "os", "ch", "type", "vs", "ts"),
    ("mid",),
    "ts",
)
EVENT = Topic(
    "event",
    (
        "mid",
        "uid",
        "appid",
        "area",
        "os",
        "type",
        "evid",
        "pgid",
        "npgid",
        "itemid",
        "ts",
    ),
    ("mid",),
    "ts",
)
ORDER = Topic(
    "order",
    (
        "id",
        "province_id",
        "consignee",
        "order_comment",
        "consignee_tel",
        "order_status",
        "payment_way",
        "user_id",
        "img_url",
        "total_amount",
        "expire_time",
        "delivery_address",
        "create_time",
        "operate_time",
        "tracking_no",
        "parent_order_id",
        "out_trade_no",
        "trade_body",
    ),
    ("id",),
    "create_time",
)
DETAIL = Topic(
    "detail",
    ("id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num"),
    ("id", "order_id"),
)
USER = Topic("user", ("id", "login_name", "user_level", "birthday", "gender"), ("id",))

TOPICS = (STARTUP, EVENT, ORDER, DETAIL, USER)
# Carries the database change log. Its nested payloads use a separate decoder.
CHANGE = Topic("change", (), ())

_FIELD_PARSERS = {
    "ts": epoch_millis,
    "total_amount": amount,
    "order_price": amount,
    "sku_num": quantity,
}


def parse_messages(
    messages_df: DataFrame, topic: Topic, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add typed payload fields and a rejection ``reason``, which is null for valid messages.

    Only the fields needed for ``columns`` and for validation are parsed. If ``columns`` is None,
    all fields are parsed.
    """
    needed_cols = {
        *topic.required,
        topic.time_member,
        *(topic.members if columns is None else columns),
    }
    field_names = [
        name
        for name in topic.members
        if name in needed_cols or f"log_{name}" in needed_cols
    ]
    parsed_df = with_json_fields(
        messages_df, "payload", field_names, "fields"
    ).selectExpr(
        "* EXCEPT (fields)",
        "unix_micros(arrived_at) AS arrived_us",
        "fields IS NOT NULL AS is_object",
        *(f"nullif(fields.{name}, '') AS {name}" for name in field_names),
    )
    return with_typed_fields(parsed_df, topic).withColumn(
        "reason", _build_rejection_reason(topic)
    )


def with_typed_fields(df: DataFrame, topic: Topic) -> DataFrame:
    """Parse numeric fields from strings and derive date and hour columns from the event time.

    For logs, add ``log_date`` and ``log_hour`` and rename ``type`` to ``log_type``. For orders, add
    ``created_ms``, ``create_date`` and ``create_hour``.
    """
    input_cols = df.columns
    typed_df = df.withColumns(
        {
            name: parser(name)
            for name, parser in _FIELD_PARSERS.items()
            if name in input_cols
        }
    )
    if topic.time_member == "ts":
        time_cols = {
            "log_date": millis_to_date("ts"),
            "log_hour": format_hour(f"ts div {HOUR_MS} % 24"),
        }
        return typed_df.withColumns(time_cols).withColumnRenamed("type", "log_type")
    if topic.time_member == "create_time":
        time_cols = {
            "create_date": millis_to_date("created_ms"),
            "create_hour": F.substring("create_time", 12, 2),
        }
        return typed_df.withColumn(
            "created_ms", real_time_millis("create_time")
        ).withColumns(time_cols)
    return typed_df


def with_local_log_time(logs_df: DataFrame, time_zone: str) -> DataFrame:
    """Set ``log_date`` and ``log_hour`` of startup or event logs to local time in ``time_zone``."""
    time_cols = {
        "log_date": micros_to_date("_local"),
        "log_hour": format_hour(f"pmod(_local, {DAY_US}) div {HOUR_US}"),
    }
    return (
        logs_df.withColumn("_local", to_local_micros("ts * 1000", time_zone))
        .withColumns(time_cols)
        .drop("_local")
    )


def _build_rejection_reason(topic: Topic) -> Column:
    invalid_time_expr = {
        "ts": "ts IS NULL",
        "create_time": "created_ms IS NULL",
        None: "false",
    }[topic.time_member]
    return F.expr(
        f"""CASE WHEN NOT is_object THEN IF(octet_length(payload) > 0, 'not_object', 'empty')
                 WHEN {" OR ".join(f"{name} IS NULL" for name in topic.required)} THEN 'missing_key'
                 WHEN {invalid_time_expr} THEN 'bad_time' END"""
    )


def filter_valid_messages(parsed_df: DataFrame, topic: Topic) -> DataFrame:
    """Keep the rows whose required fields and event time, if the topic has one, are non-null."""
    time_cols = {"ts": ["ts"], "create_time": ["created_ms"], None: []}[
        topic.time_member
    ]
    return parsed_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*topic.required, *time_cols))
    )


def position() -> Column:
    """Return a sort key for a message's position in its topic. Change log messages sort last, in log order."""
    return F.expr(
        "struct(IF(row_pos IS NULL, NULL, arrived_us) AS committed_us, msg_id, row_pos)"
    )


def newest_first() -> list[Column]:
    """Return sort expressions that order by arrival time, then position, both descending."""
    return [
        F.desc("arrived_us"),
        F.isnull("row_pos").asc(),
        F.desc("msg_id"),
        F.desc("row_pos"),
    ]


def get_latest_per_id(messages_df: DataFrame) -> DataFrame:
    """Return the latest message for each ``id``, with all of its columns."""
    return first_per_key(messages_df, ["id"], newest_first())
