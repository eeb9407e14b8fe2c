"""Parse the database change log (CDC) and route its rows to the order, detail and user topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.json_text import deduplicate_by_name, with_json_struct
from tillstream.sources.topics import DETAIL, ORDER, USER

_COLUMN_ARRAY_TYPE = "array<struct<col_name: string, col_value: string>>"
ENTRY_SCHEMA = (
    "entry_id bigint, executed_at timestamp_ltz, entry_type string, source_table string, event_type string,"
    f" row_images array<struct<before_cols: {_COLUMN_ARRAY_TYPE}, after_cols: {_COLUMN_ARRAY_TYPE}>>"
)

# Maps each source table to its target topic and the event types to forward.
ROUTES = {
    "order_info": (ORDER, ("INSERT",)),
    "order_detail": (DETAIL, ("INSERT",)),
    "user_info": (USER, ("INSERT", "UPDATE")),
}


def to_change_messages(entries_df: DataFrame) -> DataFrame:
    """Serialize entries as JSON messages for the change topic, with the commit time in epoch microseconds."""
    payload = F.to_json(
        F.struct("*").withField("executed_at", F.unix_micros("executed_at"))
    ).alias("payload")
    identity_cols = map(
        F.expr,
        (
            "entry_id AS msg_id",
            "CAST(NULL AS INT) AS row_pos",
            "executed_at AS arrived_at",
        ),
    )
    return entries_df.select(*identity_cols, payload)


def decode(messages_df: DataFrame) -> DataFrame:
    """Decode change topic messages into entries. For invalid ones, ``bad`` holds the message and its rejection reason."""
    parsed_df = with_json_struct(
        messages_df, "payload", ENTRY_SCHEMA.replace("timestamp_ltz", "bigint"), "entry"
    )
    reason_expr = """CASE WHEN entry IS NULL THEN IF(octet_length(payload) > 0, 'not_entry', 'empty')
                     WHEN entry.entry_id IS NULL OR entry.entry_type IS NULL THEN 'missing_key'
                     WHEN entry.executed_at IS NULL THEN 'bad_time' END"""
    validated_df = parsed_df.withColumn("reason", F.expr(reason_expr)).selectExpr(
        "IF(reason IS NULL, entry, NULL) AS entry",
        "IF(reason IS NULL, NULL, struct(msg_id, row_pos, arrived_at, reason, payload)) AS bad",
    )
    return (
        validated_df.select("entry.*", "bad")
        .drop("_broken")
        .withColumn("executed_at", F.timestamp_micros("executed_at"))
    )


def get_target_topic() -> Column:
    """Return an entry's target topic name, or null if the entry is not forwarded."""
    cases = " ".join(
        f"WHEN entry_type = 'ROWDATA' AND source_table = '{table}' AND event_type = '{event_type}' THEN '{topic.name}'"
        for table, (topic, event_types) in ROUTES.items()
        for event_type in event_types
    )
    return F.expr(f"CASE {cases} END")


def _to_column_map(array_col: str) -> Column:
    entries_expr = (
        f"transform(filter(coalesce({array_col}, array()), c -> c.col_name IS NOT NULL),"
        " c -> named_struct('name', c.col_name, 'value', coalesce(c.col_value, '')))"
    )
    return F.map_from_entries(deduplicate_by_name(entries_expr))


def explode_row_images(entries_df: DataFrame) -> DataFrame:
    """Explode entries into one row per changed database row, with ``row_pos`` and ``before`` and ``after`` maps.

    The maps represent database NULLs as ``""`` and keep the last value for duplicate column names.
    """
    exploded_df = entries_df.select(
        "*", F.posexplode("row_images").alias("row_pos", "image")
    )
    image_cols = {
        "before": _to_column_map("image.before_cols"),
        "after": _to_column_map("image.after_cols"),
    }
    return exploded_df.withColumns(image_cols).drop("row_images", "image")


def get_image_field(image_col: str, field_name: str) -> Column:
    """Return a field from the ``before`` or ``after`` map, or null if it is missing or empty."""
    return F.expr(f"nullif({image_col}['{field_name}'], '')")


def route(entries_df: DataFrame) -> DataFrame:
    """Return one JSON message per forwarded row, with its target ``topic``.

    The commit time is used as the arrival time, so sorting by ``(arrived_at, msg_id, row_pos)`` gives log order.
    """
    routed_df = entries_df.withColumn("topic", get_target_topic()).filter(
        "topic IS NOT NULL"
    )
    return explode_row_images(routed_df).selectExpr(
        "topic",
        "entry_id AS msg_id",
        "row_pos",
        "executed_at AS arrived_at",
        "to_json(after) AS payload",
    )
