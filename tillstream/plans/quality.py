"""Data quality metrics for the topics: duplicates, arrival lag and undeclared fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.json_text import (
    parse_json_members,
    skeleton,
    with_json_fields,
)
from tillstream.functions.times import (
    BLOCK_MS,
    HOUR_MS,
    SECOND_MS,
    micros_to_date,
    floor_div,
    floor_to,
)
from tillstream.operators.frames import union_all
from tillstream.operators.running import (
    BLOCK_COLUMN,
    RunningAggregate,
    with_running_aggregates,
)
from tillstream.scratch import materialize
from tillstream.sources.archive import Archive
from tillstream.sources.topics import EVENT, ORDER, STARTUP, TOPICS

MESSAGES_PER_TASK = 1_000_000

_TOPIC_DAY_KEY = ["topic", "arrival_date"]
_LAG_BUCKETS = {
    "n_early": "lag_ms < 0",
    "n_prompt": f"lag_ms BETWEEN 0 AND {3 * SECOND_MS}",
    "n_to_30s": f"lag_ms > {3 * SECOND_MS} AND lag_ms <= {30 * SECOND_MS}",
    "n_to_1h": f"lag_ms > {30 * SECOND_MS} AND lag_ms <= {HOUR_MS}",
    "n_later": f"lag_ms > {HOUR_MS}",
}


def count_duplicates(
    df: DataFrame, messages_per_task: int = MESSAGES_PER_TASK
) -> DataFrame:
    """Count rows, messages, redeliveries and resent payloads per ``topic`` and arrival date.

    A message with a payload counts as resent unless it is the first occurrence of that payload.
    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    dated_df = df.withColumn("arrival_date", micros_to_date("unix_micros(arrived_at)"))
    # Size partitions by row count: IDs compress so well that sizing by shuffle bytes would put over 10M in a task.
    num_partitions = max(
        df.count() // messages_per_task + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    deliveries = dated_df.selectExpr(
        *_TOPIC_DAY_KEY, "msg_id", "payload IS NOT NULL AS has_payload"
    )
    delivery_counts = (
        deliveries.repartition(num_partitions, *deliveries.columns)
        .groupBy(*deliveries.columns)
        .count()
    )
    first_occurrences = (
        dated_df.filter("payload IS NOT NULL")
        .groupBy("topic", F.expr("unhex(sha2(payload, 256))"))
        .agg(F.expr("min(arrival_date) AS arrival_date"))
        .select(*_TOPIC_DAY_KEY)
    )
    return (
        union_all([delivery_counts, first_occurrences])
        .groupBy(*_TOPIC_DAY_KEY)
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count(msg_id) AS n_messages"),
            F.expr("sum(count) - count(msg_id) AS n_redelivered"),
            F.expr("count_if(has_payload) - count_if(msg_id IS NULL) AS n_resent"),
        )
    )


def summarize_arrival_lag(lags: DataFrame) -> DataFrame:
    """Compute bucket counts, exact lower median and maximum of ``lag_ms`` per ``topic`` and ``arrival_date``.

    The median is the smallest lag whose cumulative count covers at least half of the messages. It is
    computed from running sums over a histogram to avoid moving a day's lags into one partition.
    """
    histogram = (
        lags.groupBy(*_TOPIC_DAY_KEY, "lag_ms")
        .count()
        .withColumn(BLOCK_COLUMN, floor_to("lag_ms", BLOCK_MS))
    )
    sums = {
        "up_to": RunningAggregate(F.sum, "count"),
        "from_on": RunningAggregate(F.sum, "count", ahead=True),
    }
    by_topic_day = with_running_aggregates(
        histogram, _TOPIC_DAY_KEY, ["lag_ms"], **sums
    ).groupBy(*_TOPIC_DAY_KEY)
    return by_topic_day.agg(
        F.expr("sum(count) AS n_messages"),
        *(
            F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
            for name, condition in _LAG_BUCKETS.items()
        ),
        F.expr("min(lag_ms) FILTER (WHERE up_to >= from_on - count) AS median_lag_ms"),
        F.expr("max(lag_ms) AS max_lag_ms"),
    )


def profile_payload_fields(df: DataFrame) -> DataFrame:
    """Count how often each top-level JSON field is present, absent, empty or not a string, per ``topic``."""
    messages = df.select("topic", "msg_id", "payload").distinct()
    skeleton_counts = messages.groupBy(
        "topic", skeleton("payload").alias("skeleton")
    ).count()
    json_objects = with_json_fields(skeleton_counts, "skeleton", [], "fields").filter(
        "fields IS NOT NULL"
    )
    parsed_df = json_objects.withColumn("members", parse_json_members("skeleton"))
    # Also count each message under a null field name to get the topic total in the same pass.
    field_stats = materialize(
        parsed_df.selectExpr("topic", "count", "inline(array_append(members, NULL))")
        .groupBy("topic", "name")
        .agg(
            F.expr("sum(count) AS n_present"),
            F.expr("sum(IF(is_empty, count, 0)) AS n_empty"),
            F.expr("sum(IF(is_string, 0, count)) AS n_not_string"),
        )
    )
    topic_totals = field_stats.filter("name IS NULL").selectExpr(
        "topic", "n_present AS n_messages"
    )
    is_declared_expr = " OR ".join(
        f"(topic = '{topic.name}' AND name IN {topic.members})" for topic in TOPICS
    )
    return (
        field_stats.filter("name IS NOT NULL")
        .join(F.broadcast(topic_totals), "topic")
        .selectExpr(
            "topic",
            "name AS member_name",
            f"{is_declared_expr} AS declared",
            "n_present",
            "n_messages - n_present AS n_absent",
            "n_empty",
            "n_not_string",
        )
    )


def _read_all_topics(archive: Archive) -> DataFrame:
    return union_all(
        archive.table(topic).withColumn("topic", F.lit(topic.name)) for topic in TOPICS
    )


def topic_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered and resent messages per topic and day."""
    return count_duplicates(_read_all_topics(Archive(spark, data_dir)))


def topic_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival lag of startups, events and orders, to help tune how long jobs wait for late data."""
    archive = Archive(spark, data_dir)
    lags = union_all(
        archive.good(topic).select(
            F.lit(topic.name).alias("topic"),
            "msg_id",
            micros_to_date("arrived_us").alias("arrival_date"),
            (floor_div("arrived_us", 1000) - F.col(event_time_col)).alias("lag_ms"),
        )
        for topic, event_time_col in (
            (STARTUP, "ts"),
            (EVENT, "ts"),
            (ORDER, "created_ms"),
        )
    )
    return summarize_arrival_lag(lags.distinct())


def topic_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields that producers send against each topic's declared schema."""
    return profile_payload_fields(_read_all_topics(Archive(spark, data_dir)))
