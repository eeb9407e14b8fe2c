"""Replay of quarantined messages with manually corrected payloads.

The jobs accept late and out-of-order messages, so repairs need no special handling. Each is published with
its original identity and arrival time to internal topics that the jobs read in addition to their feed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.frames import union_all
from tillstream.operators.joins import skew_join
from tillstream.operators.ranking import first_per_key
from tillstream.scratch import materialize, create_scratch_dir
from tillstream.sinks.tables import KeyedTable, filter_by_keys
from tillstream.sources.archive import Archive
from tillstream.sources.brokers import Feed
from tillstream.sources.topics import TOPICS, filter_valid_messages, parse_messages
from tillstream.streaming.alerts import CouponAlertJob
from tillstream.streaming.devices import DailyActiveJob
from tillstream.streaming.ingest import DeadLetterJob, OrderTableJob, UserTableJob
from tillstream.streaming.job import (
    TopicJob,
    await_all,
    open_quarantine_table,
    open_repair_broker,
)
from tillstream.streaming.sales import SalesJob

# Results included in the change report, mapped to their job class and key columns.
REPORTED_JOBS = {
    "sale_detail_job": (SalesJob, ["order_detail_id"]),
    "coupon_alert_job": (CouponAlertJob, ["mid", "alert_minute"]),
    "dau_job": (DailyActiveJob, ["mid", "log_date"]),
    "order_table_job": (OrderTableJob, ["id"]),
    "user_dim_job": (UserTableJob, ["id"]),
    "dead_letter_messages": (DeadLetterJob, ["topic", "msg_id"]),
}

_MESSAGE_KEY = ["topic", "msg_id"]


def send_repairs(repairs: DataFrame, store: str) -> DataFrame:
    """Publish and return the first valid repair of each quarantined message, and remove it from quarantine.

    ``repairs`` has columns ``repair_id``, ``topic``, ``msg_id`` and ``payload``. Publishing precedes
    deletion and the jobs deduplicate messages, so an interrupted call is safe to retry.
    """
    quarantine = open_quarantine_table(repairs.sparkSession, store, writer="repairs")
    invalid_df = quarantine.read().filter("row_pos IS NULL").drop("payload")
    candidates = skew_join(
        repairs,
        invalid_df.select(*_MESSAGE_KEY, "row_pos", "arrived_at").distinct(),
        _MESSAGE_KEY,
    )
    valid_dfs = (
        filter_valid_messages(
            parse_messages(candidates.filter(F.col("topic") == topic.name), topic, ()),
            topic,
        )
        for topic in TOPICS
    )
    repaired_df = materialize(
        first_per_key(
            union_all(valid_dfs).select(candidates.columns), _MESSAGE_KEY, ["repair_id"]
        )
    )
    if not repaired_df.isEmpty():
        broker = open_repair_broker(repairs.sparkSession, store)
        broker.publish(repaired_df, broker.last_batch() + 1)
        quarantine.upsert(
            invalid_df.join(repaired_df, _MESSAGE_KEY, "left_semi"),
            quarantine.last_batch() + 1,
            deleted="true",
        )
    return repaired_df


def row_changes(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Diff two table snapshots, returning ``row_key``, ``change`` and ``changed_columns`` for each differing row."""
    row_struct = F.struct(*before_df.columns)
    old_df, new_df = (
        df.select(*key, row_struct.alias(name))
        for df, name in ((before_df, "old"), (after_df, "new"))
    )
    diff_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in sorted(before_df.columns)
    )
    changed_df = old_df.join(new_df, list(key), "full").filter("NOT old <=> new")
    return changed_df.selectExpr(
        f"concat_ws('|', {', '.join(f'string({name})' for name in key)}) AS row_key",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"IF(change = 'changed', array_compact(array({diff_sql})), array()) AS changed_columns",
    )


def track_result_changes(job: TopicJob, key: Sequence[str]) -> Callable[[], DataFrame]:
    """Snapshot the job's result and return a function that computes the ``row_changes`` since that snapshot.

    Table parts are immutable, so only the keys in parts written after the snapshot are looked up and compared.
    """
    (table,) = (
        table
        for table in job.tables
        if isinstance(table, KeyedTable) and set(key) <= set(table.key)
    )
    job_filter = F.col("job") == job.name if table is job.quarantine else None
    parts, before_df = table.parts(), job.result()

    def get_changes() -> DataFrame:
        written_keys = table.written_since(parts).select(*key)
        after_df = table.lookup(written_keys, where=job_filter).to(before_df.schema)
        return row_changes(
            filter_by_keys(before_df, written_keys.to(before_df.select(*key).schema)),
            after_df,
            key,
        )

    return get_changes


def replay_repairs(repairs: DataFrame, feed: Feed, store: str) -> DataFrame:
    """Catch the stopped jobs up with ``feed``, apply the repairs, and report the resulting row changes per job."""
    jobs = {
        name: job_cls(repairs.sparkSession, store)
        for name, (job_cls, _) in REPORTED_JOBS.items()
    }
    await_all(job.start(feed, once=True) for job in jobs.values())
    trackers = {
        name: track_result_changes(jobs[name], key)
        for name, (_, key) in REPORTED_JOBS.items()
    }
    send_repairs(repairs, store)
    await_all(job.start(feed, once=True) for job in jobs.values())
    return union_all(
        get_changes().select(F.lit(name).alias("job"), "*")
        for name, get_changes in trackers.items()
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every stored row that changes when repaired messages are replayed and removed from quarantine."""
    archive = Archive(spark, data_dir)
    return replay_repairs(
        archive.payload_repairs(), archive, create_scratch_dir(spark, "repairs")
    )
