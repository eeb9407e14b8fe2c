"""Streaming jobs on the event topic: sessionization and the most viewed items per hour."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    millis_to_date,
    floor_to,
)
from tillstream.operators.frames import union_all
from tillstream.operators.joins import skew_join
from tillstream.operators.ranking import top_per_key
from tillstream.operators.spans import (
    aggregate_bucket_spans,
    explode_time_buckets,
    merge_spans,
)
from tillstream.plans.coupons import IS_CLICK, IS_COUPON
from tillstream.sinks.tables import AppendTable, CounterTable, KeyedTable
from tillstream.sources.topics import EVENT
from tillstream.streaming.job import Batch, TopicJob

_SESSION_KEY = ["mid", "span_start"]
_COUNT_EXPRS = {
    "n_events": "count(*)",
    "n_clicks": f"count_if({IS_CLICK})",
    "n_coupons": f"count_if({IS_COUPON})",
}


class SessionJob(TopicJob):
    """Sessionize each device's events by event time, with an inactivity gap of ``gap_s`` seconds.

    New events are merged with nearby stored sessions, so a late event can extend or merge sessions
    without rereading their events. Sessions shorter than a day are partitioned by start date and the
    rest share one partition, so each batch only needs to scan a few partitions.
    """

    name = "session_job"
    reads = {EVENT: ("mid", "uid", "evid", "ts")}

    def __init__(self, spark: SparkSession, store: str, gap_s: int = 1800):
        super().__init__(spark, store)
        self.gap_ms = gap_s * SECOND_MS
        self.counted = self.state(
            AppendTable, "counted_events", "msg_id bigint", sort_by="msg_id"
        )
        session_ddl = "mid string, span_start bigint, shelf string"
        layout = {"partition_by": "shelf", "sort_by": "mid"}
        self.accounts = self.state(
            KeyedTable,
            "accounts",
            f"{session_ddl}, uid string",
            key=[*_SESSION_KEY, "uid"],
            **layout,
        )
        metrics_ddl = ", ".join(
            f"{name} bigint" for name in ("span_end", *_COUNT_EXPRS, "n_accounts")
        )
        self.sessions = self.table(
            KeyedTable,
            "sessions",
            f"{session_ddl}, {metrics_ddl}",
            key=_SESSION_KEY,
            **layout,
        )

    def process(self, batch: Batch) -> None:
        new_events = batch.keep(self.counted.unseen(self.good(batch, EVENT), batch.id))
        batch.alongside(self.counted.append, new_events)

        lookup_keys = self._shelves_near(new_events)
        old_sessions = batch.keep(self.sessions.lookup(lookup_keys, batch.id))
        old_accounts = batch.keep(self.accounts.lookup(lookup_keys, batch.id))
        new_spans = aggregate_bucket_spans(
            new_events,
            ["mid"],
            "ts",
            self.gap_ms,
            **{name: F.expr(sql) for name, sql in _COUNT_EXPRS.items()},
        )
        merged = merge_spans(
            union_all([new_spans, old_sessions.select(*new_spans.columns)]),
            ["mid"],
            self.gap_ms,
        )
        date_partition = F.when(
            F.expr(f"span_end - span_start < {DAY_MS}"),
            millis_to_date("span_start").cast("string"),
        )
        sessions = batch.keep(
            merged.withColumn("shelf", date_partition.otherwise("long"))
        )

        account_events = union_all(
            [
                new_events.filter("uid IS NOT NULL"),
                old_accounts.withColumnRenamed("span_start", "ts"),
            ]
        )
        account_buckets = account_events.select(
            "mid", "uid", floor_to("ts", self.gap_ms).alias("cell")
        )
        session_buckets = sessions.select(
            *_SESSION_KEY,
            "shelf",
            explode_time_buckets("span_start", "span_end", self.gap_ms).alias("cell"),
        )
        accounts = batch.keep(
            skew_join(account_buckets, session_buckets, ["mid", "cell"])
            .drop("cell")
            .distinct()
        )
        batch.alongside(partial(self.accounts.replace, old_accounts), accounts)

        with_counts = sessions.join(
            accounts.groupBy(*_SESSION_KEY).agg(F.expr("count(*) AS n_accounts")),
            _SESSION_KEY,
            "left",
        )
        self.sessions.replace(
            old_sessions, with_counts.fillna(0, ["n_accounts"]), batch.id
        )

    def result(self) -> DataFrame:
        sessions = self.sessions.read()
        return sessions.selectExpr(
            "mid",
            "span_start AS start_ts",
            "span_end AS end_ts",
            *_COUNT_EXPRS,
            "n_accounts",
        )

    def _shelves_near(self, events: DataFrame) -> DataFrame:
        """Return the (device, partition) pairs that may contain sessions that ``events`` could merge with."""
        days = F.sequence(
            millis_to_date(f"ts - {self.gap_ms + DAY_MS}"),
            millis_to_date(f"ts + {self.gap_ms}"),
        )
        candidate_days = events.select("mid", days.cast("array<string>").alias("days"))
        return candidate_days.selectExpr(
            "mid", "explode(array_append(days, 'long')) AS shelf"
        )


class TrendingJob(TopicJob):
    """Maintain the top ``n_items`` items by view count for each event-time hour.

    Counts only increase, so an hour's ranking can be recomputed from its previous top items
    and the items viewed in the current batch.
    """

    name = "trending_job"
    reads = {EVENT: ("mid", "evid", "itemid", "ts", "log_date")}

    def __init__(self, spark: SparkSession, store: str, n_items: int = 10):
        super().__init__(spark, store)
        self.n_items = n_items
        item_key_ddl = "hour_ms bigint, itemid string"
        self.counted = self.state(
            AppendTable, "counted_views", "msg_id bigint", sort_by="msg_id"
        )
        viewers_schema = f"{item_key_ddl}, log_date date, mid string"
        self.viewers = self.state(
            AppendTable,
            "viewers",
            viewers_schema,
            partition_by="log_date",
            sort_by="mid",
        )
        counts_schema = f"{item_key_ddl}, n_clicks bigint, n_devices bigint"
        self.counts = self.state(
            CounterTable,
            "counts",
            counts_schema,
            key=["hour_ms", "itemid"],
            sort_by="hour_ms",
        )
        ranking_schema = (
            f"{item_key_ddl}, item_rank int, n_clicks bigint, n_devices bigint"
        )
        self.ranking = self.table(
            KeyedTable,
            "trending_items",
            ranking_schema,
            key=["hour_ms", "item_rank"],
            sort_by="hour_ms",
        )

    def process(self, batch: Batch) -> None:
        item_key = ["hour_ms", "itemid"]
        clicks = self.good(batch, EVENT).filter(f"{IS_CLICK} AND itemid IS NOT NULL")
        new_clicks = batch.keep(
            self.counted.unseen(
                clicks.withColumn("hour_ms", floor_to("ts", HOUR_MS)), batch.id
            )
        )
        batch.alongside(self.counted.append, new_clicks)
        viewers = new_clicks.select(*self.viewers.schema.names)
        existing_viewers = self.viewers.lookup(viewers, batch.id)
        new_viewers = batch.keep(
            viewers.distinct().join(existing_viewers, viewers.columns, "left_anti")
        )
        batch.alongside(self.viewers.append, new_viewers)

        click_deltas = new_clicks.selectExpr(
            *item_key, "1L AS n_clicks", "0L AS n_devices"
        )
        deltas = click_deltas.union(new_viewers.selectExpr(*item_key, "0L", "1L"))
        batch.alongside(self.counts.add, deltas)
        by_item = union_all(
            [deltas, self.counts.lookup(new_clicks.select(*item_key), batch.id)]
        ).groupBy(*item_key)
        updated_counts = by_item.agg(
            F.expr("sum(n_clicks) AS n_clicks"), F.expr("sum(n_devices) AS n_devices")
        )
        old_ranking = self.ranking.lookup(new_clicks.select("hour_ms"), batch.id)
        candidates = union_all([updated_counts, old_ranking]).groupBy(*item_key)
        counts = candidates.agg(
            F.expr("max(n_clicks) AS n_clicks"), F.expr("max(n_devices) AS n_devices")
        )
        ranked = top_per_key(
            counts,
            ["hour_ms"],
            [F.desc("n_clicks"), "itemid"],
            self.n_items,
            "item_rank",
        )
        self.ranking.upsert(ranked, batch.id)

    def result(self) -> DataFrame:
        return self.ranking.read().selectExpr(
            "timestamp_millis(hour_ms) AS hour_start",
            "item_rank",
            "itemid",
            "n_clicks",
            "n_devices",
        )


def event_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sessions (30-minute inactivity gap) with their event and account counts."""
    return SessionJob.run_over(spark, data_dir)


def trending_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed items per hour."""
    return TrendingJob.run_over(spark, data_dir)
