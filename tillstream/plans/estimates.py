"""Sketch-based approximations: distinct device counts, quantiles, heavy hitters and membership tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.sketches import estimate_distinct_count, build_hll_sketch
from tillstream.functions.times import parse_utc_micros
from tillstream.operators.bloom import build_bloom_filter, filter_definitely_absent
from tillstream.plans.activity import DEFAULT_CUTOFF
from tillstream.scratch import materialize, create_scratch_dir
from tillstream.sinks.tables import AppendTable
from tillstream.sources.archive import Archive
from tillstream.sources.topics import EVENT, ORDER, STARTUP

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Tracking this many items keeps the count estimation error below 0.1% of the total.
_MAX_TRACKED_ITEMS = 3000


class ChannelSketchStore:
    """Persistent, mergeable HyperLogLog sketches of devices per day and install channel."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(
            spark, path, "log_date date, ch string, sketch binary", sort_by="log_date"
        )

    def add(self, startups: DataFrame) -> None:
        """Append sketches for ``startups``. Adding the same rows again does not affect the estimates."""
        sketches = startups.groupBy("log_date", "ch").agg(
            build_hll_sketch("mid").alias("sketch")
        )
        self.table.append(sketches, self.table.last_batch() + 1)

    def rollup(self) -> DataFrame:
        """Return estimated device counts and exact day counts by week and channel, by week, and overall."""
        sketches = self.table.read().withColumn(
            "week_start", F.expr("date_sub(log_date, weekday(log_date))")
        )
        estimates = sketches.rollup("week_start", "ch").agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'week_channel' WHEN 1 THEN 'week' ELSE 'all' END AS grain"
            ),
            estimate_distinct_count(F.hll_union_agg("sketch")).alias(
                "devices_estimate"
            ),
            F.expr("size(collect_set(log_date)) AS n_days"),
        )
        return estimates.select(
            "grain", "week_start", "ch", "devices_estimate", "n_days"
        )


def estimate_amount_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of order value."""
    orders_by_day = orders.filter("total_amount IS NOT NULL").groupBy("create_date")
    quantiles_expr = f"percentile_approx(CAST(total_amount AS DOUBLE), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    return orders_by_day.agg(
        F.expr("count(*) AS n_orders"), F.expr(f"{quantiles_expr} AS q")
    ).selectExpr("create_date", "n_orders", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Return the values of each field whose estimated share is at least ``min_share``.

    Each task aggregates a field into one frequent-items sketch, so raw values are never shuffled.
    """
    values = df.unpivot([], list(fields), "field_name", "field_value").filter(
        "field_value IS NOT NULL"
    )
    sketches = values.groupBy("field_name").agg(
        F.expr(
            f"approx_top_k(field_value, {int(2 / min_share)}, {_MAX_TRACKED_ITEMS}) AS top"
        ),
        F.expr("count(*) AS n_total"),
    )
    heavy_hitters = sketches.selectExpr("field_name", "n_total", "inline(top)").filter(
        f"count >= {min_share} * n_total"
    )
    return heavy_hitters.selectExpr(
        "field_name", "item AS field_value", "count AS n_estimate", "n_total"
    )


def write_seen_bloom_filter(startups: DataFrame, path: str) -> None:
    """Write a Bloom filter of the (date, device) keys in ``startups`` to ``path``, which must not exist."""
    build_bloom_filter(startups, ["log_date", "mid"]).write.parquet(path)


def find_first_unseen_launches(startups: DataFrame, filter_path: str) -> DataFrame:
    """Return the earliest ``ts`` for each (date, device) key absent from the stored Bloom filter."""
    first_launches = startups.groupBy("log_date", "mid").agg(
        F.expr("min(ts) AS first_ts")
    )
    return filter_definitely_absent(
        first_launches,
        startups.sparkSession.read.parquet(filter_path),
        ["log_date", "mid"],
    )


def active_devices_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and all-time device counts by merging sketches stored per day and channel."""
    store = ChannelSketchStore(spark, create_scratch_dir(spark, "channel_sketches"))
    store.add(Archive(spark, data_dir).good(STARTUP, "ch"))
    return store.rollup()


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and upper quantiles of order value per day."""
    return estimate_amount_quantiles(
        Archive(spark, data_dir).latest(ORDER, "total_amount")
    )


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report heavy-hitter devices, accounts and items: all with an event share of 1% or more, none below 0.5%."""
    fields = ("mid", "uid", "itemid")
    return find_heavy_hitters(Archive(spark, data_dir).messages(EVENT, *fields), fields)


def dau_seen_filter_approx(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Report (date, device) keys first seen at or after ``cutoff``. Bloom filter false positives may drop a few."""
    is_new = f"arrived_us >= {parse_utc_micros(cutoff)} AS is_new"
    startups = materialize(
        Archive(spark, data_dir)
        .good(STARTUP)
        .selectExpr("log_date", "mid", "ts", is_new)
    )
    path = f"{create_scratch_dir(spark, 'seen_filter')}/blocks"
    write_seen_bloom_filter(startups.filter("NOT is_new"), path)
    return find_first_unseen_launches(startups.filter("is_new"), path)
