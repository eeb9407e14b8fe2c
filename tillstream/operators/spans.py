"""Sessionization: split each key's activity wherever it is inactive for longer than a given gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import floor_to


def aggregate_bucket_spans(
    df: DataFrame, key: Sequence[str], time_col: str, gap: int, **counts: Column
) -> DataFrame:
    """Aggregate ``df`` to one span (``span_start``, ``span_end``) per key and time bucket of width ``gap``.

    Rows in the same bucket always share a session, so the number of spans per key depends on how
    long it was active rather than on its row count. ``counts`` are aggregates to compute per span.
    """
    buckets = df.groupBy(*key, floor_to(time_col, gap).alias("_cell"))
    bounds = F.expr(f"min({time_col}) AS span_start"), F.expr(
        f"max({time_col}) AS span_end"
    )
    return buckets.agg(
        *bounds, *(count.alias(name) for name, count in counts.items())
    ).drop("_cell")


def merge_spans(spans: DataFrame, key: Sequence[str], gap: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart, summing their other columns."""
    count_cols = [
        name for name in spans.columns if name not in (*key, "span_start", "span_end")
    ]
    window = Window.partitionBy(*key).orderBy("span_start")
    max_previous_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = spans.withColumn("_reached", max_previous_end).withColumn(
        "_session", F.expr(f"count_if(span_start - _reached > {gap})").over(window)
    )
    bounds = F.expr("min(span_start) AS span_start"), F.expr(
        "max(span_end) AS span_end"
    )
    sums = (F.expr(f"sum({name}) AS {name}") for name in count_cols)
    return sessionized.groupBy(*key, "_session").agg(*bounds, *sums).drop("_session")


def sessions(
    df: DataFrame, key: Sequence[str], time_col: str, gap: int, **counts: Column
) -> DataFrame:
    """Return one span per session in ``df``, with the additive aggregates ``counts``."""
    return merge_spans(
        aggregate_bucket_spans(df, key, time_col, gap, **counts), key, gap
    )


def explode_time_buckets(first: str, last: str, width: int) -> Column:
    """Explode the time range from ``first`` to ``last`` into the start of each bucket it overlaps.

    This turns a point-in-interval range join into an equi-join on the time bucket.
    """
    return F.explode(
        F.sequence(floor_to(first, width), F.expr(last), F.lit(width).cast("bigint"))
    )
