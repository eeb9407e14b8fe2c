"""Revenue by province, by minute, by install channel and by buyer. Sums are exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import BLOCK_MS, DAY_MS, MINUTE_MS
from tillstream.operators.frames import conform_to_schema, union_all
from tillstream.operators.joins import skew_join
from tillstream.operators.running import (
    RunningAggregate,
    with_range_blocks,
    with_running_aggregates,
)
from tillstream.operators.spines import compare_with_previous_day
from tillstream.operators.temporal import asof_join
from tillstream.scratch import materialize
from tillstream.sources.archive import Archive
from tillstream.sources.topics import ORDER, STARTUP

_REVENUE_EXPR = "CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS order_amount"


def _build_subtotal_aggregates() -> list[Column]:
    return [F.expr("count(*) AS n"), F.expr("sum(total_amount) AS total_amount")]


def aggregate_revenue_by_province(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Aggregate orders and revenue per order date for every province, grouping any unmatched orders under null."""
    daily_totals = materialize(
        orders.groupBy("create_date", "province_id").agg(*_build_subtotal_aggregates())
    )
    province_totals = skew_join(
        daily_totals, provinces, ["province_id"], "left"
    ).withColumn("province_id", F.expr("nvl2(province_name, province_id, NULL)"))
    order_dates = daily_totals.select(F.collect_set("create_date")).scalar()
    zero_fill_df = provinces.withColumn("days", order_dates).selectExpr(
        *provinces.columns, "explode(days) AS create_date", "0L AS n"
    )
    by_province = union_all([province_totals, zero_fill_df]).groupBy(
        "create_date", "province_id", "province_name"
    )
    return by_province.agg(F.expr("sum(n) AS n_orders"), F.expr(_REVENUE_EXPR))


def pace(orders: DataFrame) -> DataFrame:
    """Compute cumulative revenue from midnight through each minute and compare it with the previous day."""
    minute_totals = orders.groupBy(
        F.expr("create_date AS day"),
        F.expr(f"CAST(pmod(created_ms, {DAY_MS}) div {MINUTE_MS} AS INT) AS slot"),
    ).agg(F.expr("sum(total_amount) AS value"))
    cumulative_window = Window.partitionBy("day").orderBy("slot")
    running_totals = compare_with_previous_day(
        minute_totals, DAY_MS // MINUTE_MS
    ).select(
        F.expr("day AS create_date"),
        F.expr("slot AS minute_of_day"),
        F.sum("today").over(cumulative_window).cast("double").alias("amount_so_far"),
        F.sum("yesterday")
        .over(cumulative_window)
        .cast("double")
        .alias("yesterday_so_far"),
    )
    return running_totals.withColumn(
        "pace", F.try_divide("amount_so_far", "yesterday_so_far")
    )


def aggregate_revenue_by_channel(orders: DataFrame, startups: DataFrame) -> DataFrame:
    """Aggregate daily orders and revenue by the channel of the buyer's last app launch before the order."""
    launches = startups.selectExpr("uid AS user_id", "ts AS created_ms", "msg_id", "ch")
    subtotals = materialize(
        orders.groupBy("user_id", "created_ms", "create_date").agg(
            *_build_subtotal_aggregates()
        )
    )
    joined = asof_join(
        subtotals, launches, ["user_id"], "created_ms", block=BLOCK_MS, before="launch"
    )
    by_channel = joined.groupBy(
        "create_date",
        F.expr("launch IS NOT NULL AS has_launch"),
        F.expr("launch.ch AS ch"),
    )
    return by_channel.agg(F.expr("sum(n) AS n_orders"), F.expr(_REVENUE_EXPR))


def aggregate_orders_by_buyer(orders: DataFrame) -> DataFrame:
    """Compute each buyer's order count, spend, first and last order time, and recency as of the latest order date."""
    totals = materialize(
        orders.groupBy("user_id").agg(
            F.expr("count(*) AS n_orders"),
            F.expr("coalesce(sum(total_amount), 0) AS spend"),
            F.expr("timestamp_millis(min(created_ms)) AS first_order_at"),
            F.expr("timestamp_millis(max(created_ms)) AS last_order_at"),
            F.expr("max(create_date) AS last_date"),
        )
    )
    recency = F.datediff(totals.select(F.max("last_date")).scalar(), "last_date")
    return totals.filter("user_id IS NOT NULL").withColumn("recency_days", recency)


def rank_by_spend(buyers: DataFrame) -> DataFrame:
    """Add ``spend_rank``, ranking buyers by descending spend with SQL ``RANK`` semantics for ties.

    Spend ranges are ranked in parallel. Only their totals, one row per range, go through a single task.
    """
    spend_counts = with_range_blocks(buyers.groupBy("spend").count(), ["spend"])
    ranks = with_running_aggregates(
        spend_counts,
        [],
        ["spend"],
        from_on=RunningAggregate(F.sum, "count", ahead=True),
    )
    return skew_join(
        buyers,
        ranks.selectExpr("spend", "from_on - count + 1 AS spend_rank"),
        ["spend"],
    )


def gmv_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts and revenue per province for the dashboard map."""
    archive = Archive(spark, data_dir)
    return aggregate_revenue_by_province(
        archive.latest(ORDER, "province_id", "total_amount"), archive.provinces()
    )


def gmv_pace_vs_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's cumulative revenue by minute, compared with the previous day."""
    return pace(Archive(spark, data_dir).latest(ORDER, "total_amount"))


def gmv_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to the install channel of the buyer's most recent app launch."""
    archive = Archive(spark, data_dir)
    return aggregate_revenue_by_channel(
        archive.latest(ORDER, "user_id", "total_amount"),
        archive.good(STARTUP, "uid", "ch"),
    )


def buyer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value (RFM), along with their spend rank."""
    return conform_to_schema(
        rank_by_spend(
            aggregate_orders_by_buyer(
                Archive(spark, data_dir).latest(ORDER, "user_id", "total_amount")
            )
        ),
        "user_id string, n_orders bigint, spend double, first_order_at timestamp_ltz, last_order_at timestamp_ltz,"
        " recency_days int, spend_rank bigint",
    )
