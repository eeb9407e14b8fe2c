"""Product analytics: sales by user and SKU, repeat purchases and market basket analysis."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import HOUR_MS
from tillstream.operators.frames import conform_to_schema
from tillstream.operators.joins import skew_join
from tillstream.operators.ranking import top_per_key
from tillstream.plans.sales import load_archived_order_lines, with_current_buyers
from tillstream.scratch import materialize, create_scratch_dir
from tillstream.sinks.tables import AppendTable
from tillstream.sources.archive import Archive
from tillstream.sources.topics import DETAIL, USER

USER_SKU_SCHEMA = (
    "dt date, user_id string, sku_id string, user_gender string, user_age int, user_level string,"
    " sku_num bigint, order_count bigint, order_amount double"
)


def user_sku_days(order_lines: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate units, orders and amount by day, user and SKU, enriched with user attributes."""
    totals = (
        order_lines.filter("user_id IS NOT NULL AND sku_id IS NOT NULL")
        .groupBy(F.expr("create_date AS dt"), "user_id", "sku_id")
        .agg(
            F.expr("coalesce(sum(sku_num), 0) AS sku_num"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            F.expr("coalesce(sum(order_price * sku_num), 0) AS order_amount"),
        )
    )
    return conform_to_schema(with_current_buyers(totals, users, "dt"), USER_SKU_SCHEMA)


def get_top_skus_by_revenue(order_lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` SKUs by revenue for each day."""
    totals = (
        order_lines.filter(
            "sku_id IS NOT NULL AND order_price IS NOT NULL AND sku_num IS NOT NULL"
        )
        .groupBy(F.expr("create_date AS dt"), "sku_id")
        .agg(
            F.expr("sum(order_price * sku_num) AS revenue"),
            F.expr("sum(sku_num) AS units"),
            F.expr("count(DISTINCT order_id) AS n_orders"),
        )
    )
    return conform_to_schema(
        top_per_key(totals, ["dt"], [F.desc("revenue"), "sku_id"], n, "sku_rank"),
        "dt date, sku_rank int, sku_id string, revenue double, units bigint, n_orders bigint",
    )


def compute_repeat_purchase_rates(order_lines: DataFrame) -> DataFrame:
    """Compute each SKU's repeat purchase rate and mean time between a buyer's first and second orders."""
    purchases = (
        order_lines.select("sku_id", "user_id", "order_id", "created_ms")
        .dropna()
        .distinct()
    )
    buyers = (
        top_per_key(purchases, ["sku_id", "user_id"], ["created_ms"], 2, "nth")
        .groupBy("sku_id", "user_id")
        .agg(
            F.expr(
                "IF(count(*) = 2, max(created_ms) - min(created_ms), NULL) AS wait_ms"
            )
        )
    )
    return buyers.groupBy("sku_id").agg(
        F.expr("count(*) AS n_buyers"),
        F.expr("count(wait_ms) AS n_repeat_buyers"),
        F.expr("count(wait_ms) / count(*) AS repeat_rate"),
        F.expr(f"avg(wait_ms) / {HOUR_MS} AS mean_hours_to_repeat"),
    )


def mine_frequent_itemsets(
    order_details: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Mine frequent itemsets of two or more SKUs with parallel FP-growth.

    Infrequent SKUs cannot appear in a frequent itemset, so they are pruned before baskets are built.
    This bounds basket size by the number of frequent SKUs, regardless of order size.
    """
    items = materialize(order_details.select("order_id", "sku_id").dropna().distinct())
    n_baskets = items.select("order_id").distinct().count()
    min_count = max(min_baskets, ceil(min_support * n_baskets))
    frequent_skus = (
        items.groupBy("sku_id").count().filter(f"count >= {min_count}").select("sku_id")
    )
    baskets = materialize(
        skew_join(items, frequent_skus, ["sku_id"], "left_semi")
        .groupBy("order_id")
        .agg(F.expr("collect_list(sku_id) AS items"))
        .filter("size(items) > 1")
    )
    # FPGrowth converts minSupport back to a count by rounding up, so subtract 0.5 to avoid overshooting.
    adjusted_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    n_partitions = int(
        order_details.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    itemsets = (
        FPGrowth(minSupport=adjusted_support, numPartitions=n_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(f"size(items) > 1 AND freq >= {min_count}").selectExpr(
        "sort_array(items) AS skus",
        "size(items) AS set_size",
        "freq AS n_baskets",
        f"freq / {n_baskets} AS support",
    )


def user_sku_daily_summary(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Rebuild and return the wide table of daily purchases per user and SKU, partitioned by date."""
    archive = Archive(spark, data_dir)
    users = archive.latest(USER, "gender", "user_level", "birthday")
    table = AppendTable(
        spark,
        table_path or create_scratch_dir(spark, "user_sku_days"),
        USER_SKU_SCHEMA,
        partition_by="dt",
    )
    table.rebuild(
        user_sku_days(
            load_archived_order_lines(archive, "sku_id", "order_price", "sku_num"),
            users,
        )
    )
    return table.read()


def top_skus_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top ten SKUs by revenue."""
    return get_top_skus_by_revenue(
        load_archived_order_lines(
            Archive(spark, data_dir), "sku_id", "order_price", "sku_num"
        )
    )


def sku_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the repeat purchase rate and mean time to reorder for each SKU."""
    return compute_repeat_purchase_rates(
        load_archived_order_lines(Archive(spark, data_dir), "sku_id")
    )


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SKU itemsets that appear in at least three orders and at least 0.2% of all orders."""
    return mine_frequent_itemsets(Archive(spark, data_dir).latest(DETAIL, "sku_id"))
