"""Clickstream analytics: page transitions and conversion from item views or coupon claims to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import BLOCK_MS, DAY_MS, SECOND_MS
from tillstream.operators.graphs import page_rank
from tillstream.operators.temporal import asof_join
from tillstream.plans.sales import load_archived_order_lines
from tillstream.scratch import materialize
from tillstream.sources.archive import Archive
from tillstream.sources.topics import EVENT

_USER_ITEM_KEY = ["uid", "itemid"]


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions and distinct devices per page pair, with its share of the source page's transitions."""
    transitions = events.filter("pgid IS NOT NULL").groupBy("pgid", "npgid")
    counts = transitions.agg(
        F.expr("count(*) AS n_moves"), F.expr("count(DISTINCT mid) AS n_devices")
    )
    return counts.withColumn(
        "move_share",
        F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("pgid")),
    )


def compute_page_ranks(events: DataFrame) -> DataFrame:
    """Compute each page's PageRank and weighted in- and out-degree in the transition graph."""
    transitions = events.selectExpr("pgid AS source", "npgid AS target").dropna()
    edges = materialize(
        transitions.groupBy("source", "target").agg(F.expr("count(*) AS weight"))
    )
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (node, n_in, n_out)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("sum(n_in) AS n_in"), F.expr("sum(n_out) AS n_out")
    )
    return page_rank(edges).join(degrees, "node").withColumnRenamed("node", "pgid")


def _with_next_purchase(events: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Add ``bought_ms``, the time of the user's first order of the item at or after each event."""
    purchases = order_lines.selectExpr(
        "user_id AS uid", "sku_id AS itemid", "created_ms AS ts"
    )
    joined = asof_join(
        events, purchases, _USER_ITEM_KEY, "ts", block=BLOCK_MS, after="purchase"
    )
    return joined.selectExpr("* EXCEPT (purchase)", "purchase.ts AS bought_ms")


def compute_conversion_funnel(
    events: DataFrame, order_lines: DataFrame, within_ms: int = DAY_MS
) -> DataFrame:
    """Compute the daily conversion funnel from item view to add-to-cart to order.

    ``events`` must have non-null ``uid`` and ``itemid``, and is scanned multiple times.
    """
    clicks = (
        events.filter("evid = 'clickItem'")
        .groupBy("log_date", *_USER_ITEM_KEY)
        .agg(F.expr("min(ts) AS ts"))
    )
    cart_adds = _with_next_purchase(
        events.filter("evid = 'addCart'").select(*_USER_ITEM_KEY, "ts").distinct(),
        order_lines,
    )
    journeys = asof_join(
        clicks,
        materialize(cart_adds),
        _USER_ITEM_KEY,
        "ts",
        block=BLOCK_MS,
        after="cart",
    )
    return journeys.groupBy("log_date").agg(
        F.expr("count(*) AS n_clicked"),
        F.expr(f"count_if(cart.ts - ts <= {within_ms}) AS n_carted"),
        F.expr(f"count_if(cart.bought_ms - ts <= {within_ms}) AS n_ordered"),
    )


def compute_claim_conversion(
    claims: DataFrame, order_lines: DataFrame, within_ms: int = DAY_MS
) -> DataFrame:
    """Compute per-item conversion from coupon claims to orders placed within ``within_ms``."""
    claim_counts = materialize(claims.groupBy(*_USER_ITEM_KEY, "ts").count())
    conversion_delays = _with_next_purchase(claim_counts, order_lines).selectExpr(
        "itemid",
        "count",
        f"IF(bought_ms - ts <= {within_ms}, (bought_ms - ts) / {SECOND_MS}, NULL) AS wait_s",
    )
    item_totals = conversion_delays.groupBy("itemid").agg(
        F.expr("sum(count) AS n_claims"),
        F.expr("sum(nvl2(wait_s, count, 0)) AS n_converted"),
        F.expr("sum(count * wait_s) AS waited_s"),
    )
    ratio_exprs = (
        "n_converted / n_claims AS conversion_rate",
        "try_divide(waited_s, n_converted) AS mean_wait_s",
    )
    return item_totals.selectExpr("itemid", "n_claims", "n_converted", *ratio_exprs)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page-to-page transition counts and shares."""
    return count_page_transitions(
        Archive(spark, data_dir).messages(EVENT, "mid", "pgid", "npgid")
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the app's pages by PageRank over the observed transitions."""
    return compute_page_ranks(Archive(spark, data_dir).messages(EVENT, "pgid", "npgid"))


def click_cart_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the item view, add-to-cart and order funnel with a one-day conversion window."""
    archive = Archive(spark, data_dir)
    events = archive.good(EVENT, "evid", *_USER_ITEM_KEY).select(
        "evid", *_USER_ITEM_KEY, "ts", "log_date"
    )
    funnel_events = materialize(
        events.filter("evid IN ('clickItem', 'addCart')").dropna()
    )
    return compute_conversion_funnel(
        funnel_events, load_archived_order_lines(archive, "sku_id")
    )


def coupon_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many coupon claims per item convert to an order of that item within a day."""
    archive = Archive(spark, data_dir)
    claims = (
        archive.messages(EVENT, "evid", *_USER_ITEM_KEY, "ts")
        .filter("evid = 'coupon'")
        .dropna()
    )
    return compute_claim_conversion(
        claims, load_archived_order_lines(archive, "sku_id")
    )
