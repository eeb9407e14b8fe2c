"""Graph analysis at arbitrary depth: devices linked by shared accounts, and order hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.frames import conform_to_schema
from tillstream.operators.graphs import (
    connected_components,
    find_nearest_sources,
    find_tree_roots,
)
from tillstream.operators.joins import skew_join
from tillstream.plans.coupons import (
    IS_CLAIM,
    LIVE_RULE,
    CouponRule,
    find_flagged_windows,
    with_arrival_millis,
)
from tillstream.scratch import materialize
from tillstream.sources.archive import Archive
from tillstream.sources.topics import EVENT, ORDER


def find_device_rings(events: DataFrame) -> DataFrame:
    """Assign each claiming device to a ring, its connected component in the device-account claim graph.

    Each account is replaced by its minimum device ID, which produces a device-only graph with no
    more edges than there are device-account pairs.
    """
    device_accounts = materialize(
        events.filter(IS_CLAIM).select("mid", "uid").distinct()
    )
    edges = skew_join(
        device_accounts,
        device_accounts.groupBy("uid").agg(F.expr("min(mid) AS anchor")),
        ["uid"],
    )
    components = connected_components(
        edges.selectExpr("mid AS a", "anchor AS b")
    ).withColumnRenamed("node", "mid")
    devices = materialize(
        edges.groupBy("mid")
        .agg(F.expr("count_if(mid = anchor) AS n_anchored"))
        .join(components, "mid", "left")
        .selectExpr("mid", "coalesce(component, mid) AS ring_id", "n_anchored")
    )
    ring_sizes = devices.groupBy("ring_id").agg(
        F.expr("count(*) AS n_devices"), F.expr("sum(n_anchored) AS n_accounts")
    )
    return skew_join(devices, ring_sizes, ["ring_id"]).select(
        "mid", "ring_id", "n_devices", "n_accounts"
    )


def compute_hops_from_alerts(events: DataFrame, rule: CouponRule) -> DataFrame:
    """Return the nearest flagged device and hop count for each device reachable through shared accounts."""
    edges = materialize(
        events.selectExpr("mid AS node", "uid AS hub").dropna().distinct()
    )
    nearest_sources = find_nearest_sources(
        edges, find_flagged_windows(events, rule).selectExpr("mid AS node")
    )
    return nearest_sources.selectExpr("node AS mid", "hops", "source AS nearest_source")


def resolve_order_families(orders: DataFrame) -> DataFrame:
    """Resolve each order's root order, family size and family revenue. ``orders`` is scanned multiple times."""
    children = orders.filter("parent_order_id IS NOT NULL").selectExpr(
        "id AS node", "parent_order_id AS parent"
    )
    roots = find_tree_roots(
        skew_join(children, orders.selectExpr("id AS parent"), ["parent"], "left_semi")
    )
    orders_with_roots = orders.join(
        roots, F.col("id") == F.col("node"), "left"
    ).selectExpr(
        "id AS order_id",
        "total_amount",
        "nvl2(node, root, id) AS root_id",
        "nvl2(node, depth, 0) AS depth",
    )
    family_totals = orders_with_roots.groupBy("root_id").agg(
        F.expr("count(*) AS family_size"),
        F.expr("coalesce(sum(total_amount), 0) AS family_amount"),
    )
    return conform_to_schema(
        skew_join(orders_with_roots, family_totals, ["root_id"], "left").withColumn(
            "in_loop", F.isnull("root_id")
        ),
        "order_id string, root_id string, depth int, family_size bigint, family_amount double, in_loop boolean",
    )


def coupon_abuse_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into rings that claim coupons through shared accounts."""
    return find_device_rings(Archive(spark, data_dir).good(EVENT, "uid", "evid"))


def alert_neighbour_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all devices connected to a flagged device through shared accounts, with their hop counts."""
    events = with_arrival_millis(Archive(spark, data_dir).good(EVENT, "uid", "evid"))
    return compute_hops_from_alerts(
        materialize(events.select("mid", "uid", "evid", "arrived_ms")), LIVE_RULE
    )


def order_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order's root in the parent-child hierarchy, with the family's total revenue."""
    columns = ("id", "parent_order_id", "total_amount")
    return resolve_order_families(
        materialize(Archive(spark, data_dir).latest(ORDER, *columns).select(*columns))
    )
