"""SKU recommendations based on the most popular purchases among buyers with similar preferences.

Buyers are clustered by expectation maximisation on a mixture of multinomials. Every step is a join
and an aggregation over the purchases, so the full SKU-SKU and buyer-SKU cross products are never
materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import parse_utc_micros
from tillstream.operators.joins import skew_join
from tillstream.operators.ranking import top_per_key
from tillstream.operators.running import (
    RunningAggregate,
    with_range_blocks,
    with_running_aggregates,
)
from tillstream.plans.sales import load_archived_order_lines
from tillstream.scratch import materialize
from tillstream.sources.archive import Archive

DEFAULT_CUTOFF = "2024-03-18"

# Smoothing pseudo-count per cluster, split by overall popularity, so that every SKU has a nonzero probability.
_PRIOR_PURCHASES = 200


def fit_preference_clusters(
    purchases: DataFrame, n_groups: int = 16, n_iterations: int = 2
) -> DataFrame:
    """Return each ``sku_id`` with ``chances``, an array of its purchase probability in each cluster.

    Clusters are initialised from the buyers of the best-selling SKUs, one cluster per SKU.
    """
    sku_popularity = (
        purchases.groupBy("sku_id").count().orderBy(F.desc("count"), "sku_id")
    )
    seeds = F.lit([row.sku_id for row in sku_popularity.head(n_groups - 1)]).cast(
        "array<string>"
    )
    first_seed = F.min(F.nullifzero(F.array_position(seeds, F.col("sku_id"))))
    sku_probs = _estimate_sku_probabilities(
        purchases,
        purchases.groupBy("user_id").agg(F.zeroifnull(first_seed).alias("taste")),
        n_groups,
    )
    for _ in range(n_iterations - 1):
        sku_probs = _estimate_sku_probabilities(
            purchases, _assign_clusters(purchases, sku_probs, n_groups), n_groups
        )
    return sku_probs


def _estimate_sku_probabilities(
    purchases: DataFrame, assignments: DataFrame, n_groups: int
) -> DataFrame:
    clusters = range(n_groups)
    counts = materialize(
        skew_join(purchases, assignments, ["user_id"])
        .groupBy("sku_id")
        .agg(
            F.expr("count(*) AS n"),
            *(
                F.expr(f"count_if(taste = {cluster}) AS n_{cluster}")
                for cluster in clusters
            ),
        )
    )
    sums_sql = ", ".join(f"sum(n_{cluster}) AS n_{cluster}" for cluster in clusters)
    probs_sql = ", ".join(
        f"(n_{cluster} + {_PRIOR_PURCHASES} * n / total.n) / (total.n_{cluster} + {_PRIOR_PURCHASES})"
        for cluster in clusters
    )
    with_total = counts.withColumn(
        "total", counts.selectExpr(f"struct(sum(n) AS n, {sums_sql})").scalar()
    )
    return with_total.selectExpr("sku_id", f"array({probs_sql}) AS chances")


def _assign_clusters(
    purchases: DataFrame, sku_probs: DataFrame, n_groups: int
) -> DataFrame:
    # Fixed-point sums (integer millionths) are order-independent, so ties always resolve to the same cluster.
    log_likelihoods_sql = ", ".join(
        f"sum(CAST(1e6 * ln(chances[{cluster}]) AS BIGINT))"
        for cluster in range(n_groups)
    )
    by_buyer = skew_join(purchases, sku_probs, ["sku_id"]).groupBy("user_id")
    return by_buyer.agg(
        F.expr(f"array({log_likelihoods_sql}) AS fits"), F.expr("count(*) AS n_bought")
    ).selectExpr(
        "user_id",
        "n_bought",
        "CAST(array_position(fits, array_max(fits)) - 1 AS INT) AS taste",
    )


def recommend(purchases: DataFrame, n: int = 10, n_groups: int = 16) -> DataFrame:
    """Return each buyer's top ``n`` unpurchased SKUs. ``purchases`` must be distinct and is read multiple times.

    For a buyer of ``k`` SKUs, the results are guaranteed to be in the top ``k + n`` of the cluster's ranking.
    """
    sku_probs = fit_preference_clusters(purchases, n_groups)
    sku_scores = sku_probs.selectExpr(
        "sku_id", "posexplode(chances) AS (taste, score)"
    ).withColumn("rarity", -F.col("score"))
    order = ["rarity", "sku_id"]
    ranking = with_running_aggregates(
        with_range_blocks(sku_scores, ["taste", *order]),
        ["taste"],
        order,
        place=RunningAggregate(F.sum, "1"),
    )
    candidate_ranks = _assign_clusters(purchases, sku_probs, n_groups).selectExpr(
        "user_id", "taste", f"explode(sequence(1, n_bought + {n})) AS place"
    )
    candidates = skew_join(candidate_ranks, ranking, ["taste", "place"]).join(
        purchases, ["user_id", "sku_id"], "left_anti"
    )
    return top_per_key(candidates, ["user_id"], ["place"], n, "rec_rank").select(
        "user_id", "rec_rank", "sku_id", "score"
    )


def sku_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten unpurchased SKUs per buyer, training on orders before ``cutoff``."""
    order_lines = load_archived_order_lines(Archive(spark, data_dir), "sku_id").filter(
        f"created_ms < {parse_utc_micros(cutoff) // 1000}"
    )
    return recommend(
        materialize(order_lines.select("user_id", "sku_id").dropna().distinct())
    )
