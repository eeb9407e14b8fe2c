"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is materialized to shared scratch space, so query plans stay short and a lost executor
costs at most one iteration. No step collects a node's neighbours, so a high-degree node is just a
hot join key.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.files import HadoopPath
from tillstream.operators.frames import union_all
from tillstream.operators.joins import skew_join
from tillstream.scratch import materialize, materialize_all, create_scratch_dir

STEPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (minimum connected node) for undirected edges (``a``, ``b``).

    The minimum node of each component is omitted. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), so a chain of any length converges in a logarithmic number of iterations.
    """

    def deduplicate_and_materialize(links: DataFrame) -> DataFrame:
        return materialize(
            links.groupBy("high", "low").agg(F.expr("max(moved) AS moved"))
        )

    links = deduplicate_and_materialize(
        edges.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low", "true AS moved"
        )
    )
    while not links.filter("moved").isEmpty():
        links = deduplicate_and_materialize(
            _small_star(deduplicate_and_materialize(_large_star(links)))
        )
    return links.selectExpr("high AS node", "low AS component")


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum neighbour of the node in ``endpoint_col``, or null if it has no smaller neighbour."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.expr("min(low) AS least")
    )
    return skew_join(edges, min_neighbours, [endpoint_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(edges, "low")
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = _with_min_neighbour(edges, "high")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node``, its nearest ``source`` (smallest on ties) and the distance in ``hops``.

    Two nodes are neighbours if they share a ``hub`` in ``memberships``. The breadth-first search
    traverses hubs without enumerating node pairs. Each iteration writes the edges of newly visited
    and unvisited nodes to separate partitions, so later iterations never reread settled edges.
    """
    spark = memberships.sparkSession
    scratch_dir = create_scratch_dir(memberships.sparkSession, "hops")
    source_nodes = materialize(sources.selectExpr("node", "node AS source").distinct())
    frontier = source_nodes
    unvisited_edges = memberships.select("node", "hub")
    for hops in count():
        edges = skew_join(unvisited_edges, frontier, ["node"], "left").withColumn(
            "settled", F.expr("nvl2(source, 1, 0)")
        )
        edges.write.parquet(f"{scratch_dir}/hops={hops}", partitionBy="settled")
        if not {"settled=0", "settled=1"}.issubset(
            HadoopPath(spark, f"{scratch_dir}/hops={hops}").names()
        ):
            break
        edges = spark.read.schema(edges.schema).parquet(f"{scratch_dir}/hops={hops}")
        hubs = (
            edges.filter("settled = 1")
            .groupBy("hub")
            .agg(F.expr("min(source) AS source"))
        )
        unvisited_edges = edges.filter("settled = 0").select("node", "hub")
        frontier = (
            skew_join(unvisited_edges, hubs, ["hub"])
            .groupBy("node")
            .agg(F.expr("min(source) AS source"))
        )
    visited = (
        spark.read.schema(f"{edges.schema.toDDL()}, hops int")
        .parquet(scratch_dir)
        .filter("settled = 1 AND hops > 0")
    )
    return source_nodes.withColumn("hops", F.lit(0)).union(
        visited.select("node", "source", "hops").distinct()
    )


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth`` by following ``parent``; both are null if it leads to a cycle.

    Uses pointer jumping, doubling the distance covered in each iteration. While any unresolved node leads
    to a root, each iteration resolves at least one, so an iteration with no progress leaves only cycles.
    """
    pointers = materialize(
        parents.selectExpr(
            "node", "parent AS root", "1L AS depth", "CAST(NULL AS INT) AS closed_in"
        )
    )
    for iteration in count():
        ancestors = pointers.selectExpr(
            "node AS root", "struct(root, depth, closed_in) AS onward"
        )
        advanced = skew_join(
            pointers.filter("closed_in IS NULL"), ancestors, ["root"], "left"
        ).selectExpr(
            "node",
            "coalesce(onward.root, root) AS root",
            "depth + coalesce(onward.depth, 0) AS depth",
            f"IF(onward IS NULL OR onward.closed_in IS NOT NULL, {iteration}, NULL) AS closed_in",
        )
        pointers = materialize(
            union_all([pointers.filter("closed_in IS NOT NULL"), advanced]).hint(
                "rebalance"
            )
        )
        if not pointers.selectExpr(
            f"any(closed_in = {iteration}) AND any(closed_in IS NULL)"
        ).first()[0]:
            break
    return pointers.selectExpr(
        "node",
        "nvl2(closed_in, root, NULL) AS root",
        "nvl2(closed_in, depth, NULL) AS depth",
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` and its weighted PageRank ``score``, given one (``source``, ``target``, ``weight``) per edge.

    Uses power iteration: each step joins the scores to the edges and sums the contributions per node.
    Scores are materialized once per pass of ``STEPS_PER_PASS`` steps, until their L1 change over a pass
    is below ``tolerance``. ``edges`` is read multiple times.
    """
    out_weights = edges.groupBy("source").agg(F.expr("sum(weight) AS total"))
    edges_with_totals = skew_join(edges, out_weights, ["source"])
    transitions = edges_with_totals.selectExpr(
        "source AS node", "target", f"{damping}D * weight / total AS share"
    )
    endpoints = edges.selectExpr(
        f"stack(2, source, {damping}D, target, 0D) AS (node, followed)"
    )
    transitions, nodes = materialize_all(
        transitions, endpoints.groupBy("node").agg(F.expr("max(followed) AS followed"))
    )
    scores = nodes.selectExpr("*", "1D AS score", "0D AS previous")
    for n_passes in count():
        stats = scores.selectExpr(
            "count(*)",
            "sum(score)",
            "sum(score * followed)",
            "sum(abs(score - previous))",
        )
        n_nodes, total_mass, propagated_mass, l1_delta = stats.first()
        scores = scores.withColumn("score", F.col("score") / F.lit(total_mass))
        # The error shrinks by at least the damping factor per pass, even if rounding keeps the scores fluctuating.
        if not n_nodes or min(l1_delta, 2 * damping**n_passes) < tolerance:
            return scores.select("node", "score")
        teleports = scores.withColumns(
            {
                "previous": F.col("score"),
                "score": F.lit((1 - propagated_mass / total_mass) / n_nodes),
            }
        )
        for _ in range(STEPS_PER_PASS):
            contributions = skew_join(transitions, scores, ["node"]).selectExpr(
                "target AS node", "share * score AS score"
            )
            by_node = union_all([teleports, contributions]).groupBy("node")
            scores = by_node.agg(
                *(F.sum(name).alias(name) for name in ("followed", "score", "previous"))
            )
        scores = materialize(scores)
