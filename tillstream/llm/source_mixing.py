"""Upsample and downsample documents so that each source contributes its target share of words."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.corpus import (
    WORD_PATTERN,
    enrich_from_lookup,
    broadcast_if_small,
    indices,
    read_documents,
    stored,
    text,
)

Weights = Mapping[str | None, float] | Sequence[float]

WEIGHT_CYCLE = (5, 2, 1)


def plan_mix(
    docs: DataFrame,
    weights: Weights = WEIGHT_CYCLE,
    budget: float = 1.5,
    max_rate: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    Allocates ``budget`` times the corpus word count across sources by weight. ``weights`` is either a
    mapping by source name (unlisted sources get 0) or a sequence cycled over the sources in code point
    order, nulls last. Targets are capped at ``max_rate`` times the source size, and any excess is
    redistributed to the other sources.

    With rate = target / source size, each document gets floor(rate) copies, plus one more with
    probability equal to the fractional part. Sampling hashes ``seed``, id and text, so it is deterministic.

    Null is treated as a separate source, and a source with no words gets no copies. Null text has size 0.
    Duplicate rows each count towards their source's size and get the same number of copies.
    """
    if (
        min(
            budget,
            max_rate,
            *(weights.values() if isinstance(weights, Mapping) else weights),
        )
        < 0
        or not weights
    ):
        raise ValueError(
            "there must be weights, and neither they nor budget and max_rate may be negative"
        )
    join_key = {
        "unnamed": F.col("source").isNull(),
        "name": F.coalesce("source", F.lit("")),
    }
    word_count = F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("bigint")
    source_sizes = (
        docs.select(*join_key.values(), word_count)
        .toDF(*join_key, "size")
        .groupBy(*join_key)
        .agg(F.sum("size").alias("size"))
    )
    sources = _assign_weights(stored(source_sizes), weights).withColumn(
        "cap", F.col("size") * float(max_rate)
    )
    target = F.least("cap", F.col("weight") * _solve_words_per_weight(sources, budget))
    targets = broadcast_if_small(
        sources.select(*join_key, "size", target.alias("target"))
    )

    def build_plan_columns(source: Column) -> dict[str, Column]:
        rate = source["target"] / F.greatest(source["size"], F.lit(1))
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text()), 11)
            / 2.0**53
        )
        copies = F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("bigint")
        return {
            "size": word_count,
            "source_size": source["size"],
            "target": source["target"],
            "copies": copies,
        }

    return enrich_from_lookup(docs, targets, build_plan_columns, join_key)


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, with a zero-based ``copy`` index."""
    return plan_mix(docs, **options).withColumn(
        "copy", F.explode(indices(F.col("copies").cast("int")))
    )


def _assign_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        map_args = [
            F.lit(item)
            for name, weight in weights.items()
            if name is not None
            for item in (name, float(weight))
        ]
        mapped_weight = F.try_element_at(
            F.create_map(*map_args).cast("map<string, double>"), F.col("name")
        )
        weight = F.when(F.col("unnamed"), float(weights.get(None, 0))).otherwise(
            F.zeroifnull(mapped_weight)
        )
        return source_sizes.withColumn("weight", weight)
    # Sources can be high-cardinality (e.g. web hosts), so number rows per sorted partition and add an offset.
    index_cols = {
        "part": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    indexed = stored(source_sizes.orderBy("unnamed", "name").withColumns(index_cols))
    partition_stats = indexed.groupBy("part").agg(
        F.count("*").alias("n"), F.min("number").alias("first")
    )
    partition_offset = (
        F.sum("n").over(Window.orderBy("part")) - F.col("n") - F.col("first")
    )
    ranked = indexed.join(
        partition_stats.select("part", partition_offset.alias("shift")), "part"
    )
    weight_index = ((F.col("number") + F.col("shift")) % len(weights)).cast("int")
    return stored(
        ranked.select(
            *source_sizes.columns,
            F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
        )
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Use water-filling to find the scale at which the targets, min(weight * scale, cap), exhaust the budget."""
    scale = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * scale
        remaining_words = F.sum("size") * float(budget) - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        next_scale = sources.select(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return scale
        scale = next_scale


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5x the corpus size, with at most two copies."""
    return plan_mix(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )
