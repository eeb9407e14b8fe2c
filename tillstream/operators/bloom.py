"""A Bloom filter stored as a table, so it can exceed a single machine's memory.

This is a split-block filter: each key hashes to one block of eight 64-bit words and sets one bit in
each word. Building is a plain aggregation, and probing is an equi-join on the block index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import skew_join

_WORDS = range(8)
# About 21 bits per key, for a false positive rate of 2 in 10,000.
_KEYS_PER_BLOCK = 24


def _hash_columns(key: Sequence[str], n_blocks: int) -> dict[str, Column]:
    return {
        "block": F.pmod(F.xxhash64(*key), F.lit(n_blocks)),
        "_bits": F.xxhash64(F.lit("bits"), *key),
    }


def _bit_mask_sql(word: int) -> str:
    return f"shiftleft(1L, CAST(shiftright(_bits, {6 * word}) & 63 AS INT))"


def build_bloom_filter(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build the blocks of a Bloom filter sized for the distinct keys in ``df``, which is read twice."""
    n_blocks = (
        df.select(F.approx_count_distinct(F.xxhash64(*key))).first()[0]
        // _KEYS_PER_BLOCK
        + 1
    )
    words = (F.expr(f"bit_or({_bit_mask_sql(word)}) AS word_{word}") for word in _WORDS)
    blocks = df.withColumns(_hash_columns(key, n_blocks)).groupBy("block").agg(*words)
    return blocks.withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))


def filter_definitely_absent(
    df: DataFrame, bloom_filter: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is definitely not in the Bloom filter. False positives are dropped too."""
    n_blocks = bloom_filter.select(F.max("n_blocks")).first()[0] or 1
    probed = skew_join(
        df.withColumns(_hash_columns(key, n_blocks)), bloom_filter, ["block"], "left"
    )
    has_unset_bit = " OR ".join(
        f"(coalesce(word_{word}, 0) & {_bit_mask_sql(word)}) = 0" for word in _WORDS
    )
    return probed.filter(has_unset_bit).select(*df.columns)
