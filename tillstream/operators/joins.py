"""An equi-join that handles skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df``, which may have a hot key, to a ``lookup`` with few rows per key.

    Spark broadcasts a side that it measures as small. Otherwise it splits skewed partitions, but only
    if both sides come directly from a shuffle and no later step relies on the join's partitioning.
    Neither holds next to an aggregation on the same key. Adding the key's hash to the join key restores
    both conditions and provides a cheap sort prefix. The key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*on)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")
