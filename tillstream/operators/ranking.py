"""Top-N row selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key sorted by ``order``, numbered from 1 in ``rank_col``.

    Catalyst turns the rank filter into a limit that runs before the shuffle, so each input
    partition sends at most ``n`` rows per key, regardless of skew.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key sorted by ``order``, keeping all columns."""
    return top_per_key(df, key, order, 1, "_rank").drop("_rank")
