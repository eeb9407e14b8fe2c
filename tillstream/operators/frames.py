"""Helpers for aligning DataFrame schemas."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match a DDL schema."""
    return df.to(StructType.fromDDL(schema))


def string_columns_ddl(*names: str) -> str:
    """Return DDL declaring each name as a string column."""
    return ", ".join(f"{name} string" for name in names)
