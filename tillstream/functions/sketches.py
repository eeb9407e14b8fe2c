"""HyperLogLog sketches for counting distinct devices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_LG_CONFIG_K = 14


def build_hll_sketch(value_col: str) -> Column:
    """Aggregate a group's values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value_col, _LG_CONFIG_K)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of insertion order.

    An unmerged sketch bases its estimate on its update history. A self-union forces it to use
    its registers, which depend only on the set of values.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
