"""Running aggregates over keys that are too large for one task.

A window sorts all rows of a key in one task. Here each key's rows are split into blocks along the
sort order. Each block runs its own window, seeded by a carry-in row that aggregates the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.frames import union_all
from tillstream.scratch import materialize

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``F.sum``, ``F.min`` or ``F.max`` of ``value`` up to the current row, or from it onward if ``ahead``.

    Rows that tie in the sort order are all included. If ``inclusive`` is false, the current row is
    excluded and the sort order must have no ties.
    """

    aggregate: Callable[[str], Column]
    value: str
    ahead: bool = False
    inclusive: bool = True

    def sort_order(self, order: Sequence[str]) -> list[Column]:
        return [F.desc(name) if self.ahead else F.asc(name) for name in order]


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    coarse_block: Column | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate column per measure. ``BLOCK_COLUMN`` must be non-decreasing along ``order``.

    If a key may have too many blocks for one task, pass ``coarse_block`` to group them into larger ones.
    ``df`` is read twice, so it should be materialized, cached or end in a shuffle that Spark can reuse.
    """
    block_aggs, carry_cols, running_cols = [], {}, {}
    for name, measure in measures.items():
        agg_expr = measure.aggregate(name)
        key_window = Window.partitionBy(*key).orderBy(
            *measure.sort_order([BLOCK_COLUMN])
        )
        block_window = Window.partitionBy(*key, BLOCK_COLUMN).orderBy(
            "_is_row", *measure.sort_order(order)
        )
        block_aggs.append(agg_expr.alias(name))
        carry_cols[name] = agg_expr.over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        running_cols[name] = agg_expr.over(
            block_window
            if measure.inclusive
            else block_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    values = df.withColumns(
        {"_is_row": F.lit(True)}
        | {name: F.expr(spec.value) for name, spec in measures.items()}
    )
    blocks = values.groupBy(*key, BLOCK_COLUMN).agg(*block_aggs)
    if coarse_block is None:
        carry_rows = blocks.withColumns(carry_cols)
    else:
        exclusive_measures = {
            name: replace(measure, value=name, inclusive=False)
            for name, measure in measures.items()
        }
        grouped = blocks.withColumns(
            {"_fine": F.col(BLOCK_COLUMN), BLOCK_COLUMN: coarse_block}
        )
        carry_rows = (
            with_running_aggregates(grouped, key, ["_fine"], **exclusive_measures)
            .drop(BLOCK_COLUMN)
            .withColumnRenamed("_fine", BLOCK_COLUMN)
        )
    return (
        union_all([values, carry_rows])
        .withColumns(running_cols)
        .filter("_is_row")
        .drop("_is_row")
    )


def with_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order`` and add the partition ID as ``BLOCK_COLUMN``.

    Range boundaries are sampled, so the result is materialized to give all readers the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )
