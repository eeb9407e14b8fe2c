"""As-of and time range joins that avoid enumerating matching row pairs.

Each join enriches ``left`` with a value derived from the ``right`` rows that share its key and are close
in time. Times must be non-null integers. Each key's timeline is split into time buckets, so the work
is linear and even a heavily skewed key is spread over many tasks. Duplicate rows land in the same
bucket, so callers should deduplicate first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import floor_to
from tillstream.operators.frames import union_all
from tillstream.operators.running import (
    BLOCK_COLUMN,
    RunningAggregate,
    with_running_aggregates,
)

SLICES = 1 << 14
MIN_HOT_KEY_ROWS = 1000


def has_hot_key(key: Sequence[str], *dfs: DataFrame) -> bool:
    """Check if any key, including null, has at least ``MIN_HOT_KEY_ROWS`` rows and exceeds an average shuffle partition."""
    counts = union_all([df.select(*key) for df in dfs]).groupBy(*key).count()
    max_count, total = counts.selectExpr(
        "nvl(max(count), 0)", "nvl(sum(count), 0)"
    ).first()
    return (
        max_count >= MIN_HOT_KEY_ROWS
        and max_count
        * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > total
    )


def _mark(right: DataFrame, key: Sequence[str], time_col: str) -> Column:
    return F.struct(
        time_col, *(name for name in right.columns if name not in (*key, time_col))
    )


def _deduplicate_right_rows(
    right: DataFrame, key: Sequence[str], time_col: str, effective_time: Column
) -> DataFrame:
    """Keep one ``_mark`` per key and ``effective_time``: the maximum struct of the time and other non-key columns."""
    max_struct = F.max(_mark(right, key, time_col)).alias("_mark")
    return (
        right.dropna(subset=list(key))
        .groupBy(*key, effective_time.alias(time_col))
        .agg(max_struct)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    time_col: str,
    *,
    block: int,
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Add the nearest ``right`` row at or before each ``left`` row's time, at or after it, or both.

    ``before`` and ``after`` name the output columns. Each is null or a struct of the match's time and
    other non-key columns, with ties resolved to the greatest struct. Each bucket of width ``block`` is
    split into ``SLICES`` that are sorted separately, so even bursts are spread across tasks.
    ``left`` is read twice.
    """
    timeline = union_all(
        [left, _deduplicate_right_rows(right, key, time_col, F.col(time_col))]
    )
    directions = (
        (before, RunningAggregate(F.max, "_mark")),
        (after, RunningAggregate(F.min, "_mark", ahead=True)),
    )
    measures = {name: measure for name, measure in directions if name}
    sliced = timeline.withColumn(BLOCK_COLUMN, floor_to(time_col, block // SLICES + 1))
    return (
        with_running_aggregates(
            sliced, key, [time_col], floor_to(BLOCK_COLUMN, block), **measures
        )
        .filter("_mark IS NULL")
        .drop("_mark", BLOCK_COLUMN)
    )


def bounded_asof_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    time_col: str,
    *,
    since: int,
    until: int,
    before: str,
) -> DataFrame:
    """Run a backward ``asof_join`` for ``left`` rows known to lie between ``since`` and ``until``.

    Older ``right`` rows are collapsed per key before the shuffle, and the whole range is a single sliced bucket.
    """
    deduplicated = _deduplicate_right_rows(
        right.filter(F.col(time_col) <= until),
        key,
        time_col,
        F.greatest(time_col, F.lit(since)),
    )
    sliced = union_all([left, deduplicated]).withColumn(
        BLOCK_COLUMN, floor_to(time_col, (until - since) // SLICES + 1)
    )
    return (
        with_running_aggregates(
            sliced, key, [time_col], **{before: RunningAggregate(F.max, "_mark")}
        )
        .filter("_mark IS NULL")
        .drop("_mark", BLOCK_COLUMN)
    )


def unbucketed_asof_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], time_col: str, *, before: str
) -> DataFrame:
    """Run a backward ``asof_join`` in a single shuffle, for inputs where ``has_hot_key`` is false."""
    right_structs = right.dropna(subset=list(key)).select(
        *key, time_col, _mark(right, key, time_col).alias("_mark")
    )
    latest = F.max("_mark").over(Window.partitionBy(*key).orderBy(time_col))
    return (
        union_all([left, right_structs])
        .withColumn(before, latest)
        .filter("_mark IS NULL")
        .drop("_mark")
    )


def range_max_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    time_col: str,
    *,
    reach: int,
    before: str,
    after: str,
) -> DataFrame:
    """Add the maximum ``right`` values within ``reach`` of each ``left`` row's time, bounds inclusive.

    The ``before`` column of ``right`` is maximised up to the row's time, and ``after`` from that time onward.
    With buckets of width ``reach``, each range is a suffix of one bucket plus a prefix of the next,
    both split at the row's offset, so one shuffle and running maxima are enough.
    """
    tagged_left = left.selectExpr("*", "0 AS _side", "true AS _is_row")
    replicated_right = right.selectExpr(
        *key, time_col, before, after, "explode(array(-1, 0, 1)) AS _side"
    )
    timeline = union_all([tagged_left, replicated_right]).withColumns(
        {
            BLOCK_COLUMN: floor_to(f"{time_col} - _side * {reach}L", reach),
            "_offset": F.expr(f"pmod({time_col}, {reach})"),
        }
    )
    bucket_window = Window.partitionBy(*key, BLOCK_COLUMN)
    asc_window = bucket_window.orderBy("_offset")
    desc_window = bucket_window.orderBy(F.desc("_offset"))

    def get_range_max(name: str, first_side: int) -> Column:
        first, second = (
            F.expr(f"max(IF(_side = {side}, {name}, NULL))")
            for side in (first_side, first_side + 1)
        )
        return F.greatest(first.over(desc_window), second.over(asc_window))

    with_maxima = timeline.withColumns(
        {before: get_range_max(before, -1), after: get_range_max(after, 0)}
    )
    return with_maxima.filter("_is_row").drop(
        "_side", "_is_row", BLOCK_COLUMN, "_offset"
    )


def _get_bucket_boundaries(
    df: DataFrame, key: Sequence[str], time_col: str, length: int | str
) -> DataFrame:
    """Return the last time (``_last``) in each bucket of width ``length`` and the first in the next (``_next``)."""
    return (
        df.selectExpr(*key, time_col, "explode(array(0L, 1L)) AS _ahead")
        .groupBy(
            *key,
            floor_to(f"{time_col} - _ahead * {length}", length).alias(BLOCK_COLUMN),
        )
        .agg(
            F.expr(f"max(IF(_ahead = 0, {time_col}, NULL)) AS _last"),
            F.expr(f"min(IF(_ahead = 1, {time_col}, NULL)) AS _next"),
        )
    )


def find_gap_starts(
    df: DataFrame, key: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Return each key and time that has no later row for the same key within ``gap``."""
    boundaries = _get_bucket_boundaries(df, key, time_col, gap).filter(
        f"_last IS NOT NULL AND (_next IS NULL OR _next - _last > {gap})"
    )
    return boundaries.selectExpr(*key, f"_last AS {time_col}")


def flag_matches_in_range(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    time_col: str,
    *,
    start: str,
    length: int | str,
    flag: str,
) -> DataFrame:
    """Add a ``flag`` column that is true if a ``right`` row with the same key lies in ``[start, start + length)``.

    ``length`` is a number or one of the key columns. With buckets of that width, only the last time in
    one bucket and the first in the next need to be checked.
    """
    boundaries = _get_bucket_boundaries(right, key, time_col, length)
    joined = left.withColumn(BLOCK_COLUMN, floor_to(start, length)).join(
        boundaries, [*key, BLOCK_COLUMN], "left"
    )
    has_match = F.expr(
        f"coalesce(_last >= {start} OR _next < {start} + {length}, false)"
    )
    return joined.withColumn(flag, has_match).drop(BLOCK_COLUMN, "_last", "_next")


def count_trailing_distinct(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    length: int,
    count: str,
) -> DataFrame:
    """Return each key and time in ``df`` with the ``count`` of distinct values in a trailing window of ``length``.

    Within a bucket of that width, a value is counted until its last occurrence in the previous bucket
    expires, and again from its first occurrence in this bucket. The count is the running sum of these deltas.
    """
    occurrences = df.selectExpr(
        *key, time_col, value_col, "explode(array(0L, 1L)) AS _behind"
    )
    presence = occurrences.groupBy(
        *key,
        value_col,
        floor_to(f"{time_col} + _behind * {length}", length).alias(BLOCK_COLUMN),
    ).agg(
        F.expr(f"min(IF(_behind = 0, {time_col}, NULL)) AS _seen"),
        F.expr(f"max(IF(_behind = 1, {time_col}, NULL)) + {length} AS _lapses"),
    )
    deltas = presence.selectExpr(
        *key,
        BLOCK_COLUMN,
        f"""stack(3, nvl2(_lapses, {BLOCK_COLUMN}, NULL), 1,
                     nvl2(_lapses, least(_lapses, _seen), NULL), -1,
                     _seen, 1) AS ({time_col}, _step)""",
    ).filter(f"{time_col} IS NOT NULL")
    query_times = df.select(
        *key,
        time_col,
        floor_to(time_col, length).alias(BLOCK_COLUMN),
        F.expr("true AS _asked"),
    )
    timeline = union_all([deltas, query_times]).groupBy(*key, BLOCK_COLUMN, time_col)
    net_deltas = timeline.agg(
        F.expr("sum(_step) AS _step"), F.expr("max(_asked) AS _asked")
    )
    running_counts = net_deltas.withColumn(
        count,
        F.sum("_step").over(Window.partitionBy(*key, BLOCK_COLUMN).orderBy(time_col)),
    )
    return running_counts.filter("_asked").select(*key, time_col, count)
