"""Append-only Parquet tables that store each batch in its own directory, called a part.

A part is committed once Spark writes its _SUCCESS marker, and is immutable afterwards. Readers
therefore need no locks, interrupted writes are never visible, and replayed batches are skipped.
A part's name encodes its writer and batch range. Compaction writes one part for a range of batches,
which supersedes the parts within that range. Only one process at a time may use a given writer name.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.files import HadoopPath
from tillstream.functions.times import in_time_ranges
from tillstream.operators.joins import skew_join
from tillstream.operators.ranking import first_per_key

# A running job compacts its last 16 batches after every 16th, its last 256 after every 256th, and so on.
COMPACTION_SPANS = (4096, 256, 16)
COMPACTED_FILE_BYTES = 64 << 20
READER_GRACE_S = 3600
# Broadcast lookup keys up to this estimated total size to avoid shuffling the stored rows.
BROADCAST_KEY_BYTES = 64 << 20
# Maximum number of keys for point lookups on the sort column. Each reads a Parquet page of PAGE_ROWS rows.
MAX_POINT_LOOKUP_KEYS = 4096
PAGE_ROWS = 512
# An IN list is pushed down to Parquet as one nested predicate, so long lists are split into chunks.
KEYS_PER_IN_FILTER = 256

_FOLDER_NAME_PATTERN = re.compile(r"_part=([\w-]+)\.(\d+)\.(\d+)\.\w+")
# Suffix for parts that may contain multiple versions of a key.
_UNMERGED_SUFFIX = "_unmerged"
# Suffix encoding a part's time range as hexadecimal offsets from the minimum long value.
_TIME_RANGE_PATTERN = re.compile(r"_from([0-9a-f]+)_to([0-9a-f]+)$")
_MIN_LONG = -(1 << 63)
_MAX_POINT_LOOKUP_KEY_LENGTH = 1024


class Part(NamedTuple):
    """A table directory containing a range of batches from one writer."""

    writer: str
    first_batch: int
    last_batch: int
    path: str


def _needs_merge(parts: Sequence[Part]) -> bool:
    return len(parts) > 1 or any(part.path.endswith(_UNMERGED_SUFFIX) for part in parts)


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    partition_col: str | None = None,
    ordered: str | None = None,
) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df`` on all key columns.

    If the files are partitioned by the key column ``partition_col``, only matching partitions are read. If they are
    sorted by the key column ``ordered``, pages are pruned by its values, or by its min/max range for large key sets.
    """
    matched_df = _try_filter_by_pushdown(df, keys_df, partition_col, ordered)
    return (
        _filter_by_semi_join(df, keys_df, partition_col, ordered)
        if matched_df is None
        else matched_df
    )


def _try_filter_by_pushdown(
    df: DataFrame, keys_df: DataFrame, partition_col: str | None, ordered: str | None
) -> DataFrame | None:
    """Filter by key using predicate pushdown, or return None if the keys exceed the count or length limit."""
    # Hex encoding avoids SQL escaping, and truncation bounds the data collected to the driver.
    key_expr = f"concat_ws(',', {', '.join(f'hex(string({name}))' for name in keys_df.columns)})"
    encoded_keys_df = (
        keys_df.dropna()
        .selectExpr(f"left({key_expr}, {_MAX_POINT_LOOKUP_KEY_LENGTH})")
        .distinct()
        .limit(MAX_POINT_LOOKUP_KEYS + 1)
    )
    encoded_keys = [key for (key,) in encoded_keys_df.collect()]
    if len(encoded_keys) > MAX_POINT_LOOKUP_KEYS or any(
        len(key) == _MAX_POINT_LOOKUP_KEY_LENGTH for key in encoded_keys
    ):
        return None
    conditions = [
        (
            f"{key_expr} IN ({', '.join(map(repr, encoded_keys))})"
            if encoded_keys
            else "false"
        )
    ]
    for field, values in zip(
        keys_df.schema, zip(*(key.split(",") for key in encoded_keys))
    ):
        if field.name in (partition_col, ordered):
            literals = (
                f"{field.dataType.simpleString()}(string(X'{value}'))"
                for value in sorted(set(values))
            )
            in_filters = (
                f"{field.name} IN ({', '.join(chunk)})"
                for chunk in batched(literals, KEYS_PER_IN_FILTER)
            )
            conditions.insert(0, f"({' OR '.join(in_filters)})")
    return df.filter(" AND ".join(conditions))


def _filter_by_semi_join(
    df: DataFrame, keys_df: DataFrame, partition_col: str | None, ordered: str | None
) -> DataFrame:
    key_cols = keys_df.columns
    row_bytes = " + ".join(
        f"16 + zeroifnull(octet_length(CAST({name} AS STRING)))" for name in key_cols
    )
    key_stats = keys_df.selectExpr(
        f"zeroifnull(sum({row_bytes})) AS n_bytes",
        (
            f"collect_set(CAST({partition_col} AS STRING)) AS days"
            if partition_col in key_cols
            else "NULL"
        ),
        (
            f"array(min({ordered}), max({ordered})) AS bounds"
            if ordered in key_cols
            else "NULL"
        ),
    ).first()
    if partition_col in key_cols:
        df = df.filter(F.col(partition_col).cast("string").isin(key_stats.days))
    if ordered in key_cols:
        df = df.filter(F.col(ordered).between(*key_stats.bounds))
    if key_stats.n_bytes <= BROADCAST_KEY_BYTES:
        return df.join(F.broadcast(keys_df), key_cols, "left_semi")
    return skew_join(df, keys_df.distinct(), key_cols, "left_semi")


class AppendTable:
    """An append-only table.

    ``partition_by`` is the date partition column, ``then_by`` a second-level partition column, and
    ``sort_by`` the sort column within files. Methods that accept ``before`` see only this writer's
    batches with a lower batch ID, so a replayed batch reads the same snapshot as its first attempt.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        partition_by: str | None = None,
        then_by: str | None = None,
        sort_by: str | None = None,
        writer: str = "main",
    ):
        if not re.fullmatch(r"[\w-]+", writer):
            raise ValueError(
                f"a writer name may only hold letters, digits, '_' and '-': {writer!r}"
            )
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.writer = writer
        self._divisions = [name for name in (partition_by, then_by) if name]
        self._layout = [name for name in (*self._divisions, sort_by) if name]
        self._known_complete: set[Part] = set()
        self._written: set[Part] = set()
        self._hidden_since: dict[Part, float] = {}

    def parts(self, before: int | None = None) -> list[Part]:
        """Return the committed parts that have not been superseded."""
        candidates = self._folders()
        self._known_complete &= set(candidates)
        if before is not None:
            candidates = [
                part
                for part in candidates
                if part.writer == self.writer and part.last_batch < before
            ]
        active_parts, last_batch_by_writer = [], {}
        for part in sorted(
            candidates, key=lambda part: (part.first_batch, -part.last_batch, part.path)
        ):
            if part.last_batch > last_batch_by_writer.get(
                part.writer, -1
            ) and self._is_complete(part):
                active_parts.append(part)
                last_batch_by_writer[part.writer] = part.last_batch
        return active_parts

    def last_batch(self) -> int:
        """Return this writer's last committed batch ID, or -1 if there is none."""
        return max(
            (part.last_batch for part in self.parts() if part.writer == self.writer),
            default=-1,
        )

    def read(
        self, where: Column | str | None = None, before: int | None = None
    ) -> DataFrame:
        parts = self.parts(before)
        return self._current(self._scan(parts, where), parts)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows this writer wrote in ``batch_id``. Only valid until that batch is compacted."""
        return self._scan(
            [part for part in self.parts(batch_id + 1) if part.first_batch == batch_id]
        )

    def written_since(self, parts: Sequence[Part]) -> DataFrame:
        """Return the rows in parts added since the snapshot given by ``parts``."""
        return self._scan([part for part in self.parts() if part not in parts])

    def lookup(
        self,
        keys_df: DataFrame,
        before: int | None = None,
        where: Column | str | None = None,
    ) -> DataFrame:
        """Return the rows that match a row of ``keys_df`` on all key columns.

        The scan is pruned to the date partitions and sort column values in ``keys_df``.
        """
        parts = self.parts(before)
        df = self._scan(parts, where)
        return self._current(
            (
                filter_by_keys(df, keys_df, self.partition_by, self.sort_by)
                if parts
                else df
            ),
            parts,
        )

    def peek(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Run a best-effort ``lookup``, returning no rows if it would require full partition scans."""
        parts = self.parts(before)
        matched_df = (
            _try_filter_by_pushdown(
                self._scan(parts), keys_df, self.partition_by, self.sort_by
            )
            if parts
            else None
        )
        return (
            self._current(self._scan([]), [])
            if matched_df is None
            else self._current(matched_df, parts)
        )

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Return the distinct rows of ``df`` not yet stored. The sort column must uniquely identify a row."""
        existing_df = self.lookup(df.select(*self._layout), before)
        return df.distinct().join(
            existing_df.select(self.sort_by), self.sort_by, "left_anti"
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` unless this batch is already committed."""
        if batch_id > self.last_batch():
            self._write(self._by_day(df), batch_id, batch_id)

    def rebuild(self, df: DataFrame) -> None:
        """Write ``df`` as a new batch that atomically replaces all of this writer's earlier batches."""
        self._write(self._by_day(df), 0, self.last_batch() + 1)

    def compact(self, since: int = 0, before: int | None = None) -> None:
        """Compact this writer's parts from batch ``since`` onward into one part of large, range-partitioned files."""
        parts = [
            part
            for part in self.parts(before)
            if part.writer == self.writer and part.first_batch >= since
        ]
        if _needs_merge(parts):
            n_files = (
                sum(HadoopPath(self.spark, part.path).size() for part in parts)
                // COMPACTED_FILE_BYTES
                + 1
            )
            # The hash lets range partitioning split a large date partition or a hot key.
            range_cols = [*self._layout, F.xxhash64(*self.schema.names)]
            compacted_df = self._merge(self._scan(parts)).repartitionByRange(
                n_files, *range_cols
            )
            self._write(
                compacted_df,
                parts[0].first_batch,
                parts[-1].last_batch,
                self._joint_suffix(parts),
            )

    def obsolete(self) -> set[Part]:
        """Return this writer's parts that are not needed by new readers or by a replay of its last batch."""
        last_batch_id = self.last_batch()
        older_parts = {
            part
            for part in self._folders()
            if part.writer == self.writer and part.last_batch < last_batch_id
        }
        return older_parts - {*self.parts(), *self.parts(last_batch_id)}

    def tidy(self, next_batch: int, grace_s: float = READER_GRACE_S) -> None:
        """Compact recent parts when due. Call at the start of every batch; safe to run concurrently with it.

        Obsolete parts written by this instance are deleted after a reader grace period of ``grace_s`` seconds.
        """
        span = next(
            (
                span
                for span in COMPACTION_SPANS
                if next_batch and next_batch % span == 0
            ),
            None,
        )
        if span is None:
            return
        self.compact(next_batch - span, next_batch)
        now = time.monotonic()
        for part in self._written & self.obsolete():
            if now - self._hidden_since.setdefault(part, now) >= grace_s:
                HadoopPath(self.spark, part.path).remove()
                self._written.remove(part)
                del self._hidden_since[part]

    def _folders(self) -> list[Part]:
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch,
                HadoopPath(self.spark, self.path).names(),
            ),
        )
        return [
            Part(match[1], int(match[2]), int(match[3]), f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _is_complete(self, part: Part) -> bool:
        is_complete = (
            part in self._known_complete
            or HadoopPath(self.spark, f"{part.path}/_SUCCESS").exists()
        )
        if is_complete:
            self._known_complete.add(part)
        return is_complete

    def _scan(
        self, parts: Sequence[Part], where: Column | str | None = None
    ) -> DataFrame:
        if not parts:
            # Catalyst optimizes away joins and unions with a relation that it knows to be empty.
            return (
                self.spark.range(0)
                .select(F.inline(F.array(F.lit(None).cast(self.schema))))
                .limit(0)
            )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*(part.path for part in parts)).selectExpr(
            *self.schema.names
        )
        return df if where is None else df.filter(where)

    def _by_day(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and rebalance by date, coalescing small partitions and splitting large ones."""
        conformed_df = df.to(self.schema)
        return (
            conformed_df.hint("rebalance", self.partition_by)
            if self.partition_by
            else conformed_df
        )

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, suffix: str = ""
    ) -> None:
        path = f"{self.path}/_part={self.writer}.{first_batch}.{last_batch}.{uuid.uuid4().hex}{suffix}"
        sorted_df = df.sortWithinPartitions(*self._layout) if self.sort_by else df
        writer = sorted_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if self.sort_by:
            writer.option("parquet.page.row.count.limit", PAGE_ROWS)
            writer.option(f"parquet.enable.dictionary#{self.sort_by}", False)
        writer.parquet(path, partitionBy=self._divisions or None)
        self._written.add(Part(self.writer, first_batch, last_batch, path))

    def _joint_suffix(self, parts: Sequence[Part]) -> str:
        """Return the name suffix for the compacted part that replaces ``parts``."""
        return ""

    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge rows read from multiple parts. By default, all rows are retained."""
        return df

    def _current(self, df: DataFrame, parts: Sequence[Part]) -> DataFrame:
        """Resolve ``df``, scanned from ``parts``, into the rows visible to readers."""
        return df


class KeyedTable(AppendTable):
    """A merge-on-read table with one current row per key: the first in ``prefer`` order, then the latest batch.

    ``read`` and ``lookup`` apply their filters before deduplication, so a filter should give the same
    result for all versions of a key. Use ``read_where`` for arbitrary conditions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        key: Sequence[str],
        prefer: Sequence[Column | str] = (),
        **table_options: str | None,
    ):
        super().__init__(
            spark, path, f"{schema}, _batch bigint, _deleted boolean", **table_options
        )
        self.key = list(key)
        self._order = [*prefer, F.desc("_batch")]

    def upsert(self, df: DataFrame, batch_id: int, deleted: str = "false") -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``deleted`` are written as tombstones."""
        self.append(
            df.selectExpr("*", f"{batch_id} AS _batch", f"{deleted} AS _deleted"),
            batch_id,
        )

    def upsert_versions(self, df: DataFrame, batch_id: int) -> None:
        """Upsert any number of rows per key, deferring deduplication to reads and compaction."""
        if batch_id > self.last_batch():
            versions_df = df.selectExpr(
                "*", f"{batch_id} AS _batch", "false AS _deleted"
            )
            self._write(self._by_day(versions_df), batch_id, batch_id, _UNMERGED_SUFFIX)

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions and tombstones."""
        return self._scan(self.parts())

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Atomically replace the stored rows ``old_df`` with ``new_df``, writing only the changes."""
        row_expr = f"struct({', '.join(old_df.columns)})"
        joined_df = new_df.selectExpr(*self.key, f"{row_expr} AS _new").join(
            old_df.selectExpr(*self.key, f"{row_expr} AS _old"), self.key, "full"
        )
        changes_df = joined_df.filter("NOT _new <=> _old").selectExpr(
            "coalesce(_new, _old) AS _row", "_new IS NULL AS _gone"
        )
        self.upsert(changes_df.select("_row.*", "_gone"), batch_id, deleted="_gone")

    def read_where(self, condition: Column, rivals: Column | None = None) -> DataFrame:
        """Return the current rows that match ``condition``.

        For non-matching rows, only a few columns are read, from pages that may contain a version
        superseding a match. The optional ``rivals`` predicate narrows the scan for those versions.
        """
        parts = self.parts()
        df = self._scan(parts, condition)
        if _needs_merge(parts):
            versions_df = filter_by_keys(
                self._scan(parts, rivals),
                df.select(*self.key),
                self.partition_by,
                self.sort_by,
            )
            stale_keys_df = (
                self._merge(versions_df)
                .filter(~condition.eqNullSafe(True))
                .select(*self.key)
            )
            df = df.join(stale_keys_df, self.key, "left_anti").select(*df.columns)
        return self._current(df, parts)

    def read_days(self, *days: str) -> DataFrame:
        """Return the current rows in the given date partitions."""
        return self.read_where(F.col(self.partition_by).cast("string").isin(*days))

    def _merge(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, self._order)

    def _current(self, df: DataFrame, parts: Sequence[Part]) -> DataFrame:
        merged_df = self._merge(df) if _needs_merge(parts) else df
        return merged_df.filter("NOT _deleted").drop("_batch", "_deleted")


class CounterTable(AppendTable):
    """A table of totals per key. Batches append deltas without reading the table, and reads aggregate them.

    Key columns must come first in the schema. Columns in ``greatest`` are aggregated with max instead of sum.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        key: Sequence[str],
        greatest: Sequence[str] = (),
        **table_options: str | None,
    ):
        super().__init__(spark, path, schema, **table_options)
        self.key = list(key)
        self._greatest = greatest

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        self.append(self._merge(deltas_df), batch_id)

    def _merge(self, df: DataFrame) -> DataFrame:
        value_fields = (field for field in self.schema if field.name not in self.key)
        agg_exprs = (
            (F.max if field.name in self._greatest else F.sum)(field.name).cast(
                field.dataType
            )
            for field in value_fields
        )
        return df.groupBy(*self.key).agg(*agg_exprs).toDF(*self.schema.names)

    def _current(self, df: DataFrame, parts: Sequence[Part]) -> DataFrame:
        return self._merge(df) if _needs_merge(parts) else df


class TimelineTable(AppendTable):
    """A time-sorted table whose part names encode their time range, so reads can skip irrelevant parts."""

    def append_between(
        self, df: DataFrame, batch_id: int, first: int, last: int
    ) -> None:
        """Append ``df``, whose times must lie in ``[first, last]``, unless this batch is already committed."""
        if batch_id > self.last_batch():
            self._write(self._by_day(df), batch_id, batch_id, self._suffix(first, last))

    def read_between(
        self, ranges: Sequence[tuple[int, int]], before: int | None = None
    ) -> DataFrame:
        """Return the rows whose time falls in any of the inclusive ``ranges``."""
        part_ranges = ((part, *self._range(part)) for part in self.parts(before))
        parts = [
            part
            for part, first, last in part_ranges
            if any(first <= end and start <= last for start, end in ranges)
        ]
        return self._scan(parts, in_time_ranges(self.sort_by, ranges))

    def newest(self, before: int | None = None) -> int:
        """Return an upper bound on the stored timestamps."""
        return max(
            (self._range(part)[1] for part in self.parts(before)), default=_MIN_LONG
        )

    def _joint_suffix(self, parts: Sequence[Part]) -> str:
        start_times, end_times = zip(*map(self._range, parts))
        return self._suffix(min(start_times), max(end_times))

    @staticmethod
    def _suffix(first: int, last: int) -> str:
        return f"_from{first - _MIN_LONG:x}_to{last - _MIN_LONG:x}"

    @staticmethod
    def _range(part: Part) -> tuple[int, ...]:
        match = _TIME_RANGE_PATTERN.search(part.path)
        return (
            tuple(int(hex_offset, 16) + _MIN_LONG for hex_offset in match.groups())
            if match
            else (_MIN_LONG, ~_MIN_LONG)
        )


class DailyTable(AppendTable):
    """A table with dynamic partition overwrite semantics: a batch replaces only the dates it contains."""

    def replace_days(self, df: DataFrame) -> None:
        """Write ``df`` as a new batch, atomically replacing the date partitions it contains."""
        writer_paths = {
            part.path for part in self._folders() if part.writer == self.writer
        }
        if any(
            f"{self.path}/{name}" not in writer_paths
            for name in HadoopPath(self.spark, self.path).names()
        ):
            raise ValueError(
                f"{self.path} holds something else than a table of days by {self.writer!r}"
            )
        self.append(df, self.last_batch() + 1)

    def _scan(
        self, parts: Sequence[Part], where: Column | str | None = None
    ) -> DataFrame:
        latest_part_by_day = {
            name: part
            for part in parts
            for name in HadoopPath(self.spark, part.path).names()
            if "=" in name
        }
        return super()._scan(
            [
                part._replace(path=f"{part.path}/{day}")
                for day, part in latest_part_by_day.items()
            ],
            where,
        )
