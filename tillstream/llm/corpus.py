"""Helpers for reading a corpus, deriving document keys and joining results back to the input rows."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.files import HadoopPath
from tillstream.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
# In Java regexes, whitespace is the space character and ASCII codes 9 to 13.
WORD_PATTERN = r"\S+"
DOC_KEY = ["doc", "variant"]
DOC_KEY_SCHEMA = "doc bigint, variant int"
BROADCAST_BYTES = 32 << 20

_BYTES_PER_SCAN_TASK = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file-backed table across all cores if it is large enough to benefit but its scan would not use them all."""
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(files) >= parallelism:
        return df
    scan_tasks = (
        sum(HadoopPath(spark, unquote(file)).size() for file in files)
        // _BYTES_PER_SCAN_TASK
    )
    return df.repartition(parallelism) if 0 < scan_tasks < parallelism else df


def text() -> Column:
    return F.coalesce("text", F.lit(""))


def lower_ascii(value: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(value) == F.length(value), F.lower(value)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of optimizer rewrites."""
    return F.transform(F.array(value), body)[0]


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def is_held_out(n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the first of ``n_folds`` folds. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(False)
    )


def document_key() -> dict[str, Column]:
    """Return the two non-null key columns that identify and order documents."""
    surrogate_id = F.shiftrightunsigned(F.xxhash64(text()), 2) + (1 << 62)
    return {
        "doc": F.coalesce(F.col("doc_id").cast("bigint"), surrogate_id),
        "variant": F.hash(text()),
    }


def select_keyed_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only the document key, the text (empty if null) and ``extra_cols``."""
    return docs.select(
        *(value.alias(name) for name, value in document_key().items()),
        text().alias("text"),
        *extra_cols,
    )


def enrich_from_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    columns: Callable[[Column], dict[str, Column]],
    key: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``columns(match)`` to each row, where ``match`` is its lookup row as a struct, or null if unmatched.

    ``lookup_df`` must have at most one row per join ``key``, which defaults to the document key.
    """
    joined_df, match_col = _join_lookup(df, lookup_df, key or document_key())
    return joined_df.withColumns(columns(F.col(match_col))).drop(match_col)


def filter_by_lookup(
    docs: DataFrame, lookup_df: DataFrame, condition: Callable[[Column], Column]
) -> DataFrame:
    """Filter documents by ``condition``, which receives the lookup row as a struct, or null if unmatched."""
    joined_df, match_col = _join_lookup(docs, lookup_df, document_key())
    return joined_df.filter(condition(F.col(match_col))).drop(match_col)


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` as a uniquely named struct column and return the result and that column's name."""
    match_col = "_match"
    while any(name.lower().startswith(match_col) for name in df.columns):
        match_col += "_"
    key_cols = [f"{match_col}{i}" for i in range(len(key))]
    left = df.withColumns(dict(zip(key_cols, key.values())))
    right = lookup_df.select(*key, F.struct("*")).toDF(*key_cols, match_col)
    # Also joining on the key's hash lets AQE split a skewed key even if ``lookup_df`` is an aggregate.
    left, right = (
        side.withColumn(f"{match_col}hash", F.xxhash64(*key_cols))
        for side in (left, right)
    )
    join_keys = [f"{match_col}hash", *key_cols]
    return left.join(right, join_keys, "left").drop(*join_keys), match_col


def merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into one ``spans`` array per document."""
    # With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    sorted_bounds = (
        F.sort_array(F.collect_list(F.col(name).cast("int"))).alias(name)
        for name in ("start", "end")
    )
    bounds_df = spans.groupBy(*DOC_KEY).agg(*sorted_bounds)
    merged_df = bounds_df.selectExpr(
        *DOC_KEY,
        "filter(start, (place, i) -> nvl(place > get(`end`, i - 1), true)) AS start",
        "filter(`end`, (place, i) -> nvl(place < get(start, i + 1), true)) AS `end`",
    )
    return merged_df.select(*DOC_KEY, F.arrays_zip("start", "end").alias("spans"))


def spans_or_empty(match: Column) -> Column:
    """Return the spans of a ``merge_document_spans`` row, or an empty array if ``match`` is null."""
    return F.coalesce(
        match["spans"], F.array().cast("array<struct<start: int, end: int>>")
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def count_parts(docs: DataFrame, bytes_per_partition: float) -> int:
    """Return the number of partitions of the target size needed to hold the text, at least one per core."""
    total_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        int(total_bytes / bytes_per_partition) + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a conservative size estimate for ``df`` is within the broadcast threshold."""
    estimated_bytes = df.select(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + 32)
    ).first()[0]
    return (estimated_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if is_broadcastable(df) else df
