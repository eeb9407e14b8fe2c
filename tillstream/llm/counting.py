"""Join corpus-wide statistics to documents shard by shard, without collecting or broadcasting them."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    to_list_array,
    iter_chunks,
    distinct,
    find_run_offsets,
)
from tillstream.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, count_parts

SHARD_BYTES = 4 << 20
BUCKET_KEYS = 1 << 16

_SHARDS_PER_BUCKET = 4
_PRIME, _PRIMITIVE_ROOT = (1 << 31) - 1, 48271


class ShardCounts(NamedTuple):
    """Key counts and occurrences for one shard of documents."""

    keys: pa.Array  # the values being counted, such as words
    hashes: np.ndarray  # hash of each key
    counts: np.ndarray  # count of each key in this shard
    row: (
        np.ndarray
    )  # row index of each occurrence; ``key`` holds the matching key index
    key: np.ndarray


class Occurrences(NamedTuple):
    """Occurrences of non-negative integer keys in a batch of texts."""

    keys: np.ndarray  # distinct and sorted
    times: np.ndarray  # occurrence count of each key
    rows: np.ndarray  # row index of each occurrence, grouped by key


def with_corpus_counts(
    texts: DataFrame,
    count_fn: Callable[[pa.Table], ShardCounts],
    key_type: str,
    finalize_fn: Callable[[pa.Table, ShardCounts, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finalize_fn(rows, shard_counts, totals)`` to each shard of keyed texts.

    ``totals`` holds the corpus-wide counts of the shard's keys. Each shard requests each key once,
    and each bucket responds in request order. Even the most frequent key therefore costs one entry
    per shard, and the vocabulary is never collected or broadcast.
    """
    n_parts = count_parts(texts, SHARD_BYTES)

    def prepare_shard(
        rows: pa.Table,
    ) -> tuple[pa.Table, ShardCounts, np.ndarray, np.ndarray]:
        rows = rows.sort_by([(name, "ascending") for name in DOC_KEY])
        shard_counts = count_fn(rows)
        buckets = ((shard_counts.hashes >> np.uint64(32)) % n_parts).astype(
            np.min_scalar_type(n_parts)
        )
        order = np.argsort(buckets, kind="stable")
        return rows, shard_counts, order, buckets[order].astype(np.int64)

    def build_requests(rows: pa.Table) -> pa.Table:
        _, shard_counts, order, buckets = prepare_shard(rows)
        offsets = find_run_offsets(buckets)
        return pa.table(
            {
                "shard": np.full(len(offsets) - 1, rows["shard"][0].as_py()),
                "bucket": buckets[offsets[:-1]],
                "keys": to_list_array(offsets, shard_counts.keys.take(order)),
                "counts": to_list_array(
                    offsets, shard_counts.counts[order].astype(np.int32)
                ),
            }
        )

    def sum_bucket_counts(requests: pa.Table) -> pa.Table:
        keys = requests["keys"].combine_chunks()
        counts = requests["counts"].combine_chunks()
        ids = keys.values.dictionary_encode().indices.to_numpy()
        totals = np.bincount(ids, counts.values.to_numpy()).astype(np.int64)[ids]
        return requests.select(["shard", "bucket"]).append_column(
            "totals", to_list_array(keys.offsets, totals)
        )

    def finalize_shard(rows: pa.Table, responses: pa.Table) -> pa.Table:
        rows, shard_counts, order, _ = prepare_shard(rows)
        totals = np.zeros(len(order), np.int64)
        totals[order] = (
            responses.sort_by("bucket")["totals"].combine_chunks().flatten().to_numpy()
        )
        return finalize_fn(rows, shard_counts, totals)

    shards = _group_by_shard(texts, n_parts)
    requests = shards.applyInArrow(
        build_requests,
        f"shard bigint, bucket bigint, keys array<{key_type}>, counts array<int>",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        sum_bucket_counts, "shard bigint, bucket bigint, totals array<bigint>"
    )
    return shards.cogroup(responses.groupBy("shard")).applyInArrow(
        finalize_shard, schema
    )


def sum_lookup_values(
    texts: DataFrame,
    occurrences_fn: Callable[[pa.Array], Occurrences],
    table: DataFrame,
    bucket_keys: int = BUCKET_KEYS,
) -> DataFrame:
    """Sum the lookup values of each keyed text's occurrences into ``total``.

    ``table`` is a materialized lookup table with every key and its value. Each shard sends one request
    per bucket for its distinct keys. Buckets are replicated and each shard is assigned to one replica
    (``lane``), so a bucket serves a bounded number of keys regardless of corpus size or key skew.
    """
    n_shards = count_parts(texts, SHARD_BYTES)
    n_buckets = table.count() // bucket_keys + 1
    n_replicas = n_shards // (_SHARDS_PER_BUCKET * n_buckets) + 1

    def prepare_shard(
        rows: pa.Table,
    ) -> tuple[list[Occurrences], np.ndarray, np.ndarray]:
        occurrences = [
            occurrences_fn(chunk["text"])
            for chunk in iter_chunks(
                rows.combine_chunks().to_batches(), 2 * SHARD_BYTES
            )
        ]
        keys = distinct(np.concatenate([part.keys for part in occurrences]))
        return (
            occurrences,
            keys,
            np.argsort(
                _hash_to_bucket(keys, n_buckets).astype(np.min_scalar_type(n_buckets)),
                kind="stable",
            ),
        )

    def build_requests(rows: pa.Table) -> pa.Table:
        _, keys, order = prepare_shard(rows)
        buckets = _hash_to_bucket(keys[order], n_buckets)
        offsets = find_run_offsets(buckets)
        shard = np.full(len(offsets) - 1, rows["shard"][0].as_py())
        columns = [
            shard,
            buckets[offsets[:-1]],
            shard % n_replicas,
            to_list_array(offsets, keys[order]),
        ]
        return pa.table(columns, names=["shard", "bucket", "lane", "keys"])

    def look_up_values(requests: pa.Table, lookup: pa.Table) -> pa.Table:
        keys = requests["keys"].combine_chunks()
        lookup = lookup.sort_by("key")
        values = lookup["value"].to_numpy()[
            np.searchsorted(lookup["key"].to_numpy(), keys.values.to_numpy())
        ]
        return requests.select(["shard", "bucket"]).append_column(
            "values", to_list_array(keys.offsets, values)
        )

    def finalize_shard(rows: pa.Table, responses: pa.Table) -> pa.Table:
        occurrences, keys, order = prepare_shard(rows)
        values = np.zeros(len(keys))
        values[order] = (
            responses.sort_by("bucket")["values"].combine_chunks().flatten().to_numpy()
        )
        totals = [
            np.bincount(
                row_idx, np.repeat(values[np.searchsorted(keys, chunk_keys)], counts)
            )
            for chunk_keys, counts, row_idx in occurrences
        ]
        return rows.select(DOC_KEY).append_column(
            "total", pa.array(np.concatenate(totals))
        )

    shards = _group_by_shard(texts, n_shards)
    requests = shards.applyInArrow(
        build_requests, "shard bigint, bucket bigint, lane bigint, keys array<bigint>"
    )
    lookup = table.toDF("key", "value").withColumn(
        "bucket", _hash_to_bucket(F.col("key"), n_buckets)
    )
    replicas = lookup.selectExpr(
        "key",
        "float(value)",
        "bucket",
        f"explode(sequence(0L, {n_replicas - 1}L)) AS lane",
    )
    buckets = requests.groupBy("bucket", "lane").cogroup(
        replicas.groupBy("bucket", "lane")
    )
    responses = buckets.applyInArrow(
        look_up_values, "shard bigint, bucket bigint, values array<float>"
    )
    return shards.cogroup(responses.groupBy("shard")).applyInArrow(
        finalize_shard, f"{DOC_KEY_SCHEMA}, total double"
    )


def _group_by_shard(texts: DataFrame, n_shards: int) -> GroupedData:
    """Group texts into hash shards, salting duplicate rows by input partition ID, which is stable across task retries."""
    return texts.withColumn(
        "shard", F.pmod(F.xxhash64(*DOC_KEY, F.spark_partition_id()), F.lit(n_shards))
    ).groupBy("shard")


def _hash_to_bucket[Numbers: (Column, np.ndarray)](
    keys: Numbers, n_buckets: int
) -> Numbers:
    """Map keys to buckets with a hash that gives identical results in Spark and NumPy."""
    return keys % _PRIME * _PRIMITIVE_ROOT % _PRIME % n_buckets
