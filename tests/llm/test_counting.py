"""Tests for corpus-wide counts on input skewed by a heavily duplicated row."""

import numpy as np
import pyarrow as pa
import pytest

from tillstream.llm import counting
from tillstream.llm.batches import hash_strings
from tillstream.llm.corpus import select_keyed_text


@pytest.mark.alone
def test_heavily_duplicated_row_is_fully_counted_without_shard_skew(spark, monkeypatch):
    def count_shard(shard):
        texts = shard["text"].combine_chunks().cast(pa.binary()).dictionary_encode()
        keys = texts.dictionary
        key_indices = texts.indices.to_numpy()
        return counting.ShardCounts(
            keys,
            hash_strings(keys),
            np.bincount(key_indices),
            np.arange(len(shard)),
            key_indices,
        )

    def finalize_shard(shard, shard_counts, totals):
        return pa.table(
            {
                "text": shard["text"],
                "n": totals[shard_counts.key],
                "shard_rows": np.full(len(shard), len(shard)),
            }
        )

    monkeypatch.setattr(counting, "count_parts", lambda *_: 40)
    docs = spark.range(6000, numPartitions=40).selectExpr(
        "NULL AS doc_id", "IF(id % 3 = 0, 'x', string(id)) AS text"
    )
    schema = "text string, n bigint, shard_rows bigint"
    counts_df = counting.with_corpus_counts(
        select_keyed_text(docs), count_shard, "binary", finalize_shard, schema
    )
    rows = counts_df.collect()
    assert len(rows) == 6000 and all(
        row.n == (2000 if row.text == "x" else 1) for row in rows
    )
    assert max(row.shard_rows for row in rows) < 600
    assert (
        "ReusedExchange" in counts_df._jdf.queryExecution().executedPlan().toString()
    ), "the texts are shuffled once"
