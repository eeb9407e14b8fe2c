"""Score the likelihood of each text under a context-mixing model and a unigram baseline."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    byte_lengths,
    hash_strings,
    offsets_to_parent_indices,
    split_words,
)
from tillstream.llm.context_mixing import (
    LanguageModel,
    count_ngrams,
    train_language_model,
)
from tillstream.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    enrich_from_lookup,
    is_held_out,
    select_keyed_text,
    read_documents,
    stored,
)
from tillstream.llm.counting import ShardCounts, with_corpus_counts

SMOOTHING = 0.1

_TOKEN_STATS_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, trains boolean, n_bytes bigint, "
    "n_tokens bigint, n_known bigint, log_counts double, vocabulary_share double"
)


def score_likelihood(
    docs: DataFrame, is_training: Column, model: LanguageModel | None = None
) -> DataFrame:
    """Score every row, training on the rows where ``is_training`` is true.

    ``score`` is the model's log10 probability of the ASCII-lowercased text and its end-of-text marker, and
    ``bits_per_byte`` is the same as a rate. The model is trained here unless provided, and stays fixed while scoring.

    The baseline's tokens are the words plus an end-of-text marker. ``base_score`` is their log10 probability
    based on their counts among the ``train_tokens``, with additive smoothing of ``SMOOTHING``. ``n_known``
    is how many of the ``n_tokens`` occur in the training data.

    A null text is treated as empty and scored on its end-of-text marker alone. A null ``is_training`` is
    treated as false. Duplicate rows each count in training and get the same scores. Without training rows,
    all bytes are equally likely.
    """
    ngram_counts = count_ngrams(docs, is_training)
    bits = stored(
        (model or train_language_model(ngram_counts)).bits(docs, ngram_counts)
    )

    texts = select_keyed_text(
        docs, F.coalesce(is_training, F.lit(False)).alias("trains")
    )
    token_stats = stored(
        with_corpus_counts(
            texts, _count_tokens, "binary", _aggregate_token_stats, _TOKEN_STATS_SCHEMA
        )
    )
    training_totals = token_stats.filter("trains").selectExpr(
        "nvl(sum(n_tokens), 0)", "round(nvl(sum(vocabulary_share), 0))"
    )
    n_tokens, vocabulary_size = training_totals.first()
    log_total = math.log10(n_tokens + SMOOTHING * (vocabulary_size + 1))

    def build_score_columns(stats: Column) -> dict[str, Column]:
        return {
            "n_tokens": stats["n_tokens"],
            "n_known": stats["n_known"],
            "train_tokens": F.lit(n_tokens).cast("bigint"),
            "base_score": stats["log_counts"] - stats["n_tokens"] * log_total,
            "score": -stats["bits"] * math.log10(2),
            "bits_per_byte": stats["bits"] / (stats["n_bytes"] + 1),
        }

    return enrich_from_lookup(
        docs,
        token_stats.dropDuplicates(DOC_KEY).join(bits, DOC_KEY),
        build_score_columns,
    )


def _count_tokens(rows: pa.Table) -> ShardCounts:
    words, offsets = split_words(pc.ascii_lower(rows["text"].combine_chunks()))
    end_markers = pa.repeat(b"", len(rows))
    tokens = pa.concat_arrays([words, end_markers]).dictionary_encode()
    row_idx = np.concatenate([offsets_to_parent_indices(offsets), np.arange(len(rows))])
    key_idx = tokens.indices.to_numpy()
    counts = np.bincount(
        key_idx[rows["trains"].to_numpy()[row_idx]], minlength=len(tokens.dictionary)
    )
    return ShardCounts(
        tokens.dictionary, hash_strings(tokens.dictionary), counts, row_idx, key_idx
    )


def _aggregate_token_stats(
    rows: pa.Table, tally: ShardCounts, totals: np.ndarray
) -> pa.Table:
    def sum_per_row(values_by_key: np.ndarray) -> np.ndarray:
        return np.bincount(tally.row, values_by_key[tally.key])

    return pa.table(
        {
            **{name: rows[name] for name in (*DOC_KEY, "trains")},
            "n_bytes": byte_lengths(rows["text"].combine_chunks()),
            "n_tokens": np.bincount(tally.row),
            "n_known": sum_per_row(totals > 0).astype(np.int64),
            "log_counts": sum_per_row(np.log10(totals + SMOOTHING)),
            # Each token's shares sum to one over all training rows, so their total is the vocabulary size.
            "vocabulary_share": sum_per_row(1 / np.maximum(totals, 1)),
        }
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained on 90% of the corpus."""
    scored = score_likelihood(read_documents(spark, data_dir), ~is_held_out(10))
    return scored.withColumn("held_out", is_held_out(10)).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
