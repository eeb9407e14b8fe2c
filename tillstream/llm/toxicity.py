"""Toxicity scoring with a factorization machine (Rendle 2010) over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the dot
product of their vectors. An insult combined with a group name can therefore score higher than either alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    to_list_array,
    iter_chunks,
    distinct,
    hash_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    mix_hash64,
    split_words,
    flatten_text_bytes,
)
from tillstream.llm.corpus import (
    DOC_KEY,
    is_held_out,
    select_keyed_text,
    read_documents,
    read_table,
    text,
)
from tillstream.operators.joins import skew_join

MAX_EXAMPLES = 50_000
MAX_TRAINING_BYTES = 48 << 20
STEM_CHARS = 4

_PUNCTUATION_TO_SPACE = np.array(
    [code if code > 127 or chr(code).isalnum() else 32 for code in range(256)], np.uint8
)
_MIN_EXAMPLES_PER_TERM = 2
_LOG_LIKELIHOOD_THRESHOLD = 3.0
_BATCH_EXAMPLES = 64
_DROPOUT = 0.5
_EPOCHS, _LEAST_STEPS = 3, 300
_WEIGHT_RATE = 0.3
_FACTOR_RATE = 0.05
_DECAY = 1e-3


class _SparseFeatures(NamedTuple):
    """A CSR matrix with one row per text and one column per vocabulary term."""

    offsets: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> _SparseFeatures:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = ranges(self.offsets[rows], lengths)
        return _SparseFeatures(
            lengths_to_offsets(lengths), self.column[entries], self.value[entries]
        )


class FactorizationMachine(NamedTuple):
    """A trained model. Its vocabulary is limited to the training sample, which bounds its size."""

    terms: np.ndarray  # sorted term hashes
    salience: (
        np.ndarray
    )  # strength of each term's association with a label, from 0 to 1
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray  # one row per latent dimension

    def features(self, term_lists: pa.ListArray) -> _SparseFeatures:
        """Build L2-normalized features, floored at each term's salience so long texts do not dilute salient terms."""
        terms = term_lists.flatten().to_numpy()
        lengths = term_lists.value_lengths().to_numpy()
        column = np.searchsorted(self.terms, terms).astype(np.int32)
        in_vocab = np.append(self.terms, 0)[column] == terms
        in_vocab &= column < len(self.terms)
        row = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[in_vocab]
        column = column[in_vocab]
        lengths = np.bincount(row, minlength=len(lengths))
        inverse_norm = (np.maximum(lengths, 1) ** -0.5).astype(np.float32)
        return _SparseFeatures(
            lengths_to_offsets(lengths),
            column,
            np.maximum(inverse_norm[row], self.salience[column]),
        )

    def forward(self, features: _SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score and, for each of its terms, the weighted sum of the other terms' latent vectors."""
        row = offsets_to_parent_indices(features.offsets)
        n_rows = len(features.offsets) - 1
        term_vectors = self.factors.take(features.column, axis=1) * features.value
        context_vectors = (
            np.array(
                [np.bincount(row, component, n_rows)[row] for component in term_vectors]
            ).reshape(term_vectors.shape)
            - term_vectors
        )
        contributions = (
            self.weights[features.column] * features.value
            + (term_vectors * context_vectors).sum(axis=0) / 2
        )
        logits = self.bias + np.bincount(row, contributions, n_rows)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30))), context_vectors


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_factors: int = 4,
    max_examples: int = MAX_EXAMPLES,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> FactorizationMachine:
    """Train a model on documents joined by ``doc_id`` to ``labels``, where ``toxic`` is 0 or 1.

    Training uses a hash-based sample of at most ``max_examples`` untruncated texts and
    ``max_training_bytes`` in total. With ``n_factors=0`` the model is linear.

    Null ids and labels are ignored, and conflicting labels resolve to 1. Duplicate rows count as one
    example. With no training examples, every text scores 0.5.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    resolved_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy(doc_id)
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_sizes = (
        select_keyed_text(docs, doc_id)
        .select(*DOC_KEY, "doc_id", F.octet_length("text").alias("n_bytes"))
        .distinct()
    )
    labelled = skew_join(doc_sizes, resolved_labels, ["doc_id"]).filter(
        F.col("n_bytes") <= max_training_bytes
    )
    sample_table = labelled.orderBy(F.xxhash64(*DOC_KEY)).limit(max_examples).toArrow()
    sample_table = sample_table.filter(
        np.cumsum(sample_table["n_bytes"].to_numpy(), dtype=np.int64)
        <= max_training_bytes
    )
    sample_df = docs.sparkSession.createDataFrame(
        sample_table.select([*DOC_KEY, "toxic"])
    )
    examples = (
        select_keyed_text(docs)
        .join(F.broadcast(sample_df), DOC_KEY)
        .dropDuplicates(DOC_KEY)
    )
    hash_terms_udf = F.arrow_udf(
        lambda texts: pa.concat_arrays(list(_iter_term_hashes(texts))), "array<int>"
    )
    examples = examples.select(
        *DOC_KEY, "toxic", hash_terms_udf(F.make_valid_utf8("text")).alias("terms")
    ).toArrow()
    examples = examples.sort_by([(name, "ascending") for name in DOC_KEY])
    return _fit(
        examples["terms"].combine_chunks(), examples["toxic"].to_numpy(), n_factors
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a ``score`` from 0 to 1 based only on the full text. Null or empty text gets the model's base score."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model = FactorizationMachine(*broadcast_model.value)
        return pa.array(
            np.concatenate(
                [
                    local_model.forward(local_model.features(terms))[0]
                    for terms in _iter_term_hashes(texts)
                ]
            )
        )

    return docs.withColumn(
        "score", F.arrow_udf(score_batch, "double")(F.make_valid_utf8(text()))
    )


def _iter_term_hashes(texts: pa.Array) -> Iterator[pa.ListArray]:
    """Yield each text's distinct terms (lowercased words and their stems) as 32-bit hashes, one chunk at a time."""
    for chunk in iter_chunks([pa.record_batch({"text": texts})]):
        data, offsets = flatten_text_bytes(chunk["text"])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(_PUNCTUATION_TO_SPACE[data]),
        ]
        words, offsets = split_words(
            pa.Array.from_buffers(pa.large_binary(), len(chunk), buffers)
        )
        words = words.view(pa.string()).dictionary_encode()
        lowercased, row_bits = (
            pc.utf8_lower(words.dictionary),
            offsets_to_parent_indices(offsets) << 32,
        )
        term_hashes = hash_strings(lowercased), mix_hash64(
            hash_strings(pc.utf8_slice_codeunits(lowercased, 0, STEM_CHARS))
        )
        pairs = distinct(
            np.concatenate(
                [
                    row_bits | hashes.astype(np.uint32)[words.indices.to_numpy()]
                    for hashes in term_hashes
                ]
            )
        )
        yield to_list_array(
            lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(chunk))),
            pairs.astype(np.int32),
        )


def _fit(
    term_lists: pa.ListArray, labels: np.ndarray, n_factors: int
) -> FactorizationMachine:
    """Minimise log loss with mini-batch AdaGrad."""
    terms, doc_freq = np.unique(term_lists.flatten().to_numpy(), return_counts=True)
    toxic_doc_terms = np.sort(term_lists.filter(labels == 1).flatten().to_numpy())
    toxic_doc_freq = np.bincount(
        np.searchsorted(terms, toxic_doc_terms), minlength=len(terms)
    )
    in_vocab = doc_freq >= _MIN_EXAMPLES_PER_TERM
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        terms[in_vocab],
        _salience(toxic_doc_freq[in_vocab], doc_freq[in_vocab], base_rate),
        np.log([base_rate / (1 - base_rate)]),
        np.zeros(in_vocab.sum(), np.float32),
        rng.normal(0, 0.01, (n_factors, in_vocab.sum())).astype(np.float32),
    )
    if not len(labels):
        return model
    features = model.features(term_lists)
    param_groups = [
        (model.weights, _WEIGHT_RATE),
        *((factor, _FACTOR_RATE) for factor in model.factors),
    ]
    accumulators = np.full((len(param_groups), len(model.terms)), 0.1)
    bias_accumulator = 0.1
    for _ in range(max(_LEAST_STEPS, _EPOCHS * len(labels) // _BATCH_EXAMPLES)):
        batch_indices = rng.integers(len(labels), size=_BATCH_EXAMPLES)
        batch = features.take(batch_indices)
        # Feature dropout prevents co-adaptation, so a rare insult still scores without its co-occurring terms.
        batch.value[rng.random(len(batch.value)) < _DROPOUT] = 0
        scores, context_vectors = model.forward(batch)
        errors = scores - labels[batch_indices]
        weight_grads = errors[offsets_to_parent_indices(batch.offsets)] * batch.value
        active_cols, inverse = np.unique(batch.column, return_inverse=True)
        for (params, learning_rate), accumulator, entry_grads in zip(
            param_groups,
            accumulators,
            [weight_grads, *(weight_grads * context_vectors)],
        ):
            gradient = np.bincount(inverse, entry_grads) + _DECAY * params[active_cols]
            accumulator[active_cols] += gradient**2
            params[active_cols] -= (
                learning_rate * gradient / np.sqrt(accumulator[active_cols])
            )
        bias_accumulator += errors.sum() ** 2
        model.bias[:] -= _WEIGHT_RATE * errors.sum() / np.sqrt(bias_accumulator)
    return model


def _salience(
    toxic_doc_freq: np.ndarray, doc_freq: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the KL divergence of each term's toxic rate from the base rate, corrected for chance and clipped to [0, 1]."""
    toxic_rate = np.clip(toxic_doc_freq / doc_freq, 1e-9, 1 - 1e-9)
    divergence = toxic_rate * np.log(toxic_rate / base_rate) + (
        1 - toxic_rate
    ) * np.log((1 - toxic_rate) / (1 - base_rate))
    return np.clip(divergence - _LOG_LIKELIHOOD_THRESHOLD / doc_freq, 0, 1).astype(
        np.float32
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels for 80% of the ids and score every document for toxicity."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out(5))
    )
    scored = score_toxicity(docs, model).withColumn("held_out", is_held_out(5))
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted"
    )
