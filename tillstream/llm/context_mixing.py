"""A byte-level language model based on logistic context mixing (Mahoney 2005), trained on Spark.

Each bit of a text is predicted once per context order, using the zero and one counts stored under the
context's hash. A mixer computes a weighted sum of the predictions' log-odds, with a gate selecting the
weight set by the frequency of the longest context. An adaptive probability map then calibrates the
mixer's output, conditioned on the preceding bits of the current byte.

An n-gram (``gram``) is a byte plus the four preceding bytes. The n-gram count table grows with the
corpus and is never collected or broadcast. It is sharded by the last two context bytes (``section``
is the shard id), so each task has all the context counts its n-grams need. This also bounds skew: a
byte pair has at most 256 ** 3 distinct n-grams, however frequent it is. The mixer and calibration map
are trained online in mini-batches on each shard, then merged by a precision-weighted average.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    iter_chunks,
    distinct,
    sliding_uint64_view,
    lengths_to_offsets,
    ranges,
    find_run_offsets,
    mix_hash64,
    flatten_text_bytes,
)
from tillstream.llm.corpus import DOC_KEY, select_keyed_text, stored, text
from tillstream.llm.counting import Occurrences, sum_lookup_values

CONTEXT_ORDERS = (0, 1, 2, 3, 4)
GRAMS_PER_SHARD = 1 << 16

# This byte never occurs in UTF-8. It pads the initial context and serves as the end-of-text token.
_BOUNDARY_BYTE = b"\xff"
_CONTEXT_BYTES = 4
_SHARD_CONTEXT_ORDER = 2
_CHUNK_BYTES = 5 << 20
_BATCH_GRAMS = 2048
_EPOCHS = 2
_PSEUDO_COUNT = 0.4
_CONFIDENCE_LEVELS = 12
_GATES = 2 * _CONFIDENCE_LEVELS
_CALIBRATION_STEPS = 24
_CALIBRATION_CELLS = 256 * _CALIBRATION_STEPS
_PRIOR_PRECISION = 50.0
# Larger counts are scaled down to this mean so that the prior stabilizes early updates at any corpus size.
_MEAN_GRAM_WEIGHT = 16
_DECAY_FACTOR = 0.99

_BYTE = np.arange(256)[:, None]
_PLACE = np.arange(8)
_BITS = _BYTE >> 7 - _PLACE & 1
_BYTE_PREFIX = (_BYTE | 256) >> 8 - _PLACE
_NIBBLE_PREFIX = (np.where(_PLACE < 4, _BYTE >> 4, _BYTE & 15) | 16) >> 4 - _PLACE % 4


class _Prediction(NamedTuple):
    """Intermediate values and final log-odds of a forward pass, with one entry per bit."""

    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    cells: np.ndarray
    refined: np.ndarray


class _ContextCounts:
    """Zero and one counts for a shard's contexts and for the low-order contexts shared by all shards."""

    def __init__(self, mixer: Mixer, shard: pa.Table):
        shard_counts = shard["gram"].to_numpy(), shard["n"].to_numpy().astype(
            np.float64
        )
        bigram_counts = (
            np.flatnonzero(mixer.pair_counts),
            mixer.pair_counts[mixer.pair_counts > 0],
        )
        sources = [
            (order, *(bigram_counts if order < _SHARD_CONTEXT_ORDER else shard_counts))
            for order in mixer.orders
        ]
        hashes = [
            distinct(_context_hashes(ngrams, order)) for order, ngrams, _ in sources
        ]
        # The last bucket is an empty sentinel for unseen contexts.
        self.hashes = np.append(distinct(np.concatenate(hashes)), ~np.uint64(0))
        self.counts = np.zeros(2 * 16 * len(self.hashes))
        for order, ngrams, counts in sources:
            for batch in _iter_strided_batches(len(ngrams)):
                slots = self._slots(ngrams[batch], order)
                np.add.at(
                    self.counts,
                    slots + _BITS[ngrams[batch] & 255].ravel(),
                    np.repeat(counts[batch], 8),
                )

    def seen(
        self, ngrams: np.ndarray, orders: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero and one counts, per context order, for each bit of each n-gram's last byte."""
        slots = np.stack([self._slots(ngrams, order) for order in orders])
        return self.counts[slots], self.counts[slots + 1]

    def _slots(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return each bit's index into ``counts``. A nibble's counts in one context form a contiguous bucket."""
        hashes = _context_hashes(ngrams, order)
        buckets = np.searchsorted(self.hashes, hashes)
        buckets[self.hashes[buckets] != hashes] = len(self.hashes) - 1
        return 2 * (np.repeat(16 * buckets, 4) + _NIBBLE_PREFIX[ngrams & 255].ravel())


class Mixer(NamedTuple):
    """Model parameters sent to every task. They stay under a megabyte regardless of corpus size."""

    orders: Sequence[int]
    pair_counts: np.ndarray  # byte bigram counts
    weights: np.ndarray  # per gate and order
    corrections: np.ndarray  # per calibration map cell

    def predict(
        self, context_counts: _ContextCounts, ngrams: np.ndarray, counted: bool = False
    ) -> _Prediction:
        """Predict the bits of each n-gram's last byte. If already ``counted``, use leave-one-out counts."""
        bits = _BITS[ngrams & 255].ravel()
        zeros, ones = context_counts.seen(ngrams, self.orders)
        if counted:
            zeros, ones = zeros - (1 - bits), ones - bits
        inputs = np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))
        confidence = np.minimum(
            np.log2(zeros[-1] + ones[-1] + 1), _CONFIDENCE_LEVELS - 1
        ).astype(np.intp)
        gates = (2 * confidence.reshape(-1, 8) + _PLACE // 4).ravel()
        mixed_logits = sum(
            weights.take(gates) * logits
            for weights, logits in zip(self.weights.T, inputs)
        )
        logit_bins = np.clip(
            mixed_logits + _CALIBRATION_STEPS // 2, 0, _CALIBRATION_STEPS - 1
        ).astype(np.intp)
        cells = _BYTE_PREFIX[ngrams & 255].ravel() * _CALIBRATION_STEPS + logit_bins
        return _Prediction(
            bits,
            inputs,
            gates,
            mixed_logits,
            cells,
            mixed_logits + self.corrections.take(cells),
        )

    def costs(self, context_counts: _ContextCounts, ngrams: np.ndarray) -> np.ndarray:
        """Return the coding cost (negative log-likelihood) of each n-gram's last byte, in bits."""
        costs = np.zeros(len(ngrams), np.float32)
        for batch in _iter_strided_batches(len(ngrams)):
            prediction = self.predict(context_counts, ngrams[batch])
            costs[batch] = (
                -np.log2(_sigmoid(prediction.refined * (2 * prediction.bits - 1)))
                .reshape(-1, 8)
                .sum(axis=1)
            )
        return costs


class LanguageModel(NamedTuple):
    """A trained model: the ``counts`` table of ``n_grams`` distinct n-grams and the mixer fitted to it."""

    counts: DataFrame
    n_grams: int
    mixer: Mixer

    def costs(
        self, ngrams_df: DataFrame, section_grams: int = GRAMS_PER_SHARD
    ) -> DataFrame:
        """Score a materialized table of distinct n-grams.

        Returns each ``gram`` with the coding cost of its last byte in ``bits``, which is always finite.
        """
        mixer = self.mixer
        n_shards = max(self.n_grams, ngrams_df.count()) // section_grams + 1

        def score_shard(shard: pa.Table, queries: pa.Table) -> pa.Table:
            bits = mixer.costs(_ContextCounts(mixer, shard), queries["gram"].to_numpy())
            return pa.table({"gram": queries["gram"], "bits": bits})

        # Alias the column to avoid an ambiguous reference when both sides derive from the same DataFrame.
        query_shards = _group_by_shard(
            ngrams_df.select(F.col("gram").alias("gram")), n_shards
        )
        return (
            _group_by_shard(self.counts, n_shards)
            .cogroup(query_shards)
            .applyInArrow(score_shard, "gram bigint, bits float")
        )

    def bits(self, docs: DataFrame, ngrams_df: DataFrame | None = None) -> DataFrame:
        """Return the coding cost in ``bits`` per document key, including the end-of-text token.

        Pass the result of ``count_ngrams(docs)`` as ``ngrams_df`` to save one pass over the documents.
        """
        costs_df = stored(
            self.costs(count_ngrams(docs) if ngrams_df is None else ngrams_df)
        )
        return (
            sum_lookup_values(select_keyed_text(docs), _extract_ngrams, costs_df)
            .withColumnRenamed("total", "bits")
            .dropDuplicates(DOC_KEY)
        )


def count_ngrams(docs: DataFrame, counted: Column | None = None) -> DataFrame:
    """Return every distinct ``gram`` in the documents with its count ``n`` over the rows matching ``counted``.

    ASCII letters are lowercased and null text is treated as empty.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ngrams, counts, row_indices = _extract_ngrams(chunk["text"])
            is_counted = chunk["counted"].to_numpy(zero_copy_only=False)[row_indices]
            n = np.add.reduceat(
                is_counted, lengths_to_offsets(counts)[:-1], dtype=np.int32
            )
            yield pa.record_batch({"gram": ngrams, "n": n})

    counted = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    partial_counts_df = docs.select(
        text().alias("text"), counted.alias("counted")
    ).mapInArrow(count_partition, "gram bigint, n int")
    return stored(partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n")))


def train_language_model(
    ngrams_df: DataFrame,
    orders: Sequence[int] = CONTEXT_ORDERS,
    section_grams: int = GRAMS_PER_SHARD,
) -> LanguageModel:
    """Train a model on the output of ``count_ngrams``. With no counts, every byte costs 8 bits.

    ``orders`` are the context lengths in bytes. Each shard holds about ``section_grams`` n-grams,
    processed in a deterministic order, so the model does not depend on how the corpus was partitioned.
    """
    if not orders or not 0 <= min(orders) <= max(orders) <= _CONTEXT_BYTES:
        raise ValueError(f"orders must lie between 0 and {_CONTEXT_BYTES}")
    counts_df = ngrams_df.filter("n > 0")
    orders = sorted(set(orders))
    pair_counts = _scatter_add(counts_df.select(F.col("gram") % 256**2, "n"), 256**2)
    mixer = Mixer(
        orders,
        pair_counts,
        np.full((_GATES, len(orders)), 1 / len(orders)),
        np.zeros(_CALIBRATION_CELLS),
    )
    n_grams = counts_df.count()
    for _ in range(_EPOCHS):
        mixer = _train_epoch(
            mixer, _group_by_shard(counts_df, n_grams // section_grams + 1)
        )
    return LanguageModel(counts_df, n_grams, mixer)


def _group_by_shard(ngrams_df: DataFrame, n_shards: int) -> GroupedData:
    context_suffix = F.shiftright("gram", 8) % 256**_SHARD_CONTEXT_ORDER
    return ngrams_df.withColumn(
        "section", F.pmod(F.xxhash64(context_suffix), F.lit(n_shards))
    ).groupBy("section")


def _scatter_add(entries_df: DataFrame, size: int) -> np.ndarray:
    """Sum ``(index, value)`` rows by index and collect them into a dense vector of length ``size``."""
    sums = entries_df.toDF("place", "value").groupBy("place").sum("value").toArrow()
    vector = np.zeros(size)
    vector[sums[0].to_numpy()] = sums[1].to_numpy()
    return vector


def _train_epoch(mixer: Mixer, shards: GroupedData) -> Mixer:
    """Train each shard for one epoch starting from ``mixer``, then merge the results."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("gram")
        learner = _OnlineLearner(mixer)
        context_counts = _ContextCounts(mixer, shard)
        ngrams = shard["gram"].to_numpy()
        sample_weights = shard["n"].to_numpy()
        sample_weights = sample_weights * min(
            1.0, _MEAN_GRAM_WEIGHT / sample_weights.mean()
        )
        for batch in _iter_strided_batches(len(ngrams)):
            learner.update(context_counts, ngrams[batch], sample_weights[batch])
        stats = learner.evidence()
        return pa.table({"place": np.flatnonzero(stats), "value": stats[stats != 0]})

    initial_learner = _OnlineLearner(mixer)
    return initial_learner.pooled(
        _scatter_add(
            shards.applyInArrow(train_shard, "place bigint, value double"),
            len(initial_learner.evidence()),
        )
    )


class _OnlineLearner:
    """Fits the mixer weights and calibration corrections with online Newton steps on the log loss."""

    def __init__(self, start: Mixer):
        n_orders = len(start.orders)
        self.mixer = start._replace(
            weights=start.weights.copy(), corrections=start.corrections.copy()
        )
        self.weight_certainty = np.zeros((_GATES, n_orders, n_orders))
        self.map_certainty = np.zeros(_CALIBRATION_CELLS)
        self.prior = _PRIOR_PRECISION * np.eye(n_orders)

    def update(
        self,
        context_counts: _ContextCounts,
        ngrams: np.ndarray,
        sample_weights: np.ndarray,
    ) -> None:
        prediction = self.mixer.predict(context_counts, ngrams, counted=True)
        sample_weights = np.repeat(sample_weights, 8)
        error, curvature = _log_loss_derivatives(
            prediction.mixed, prediction.bits, sample_weights
        )
        sort_indices = np.argsort(prediction.gates.astype(np.uint8), kind="stable")
        neg_gradients = np.zeros_like(self.mixer.weights)
        self.weight_certainty *= _DECAY_FACTOR
        for sample_indices in np.split(
            sort_indices, find_run_offsets(prediction.gates[sort_indices])[1:-1]
        ):
            gate = prediction.gates[sample_indices[0]]
            inputs = prediction.inputs.take(sample_indices, axis=1)
            neg_gradients[gate] = inputs @ error[sample_indices]
            self.weight_certainty[gate] += inputs * curvature[sample_indices] @ inputs.T
        self.mixer.weights[:] += np.linalg.solve(
            self.weight_certainty + self.prior, neg_gradients[..., None]
        )[..., 0]

        error, curvature = _log_loss_derivatives(
            prediction.refined, prediction.bits, sample_weights
        )
        self.map_certainty = _DECAY_FACTOR * self.map_certainty + np.bincount(
            prediction.cells, curvature, _CALIBRATION_CELLS
        )
        neg_gradients = np.bincount(prediction.cells, error, _CALIBRATION_CELLS)
        self.mixer.corrections[:] += neg_gradients / (
            self.map_certainty + _PRIOR_PRECISION
        )

    def evidence(self) -> np.ndarray:
        """Return the precisions and precision-weighted parameters as a vector that can be summed across learners."""
        weights = self.mixer.weights[..., None]
        corrections = self.mixer.corrections
        stats = (
            self.weight_certainty,
            self.weight_certainty @ weights,
            self.map_certainty,
        )
        return np.concatenate([*stats, self.map_certainty * corrections], axis=None)

    def pooled(self, stats: np.ndarray) -> Mixer:
        """Return this learner's initial mixer, updated with the summed ``evidence()`` of other learners."""
        initial_weights = self.mixer.weights[..., None]
        split_indices = np.cumsum(
            [self.weight_certainty.size, initial_weights.size, _CALIBRATION_CELLS]
        )
        weight_precision, weights, calibration_precision, corrections = np.split(
            stats, split_indices
        )
        weight_precision = (
            weight_precision.reshape(self.weight_certainty.shape) + self.prior
        )
        weights = np.linalg.solve(
            weight_precision,
            weights.reshape(initial_weights.shape) + self.prior @ initial_weights,
        )[..., 0]
        return self.mixer._replace(
            weights=weights,
            corrections=corrections / (calibration_precision + _PRIOR_PRECISION),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _log_loss_derivatives(
    logits: np.ndarray, bits: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the curvature of the weighted log loss.

    The curvature is increased for confident mispredictions to limit the step size.
    """
    probability = _sigmoid(logits)
    error = bits - probability
    return sample_weights * error, sample_weights * np.maximum(
        probability * (1 - probability), error * error
    )


def _extract_ngrams(texts: pa.Array) -> Occurrences:
    """Extract the n-grams of up to 65,536 texts, packing each n-gram into one integer."""
    lowered = pc.ascii_lower(texts).cast(pa.binary())
    data, offsets = flatten_text_bytes(
        pc.binary_join_element_wise(
            _BOUNDARY_BYTE * _CONTEXT_BYTES, lowered, _BOUNDARY_BYTE, b""
        )
    )
    keys = sliding_uint64_view(data) >> np.uint64(8 * (7 - _CONTEXT_BYTES))
    keys <<= np.uint64(16)
    keys |= np.repeat(np.arange(len(texts), dtype=np.uint16), np.diff(offsets))
    cross_boundary_starts = ranges(
        offsets[1:] - _CONTEXT_BYTES, np.full(len(texts), _CONTEXT_BYTES)
    )
    keys[cross_boundary_starts] = np.iinfo(np.uint64).max
    keys.sort()
    keys = keys[: len(keys) - len(cross_boundary_starts)]
    row_indices = keys.astype(np.uint16)
    keys >>= np.uint64(16)
    run_offsets = find_run_offsets(keys)
    return Occurrences(
        keys[run_offsets[:-1]].view(np.int64), np.diff(run_offsets), row_indices
    )


def _iter_strided_batches(n_grams: int) -> Iterator[slice]:
    """Yield strided slices so that each batch samples the full range of n-grams."""
    stride = -(-n_grams // _BATCH_GRAMS)
    return (slice(start, None, stride) for start in range(stride))


def _context_hashes(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return two hashes per n-gram: its context alone, and its context plus the last byte's high nibble and a marker."""
    nibble_contexts = np.stack([ngrams & ~255, ngrams | 15], axis=1).ravel()
    key_space = 256 << 8 * order
    return mix_hash64((nibble_contexts & key_space - 1 | key_space).view(np.uint64))
