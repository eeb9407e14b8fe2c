"""Co-locate identical windows of a corpus without shuffling every window.

A window's minimiser is its n-gram with the smallest hash, so identical windows have the same minimiser.
Consecutive windows usually share a minimiser. Each such run, a super-k-mer or "piece", is shuffled as
one string to its minimiser's bucket, where windows are compared as text. Hashes are only used for
partitioning, so collisions cannot affect results. Pieces total about three times the input size and
are compressed for the shuffle.

Two steps limit bucket skew from frequently repeated passages. Identical pieces are deduplicated before
the shuffle, and windows with a hot minimiser (one with many distinct pieces) are split again using a
longer n-gram, falling back to the whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    distinct,
    lengths_to_offsets,
    ranges,
    find_run_offsets,
    flatten_text_bytes,
)
from tillstream.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    count_parts,
    select_keyed_text,
    merge_document_spans,
    stored,
)

BUCKET_BYTES = 16 << 20
HOT_PIECE_THRESHOLD = 5000

_MAX_HOT_MINIMISERS = 1_000_000
_SAMPLED_HOT_PIECES = 50
# Only periodic text keeps a minimiser for longer. This cap splits it into identical pieces, which are deduplicated.
_PIECE_WINDOWS = 2520
_LOW_BITS_MASK = np.uint64(0xFFFFFFFF)
# Piece states: plain, contains its minimiser more than once, or a known repeat with its text dropped.
_PLAIN, _PERIODIC, _REPEAT = range(3)
_HEADER_DTYPE = np.dtype(
    {
        "names": [*DOC_KEY, "start", "end", "minimiser", "state", "n_bytes"],
        "formats": ["<i8", "<i4", "<i4", "<i4", "<u4", "i1", "<i4"],
    }
)
_SPAN_SCHEMA = pa.schema(
    {"doc": pa.int64(), "variant": pa.int32(), "start": pa.int32(), "end": pa.int32()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "n_pieces": pa.int64(),
        "n_bytes": pa.int64(),
        "packed": pa.binary(),
    }
)


class TokenizedTexts(NamedTuple):
    """Concatenated texts, split into the tokens (bytes or words) that windows are measured in."""

    grams: np.ndarray  # hash of the n-gram starting at each token
    offsets: np.ndarray  # text offsets, in tokens
    data: np.ndarray  # concatenated token bytes
    places: np.ndarray  # byte offsets of the tokens in data


class RepeatSearch(NamedTuple):
    """Configuration and executor-side logic for finding repeated windows.

    ``symbols(texts, gram)`` tokenizes texts. ``repeats(texts, window)`` processes one bucket: it takes
    the pieces in corpus order and returns the start of each repeated window as a token offset into
    the concatenated pieces. With ``spare_first``, a window's first occurrence is not a repeat.
    ``bucket_bytes`` and ``hot_pieces`` only affect partitioning.
    """

    window: int
    gram: int
    symbols: Callable[[pa.Array, int], TokenizedTexts]
    repeats: Callable[[pa.Array, int], np.ndarray]
    spare_first: bool
    bucket_bytes: int = BUCKET_BYTES
    hot_pieces: int = HOT_PIECE_THRESHOLD

    def growth(self, gram: int) -> float:
        """Return the expected ratio of total piece size to input size."""
        return 1 + 2 * (self.window - 1) / (self.window - gram + 2)

    def routed_pieces(
        self,
        batches: Iterable[pa.RecordBatch],
        gram_sizes: Sequence[int],
        hot_minimisers: np.ndarray,
    ) -> Iterator[pa.Table]:
        """Yield pieces for the first n-gram size, recursively splitting hot pieces with the remaining sizes."""
        gram, *larger_sizes = gram_sizes
        for pieces in _rebatch_tables(self.pieces(batches, gram), self.bucket_bytes):
            pieces = self._merge_copies(pieces)
            is_hot = np.isin(pieces["minimiser"], hot_minimisers) & (
                pieces["state"].to_numpy() != _REPEAT
            )
            if larger_sizes and is_hot.any():
                yield from self.routed_pieces(
                    pieces.filter(is_hot).to_batches(), larger_sizes, hot_minimisers
                )
                pieces = pieces.filter(~is_hot)
            if len(pieces):
                yield pieces

    def pieces(
        self, batches: Iterable[pa.RecordBatch], gram: int
    ) -> Iterator[pa.Table]:
        """Split texts into runs of windows sharing a minimiser. ``start`` is each text's offset in its document."""
        for chunk in iter_chunks(batches, int(CHUNK_BYTES / self.growth(gram))):
            gram_hashes, offsets, data, byte_offsets = self.symbols(chunk["text"], gram)
            if offsets[-1] < self.window:
                continue
            min_positions = _sliding_argmin(gram_hashes, self.window - gram + 1)
            minimisers = gram_hashes[min_positions].view(np.int64)
            boundaries = np.clip(
                np.concatenate([offsets, offsets - self.window + 1]),
                0,
                len(min_positions),
            )
            cuts = _limit_cut_spacing(
                distinct(np.concatenate([find_run_offsets(minimisers), boundaries])),
                _PIECE_WINDOWS,
            )
            row = np.searchsorted(offsets, cuts[:-1], "right") - 1
            within_text = cuts[:-1] + self.window <= offsets[row + 1]
            first, last, row = (
                cuts[:-1][within_text],
                cuts[1:][within_text] - 1,
                row[within_text],
            )
            shift, data = chunk["start"].to_numpy()[row] - offsets[row], data.tobytes()
            texts = [
                data[a:b]
                for a, b in zip(
                    byte_offsets[first].tolist(),
                    byte_offsets[last + self.window].tolist(),
                )
            ]
            yield pa.table(
                {
                    **{name: chunk[name].take(row) for name in DOC_KEY},
                    "start": shift + first,
                    "end": shift + last + self.window,
                    "minimiser": minimisers[first],
                    "state": np.where(
                        min_positions[first] == min_positions[last], _PLAIN, _PERIODIC
                    ).astype(np.int8),
                    "text": pa.array(texts, pa.large_binary()),
                }
            )

    def _merge_copies(self, pieces: pa.Table) -> pa.Table:
        """Deduplicate pieces by text, keeping the earliest and recording repeats as spans without text."""
        order = _argsort_by_corpus_order(pieces)
        text_ids = (
            pieces["text"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()[order]
        )
        _, first, counts = np.unique(text_ids, return_index=True, return_counts=True)
        is_repeat = counts[text_ids] > 1
        is_repeat[first] &= not self.spare_first
        spans = pieces.select(_SPAN_SCHEMA.names).take(order[is_repeat])
        # Known repeats can pass through any bucket, so random keys distribute them evenly.
        random_keys = (
            np.random.default_rng(0)
            .integers(0, 1 << 63, len(spans))
            .astype(pieces["minimiser"].to_numpy().dtype)
        )
        extra_cols = [
            random_keys,
            np.full(len(spans), _REPEAT, np.int8),
            pa.repeat(pa.scalar(b"", pa.large_binary()), len(spans)),
        ]
        return pa.concat_tables(
            [
                pieces.take(order[first]),
                pa.table([*spans.columns, *extra_cols], schema=pieces.schema),
            ]
        )

    def bucket_spans(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Yield the repeated spans in one bucket. Oversized buckets are deduplicated incrementally."""
        pieces = None
        for incoming in _rebatch_tables(_unpack_blocks(blocks), 2 * self.bucket_bytes):
            incoming = yield from _emit_known_repeats(incoming)
            if pieces is not None:
                incoming = yield from _emit_known_repeats(
                    self._merge_copies(pa.concat_tables([pieces, incoming]))
                )
            pieces = incoming
        # If a minimiser is unique in the corpus, every window containing it is unique too.
        _, minimiser_ids, counts = np.unique(
            pieces["minimiser"], return_inverse=True, return_counts=True
        )
        pieces = pieces.filter(
            (counts[minimiser_ids] > 1) | (pieces["state"].to_numpy() == _PERIODIC)
        )
        if len(pieces):
            pieces = yield from _emit_known_repeats(self._merge_copies(pieces))
            yield self._repeated_runs(pieces.take(_argsort_by_corpus_order(pieces)))

    def _repeated_runs(self, pieces: pa.Table) -> pa.Table:
        """Return the spans of consecutive repeated windows in each piece."""
        starts = np.sort(self.repeats(pieces["text"].combine_chunks(), self.window))
        offsets = lengths_to_offsets(
            pieces["end"].to_numpy() - pieces["start"].to_numpy()
        )
        piece_indices = np.searchsorted(offsets, starts, "right") - 1
        runs = find_run_offsets(starts + piece_indices - np.arange(len(starts)))
        starts = (
            starts - offsets[piece_indices] + pieces["start"].to_numpy()[piece_indices]
        )
        keys = pieces.select(DOC_KEY).take(piece_indices[runs[:-1]])
        return pa.table(
            [*keys.columns, starts[runs[:-1]], starts[runs[1:] - 1] + self.window],
            names=_SPAN_SCHEMA.names,
        )


def find_repeated_spans(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return the key and merged ``spans``, in token offsets, of each document containing a repeat."""
    texts = select_keyed_text(docs, F.lit(0).alias("start"))
    gram_sizes = sorted(
        {search.gram, search.window - (search.window - search.gram) // 8, search.window}
    )
    n_buckets = count_parts(texts, search.bucket_bytes / search.growth(search.gram))
    hot_minimisers = docs.sparkSession.sparkContext.broadcast(
        _find_hot_minimisers(search, texts, gram_sizes[:-1])
    )

    def partition_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in search.routed_pieces(batches, gram_sizes, hot_minimisers.value):
            yield _pack_blocks(pieces, n_buckets)

    def find_bucket_spans(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in search.bucket_spans(blocks):
            yield from spans.select(_SPAN_SCHEMA.names).cast(_SPAN_SCHEMA).to_batches()

    blocks = texts.mapInArrow(
        partition_pieces,
        "bucket bigint, n_pieces bigint, n_bytes bigint, packed binary",
    )
    spans = blocks.groupBy("bucket").applyInArrow(
        find_bucket_spans, f"{DOC_KEY_SCHEMA}, start int, end int"
    )
    # The spans grow with the corpus, so always use a sort-merge join.
    return stored(merge_document_spans(spans)).hint("merge")


def _find_hot_minimisers(
    search: RepeatSearch, texts: DataFrame, gram_sizes: Sequence[int]
) -> np.ndarray:
    """Estimate from a sample which minimisers have at least ``hot_pieces`` distinct pieces."""

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gram in gram_sizes:
                for pieces in search.pieces([batch], gram):
                    yield from pieces.select(["minimiser", "text"]).to_batches()

    fraction = min(1.0, _SAMPLED_HOT_PIECES / search.hot_pieces)
    pieces = texts.sample(fraction, seed=0).mapInArrow(
        split_into_pieces, "minimiser bigint, text binary"
    )
    counts = pieces.groupBy("minimiser").agg(
        F.count_distinct(F.xxhash64("text")).alias("n")
    )
    hot_minimisers = (
        counts.filter(F.col("n") >= fraction * search.hot_pieces)
        .orderBy(F.desc("n"))
        .limit(_MAX_HOT_MINIMISERS)
    )
    return hot_minimisers.toArrow()["minimiser"].to_numpy()


def _emit_known_repeats(pieces: pa.Table) -> Generator[pa.Table, None, pa.Table]:
    """Yield the pieces already marked as repeats and return the rest."""
    is_repeat = pieces["state"].to_numpy() == _REPEAT
    yield pieces.filter(is_repeat)
    return pieces.filter(~is_repeat)


def _argsort_by_corpus_order(pieces: pa.Table) -> np.ndarray:
    """Return piece indices in corpus order. Pieces from duplicate rows are included once."""
    sort_keys = np.stack([pieces[name].to_numpy() for name in (*DOC_KEY, "start")])
    order = np.lexsort(sort_keys[::-1])
    return np.delete(order, np.flatnonzero(~np.diff(sort_keys[:, order]).any(axis=0)))


def _limit_cut_spacing(cuts: np.ndarray, max_gap: int) -> np.ndarray:
    """Subdivide each gap between sorted cut points in steps of ``max_gap`` from the preceding cut."""
    n_parts = -(-np.diff(cuts) // max_gap)
    return np.append(
        np.repeat(cuts[:-1], n_parts) + max_gap * ranges(0 * n_parts, n_parts), cuts[-1]
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits. Ties go to the first."""
    minima = hashes & ~_LOW_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _LOW_BITS_MASK).view(np.int64)


def _rebatch_tables(
    tables: Iterable[pa.Table], target_bytes: int
) -> Iterator[pa.Table]:
    """Coalesce the input into tables of about ``target_bytes`` each."""
    buffered, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffered.append(table)
        buffered_bytes += table.get_total_buffer_size()
        if buffered_bytes >= target_bytes:
            combined = pa.concat_tables(buffered).combine_chunks()
            buffered = []
            buffered_bytes = 0
            yield combined
    if buffered:
        yield pa.concat_tables(buffered).combine_chunks()


def _pack_blocks(pieces: pa.Table, n_buckets: int) -> pa.RecordBatch:
    """Serialize piece headers and texts into one compressed block per bucket."""
    buckets = (pieces["minimiser"].to_numpy() >> 8) % n_buckets
    order = np.argsort(buckets, kind="stable")
    buckets, pieces = buckets[order], pieces.take(order)
    data, offsets = flatten_text_bytes(pieces["text"].combine_chunks())
    headers = np.rec.fromarrays(
        [
            *(pieces[name].to_numpy() for name in _HEADER_DTYPE.names[:-1]),
            np.diff(offsets),
        ],
        _HEADER_DTYPE,
    )
    headers = headers.tobytes()
    codec = pa.Codec("zstd", 3)
    blocks = []
    for a, b in pairwise(find_run_offsets(buckets).tolist()):
        block = (
            headers[a * _HEADER_DTYPE.itemsize : b * _HEADER_DTYPE.itemsize]
            + data[offsets[a] : offsets[b]].tobytes()
        )
        blocks.append(
            (buckets[a], b - a, len(block), codec.compress(block, asbytes=True))
        )
    return pa.record_batch(list(map(list, zip(*blocks))), schema=_BLOCK_SCHEMA)


def _unpack_blocks(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    codec = pa.Codec("zstd")
    for batch in iter_chunks(
        batch.rename_columns({"packed": "text"}) for batch in blocks
    ):
        headers, data = [], []
        for n_pieces, n_bytes, packed in zip(
            *(batch[name].to_pylist() for name in ("n_pieces", "n_bytes", "text"))
        ):
            block = codec.decompress(packed, n_bytes, asbytes=True)
            headers.append(block[: n_pieces * _HEADER_DTYPE.itemsize])
            data.append(block[n_pieces * _HEADER_DTYPE.itemsize :])
        headers = np.frombuffer(b"".join(headers), _HEADER_DTYPE)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(headers["n_bytes"])),
            pa.py_buffer(b"".join(data)),
        ]
        texts = pa.Array.from_buffers(pa.large_binary(), len(headers), buffers)
        yield pa.table(
            {
                **{name: headers[name].copy() for name in _HEADER_DTYPE.names[:-1]},
                "text": texts,
            }
        )
