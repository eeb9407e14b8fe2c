"""Arrow and NumPy helpers for processing batches of text within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 128
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` bytes in the ``text`` column. Rows are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(byte_lengths(batch["text"]) + _ROW_OVERHEAD_BYTES)
        for start, end in pairwise(find_run_offsets(cumulative_bytes // chunk_bytes)):
            yield batch.slice(start, end - start)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` for large integer arrays."""
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every sliding window of ``width`` elements that fits within one segment."""
    return ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def extract_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the window of ``width`` values at each start as one byte string, for sorting or comparison."""
    windows = np.ndarray(
        len(values) - width + 1,
        f"S{width * values.itemsize}",
        values,
        strides=values.itemsize,
    )
    return windows[starts]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat byte array, along with their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """View the eight bytes at each position as a big-endian uint64, preserving lexicographic order.

    The data is zero-padded, and the view includes ``beyond`` extra positions past its end.
    """
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, ">u8", padded, strides=1)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return a flat word array, along with the texts' offsets into it."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    is_word = byte_lengths(parts.values) > 0
    return (
        parts.values.filter(is_word).view(pa.binary()),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each byte string."""
    encoded = values.dictionary_encode()
    hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(encoded.dictionary))[
        encoded.indices.to_numpy()
    ]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit values."""
    values = values * np.uint64(_HASH_MULTIPLIER)
    values ^= values >> np.uint64(29)
    values *= np.uint64(_HASH_MULTIPLIER)
    return values


def hash_ngrams(values: np.ndarray, relative_offsets: Iterable[int]) -> np.ndarray:
    """Hash the values at ``relative_offsets`` from each position for which all offsets are in bounds."""
    relative_offsets = list(relative_offsets)
    hashes = np.zeros(max(len(values) - max(relative_offsets), 0), np.uint64)
    for offset in relative_offsets:
        hashes = mix_hash64(hashes + values[offset : offset + len(hashes)])
    return hashes
