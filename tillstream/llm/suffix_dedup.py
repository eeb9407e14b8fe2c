"""Remove all occurrences of long repeated byte strings by comparing adjacent suffix array entries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    hash_ngrams,
    sliding_uint64_view,
    flatten_text_bytes,
    window_starts,
    extract_windows,
)
from tillstream.llm.corpus import (
    enrich_from_lookup,
    total_span_length,
    read_documents,
    spans_or_empty,
    text,
)
from tillstream.llm.minimisers import (
    BUCKET_BYTES,
    HOT_PIECE_THRESHOLD,
    RepeatSearch,
    TokenizedTexts,
    find_repeated_spans,
)
from tillstream.llm.suffix_array import iter_sorted_suffix_blocks


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    bucket_bytes: int = BUCKET_BYTES,
    hot_pieces: int = HOT_PIECE_THRESHOLD,
) -> DataFrame:
    """Add ``spans``, the byte ranges covered by repeated substrings of at least ``min_bytes``, and ``kept``.

    Every occurrence is removed, including the first and any that overlap within a document. Matches
    never cross document boundaries. ``kept`` holds the remaining text as binary, because a span
    boundary may fall inside a UTF-8 character.

    Suffixes are partitioned so that those sharing a prefix of ``min_bytes`` land in the same bucket. Each
    task builds its bucket's suffix array block by block and compares adjacent entries byte for byte.

    Texts that are null, empty or shorter than ``min_bytes`` have no spans. Duplicate rows count as one
    document and do not match each other; identical texts with different ids (including null) do match.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    search = RepeatSearch(
        min_bytes,
        max(8, min_bytes // 48 * 8),
        _tokenize_bytes,
        _find_repeated_windows,
        False,
        bucket_bytes,
        hot_pieces,
    )
    remove_spans_udf = F.arrow_udf(_remove_spans, "binary")
    with_spans = enrich_from_lookup(
        docs,
        find_repeated_spans(docs, search),
        lambda match: {"spans": spans_or_empty(match)},
    )
    return with_spans.withColumn(
        "kept", remove_spans_udf(text().cast("binary"), "spans.start", "spans.end")
    )


def _tokenize_bytes(texts: pa.Array, gram: int) -> TokenizedTexts:
    data, offsets = flatten_text_bytes(texts)
    gram_hashes = hash_ngrams(
        sliding_uint64_view(data)[:-7].astype(np.uint64),
        [*range(0, gram - 8, 8), gram - 8],
    )
    return TokenizedTexts(gram_hashes, offsets, data, np.arange(len(data) + 1))


def _find_repeated_windows(texts: pa.Array, width: int) -> np.ndarray:
    """Return the offsets of suffixes that share a ``width``-byte prefix with an adjacent suffix array entry."""
    data, offsets = flatten_text_bytes(texts)
    repeat_starts = []
    for block in iter_sorted_suffix_blocks(data, window_starts(offsets, width)):
        prefixes = extract_windows(data, block, width)
        is_repeat = np.zeros(len(block), bool)
        is_repeat[1:] = prefixes[1:] == prefixes[:-1]
        repeat_starts.append(block[is_repeat | np.roll(is_repeat, -1)])
    return np.concatenate(repeat_starts)


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = zip((value.as_py() for value in texts), starts.to_pylist(), ends.to_pylist())
    cleaned = (
        b"".join(data[a:b] for a, b in zip([0, *span_ends], [*span_starts, None]))
        for data, span_starts, span_ends in rows
    )
    return pa.array(cleaned, texts.type, size=len(texts))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's removed byte count and a digest of the rest."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text()).cast("bigint").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
