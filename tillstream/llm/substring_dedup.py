"""Exact deduplication of word sequences using super-k-mer buckets, keeping the first occurrence."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    hash_ngrams,
    hash_strings,
    split_words,
    flatten_text_bytes,
    window_starts,
    extract_windows,
)
from tillstream.llm.corpus import (
    WORD_PATTERN,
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

MINIMISER_WORDS = 4


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    bucket_bytes: int = BUCKET_BYTES,
    hot_pieces: int = HOT_PIECE_THRESHOLD,
) -> DataFrame:
    """Add ``spans``, the word ranges covered by previously seen windows, and ``kept``, the remaining text.

    A window is ``window`` consecutive words in one document, compared exactly except for whitespace.
    Occurrences are ordered by document, then by position. Duplicates are detected on the original
    input. Removing a word also removes its trailing whitespace; all other formatting is preserved.

    Texts that are null, empty or shorter than a window have no spans. Duplicate rows count as one
    document and do not match each other. Documents with a null id are ordered last.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    search = RepeatSearch(
        window,
        min(MINIMISER_WORDS, window),
        _tokenize_words,
        _find_repeated_windows,
        True,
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
        "kept",
        remove_spans_udf(text().cast("binary"), "spans.start", "spans.end").cast(
            "string"
        ),
    )


def _tokenize_words(texts: pa.Array, gram: int) -> TokenizedTexts:
    words, offsets = split_words(texts)
    delimited_words = pc.binary_join_element_wise(words, b"", b" ")
    return TokenizedTexts(
        hash_ngrams(hash_strings(words), range(gram)),
        offsets,
        *flatten_text_bytes(delimited_words),
    )


def _find_repeated_windows(texts: pa.Array, width: int) -> np.ndarray:
    """Return the start offsets of duplicate windows, using a stable sort to exclude first occurrences."""
    words, offsets = split_words(texts)
    starts = window_starts(offsets, width)
    windows = extract_windows(
        words.dictionary_encode().indices.to_numpy(), starts, width
    )
    order = np.argsort(windows, kind="stable")
    windows = windows[order]
    return starts[order[1:][windows[1:] == windows[:-1]]]


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    def remove_from_text(
        data: bytes, span_starts: list[int], span_ends: list[int]
    ) -> bytes:
        if not span_starts:
            return data
        indent = re.match(rb"\s*", data)[0]
        words = re.findall(rb"\S+\s*", data)
        return indent + b"".join(
            b"".join(words[a:b]) for a, b in zip([0, *span_ends], [*span_starts, None])
        )

    cleaned = map(
        remove_from_text,
        (value.as_py() for value in texts),
        starts.to_pylist(),
        ends.to_pylist(),
    )
    return pa.array(cleaned, texts.type, size=len(texts))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's removed word count and a digest of the remaining text."""
    deduplicated = remove_repeated_words(read_documents(spark, data_dir))
    words = F.regexp_extract_all("kept", F.lit(WORD_PATTERN), 0)
    return deduplicated.select(
        "doc_id", total_span_length("spans").alias("n_removed"), words.alias("words")
    ).selectExpr(
        "doc_id",
        "size(words) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(words, ' '), 256) AS kept_sha256",
    )
