"""Test byte-, word- and line-level deduplication against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    sort_expected,
    create_test_df,
    sort_in_corpus_order,
    find_repeated_positions,
    generate_edge_case_documents,
    generate_text,
    collect_results,
    positions_to_spans,
    sha256,
    read_parquet_rows,
    words,
)
from tests.support import assert_rows_equal
from tillstream.llm.line_dedup import (
    drop_repeated_lines,
    line_dedup,
    remove_repeated_lines,
)
from tillstream.llm.substring_dedup import remove_repeated_words, substring_dedup
from tillstream.llm.suffix_array import COVER, PERIOD, iter_sorted_suffix_blocks
from tillstream.llm.suffix_dedup import remove_repeated_bytes, suffix_dedup

# Low thresholds that trigger bucket overflow and hot minimisers even on small inputs.
SKEW_OPTIONS = {"bucket_bytes": 8192, "hot_pieces": 3}


def repeated_bytes(texts, width):
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[start : start + width])
        for data in texts
        for start in range(len(data) - width + 1)
    )
    for data in texts:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if window_counts[hash(data[start : start + width])] > 1:
                duplicate_mask[start : start + width] = True
        yield positions_to_spans(
            set(np.flatnonzero(duplicate_mask).tolist())
        ), np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()


def repeated_words(texts, width):
    for text, positions in zip(
        texts, find_repeated_positions(map(words, texts), width)
    ):
        yield positions_to_spans(positions), [
            word for i, word in enumerate(words(text)) if i not in positions
        ]


def repeated_lines(texts, width, min_words=51):
    seen = set()
    for text in texts:
        lines, positions = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if words(line)]
        for size in range(1, width + 1):
            for window_indices in zip(
                *(nonblank_indices[offset:] for offset in range(size))
            ):
                passage = "\n".join(lines[i] for i in window_indices)
                if (
                    size in (width, len(nonblank_indices))
                    or len(words(passage)) >= min_words
                ):
                    if passage in seen:
                        positions.update(
                            range(window_indices[0], window_indices[-1] + 1)
                        )
                    seen.add(passage)
        yield positions_to_spans(positions), "\n".join(
            line for i, line in enumerate(lines) if i not in positions
        )


def expected_dedup_rows(spark, rows, reference_fn, width):
    documents = sort_in_corpus_order(spark, rows)
    results_by_doc = dict(
        zip(documents, reference_fn([text for _, text in documents], width))
    )
    return sort_expected(
        (doc_id, text, *results_by_doc[doc_id, text or ""]) for doc_id, text in rows
    )


def length(spans):
    return sum(span["end"] - span["start"] for span in spans)


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.alone
@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abc"]), st.integers(1, 200)
        ),
        max_size=6,
    )
)
def test_sorted_blocks_concatenate_to_suffix_array(runs):
    data = b"".join(pattern * n_repeats for pattern, n_repeats in runs) * 2
    blocks = iter_sorted_suffix_blocks(
        np.frombuffer(data, np.uint8), np.arange(len(data)), block_size=50
    )
    assert [suffix for block in blocks for suffix in block] == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


@pytest.mark.parametrize(
    "width, tuning", [(200, {}), (200, SKEW_OPTIONS), (21, SKEW_OPTIONS), (8, {})]
)
def test_byte_dedup_matches_reference_on_edge_cases(spark, width, tuning):
    rows = generate_edge_case_documents(width)
    actual = collect_results(
        remove_repeated_bytes(create_test_df(spark, rows), width, **tuning),
        "doc_id",
        "text",
        "spans",
        "kept",
    )
    assert actual == expected_dedup_rows(spark, rows, repeated_bytes, width)


def test_byte_dedup_requires_full_match_within_document_boundaries(spark):
    passage = random.Random(0).randbytes(100).hex()
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage[:-1]}]"),
        (3, passage[:100]),
        (4, passage[100:]),
        (5, f"({passage})"),
    ]
    actual = dict(
        remove_repeated_bytes(create_test_df(spark, rows))
        .selectExpr("doc_id", "string(kept)")
        .collect()
    )
    assert actual == dict(rows) | {1: "<>", 5: "()"}


@pytest.mark.parametrize(
    "width, tuning", [(20, {}), (20, SKEW_OPTIONS), (6, SKEW_OPTIONS), (1, {})]
)
def test_word_dedup_matches_reference_on_edge_cases(spark, width, tuning):
    rows = generate_edge_case_documents(width)
    actual = collect_results(
        remove_repeated_words(create_test_df(spark, rows), width, **tuning),
        "doc_id",
        "text",
        "spans",
        "kept",
    )
    assert [
        (*row, words(deduped_text)) for *row, deduped_text in actual
    ] == expected_dedup_rows(spark, rows, repeated_words, width)


def test_word_dedup_keeps_only_first_occurrence_of_frequent_passage(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 60)
    contexts = [(generate_text(rng, 25), generate_text(rng, 25)) for _ in range(300)]
    rows = [
        (doc_id, f"{prefix} h{doc_id}\n{passage} t{doc_id} {suffix}")
        for doc_id, (prefix, suffix) in enumerate(contexts)
    ]
    actual = dict(
        remove_repeated_words(create_test_df(spark, rows), **SKEW_OPTIONS)
        .select("doc_id", "kept")
        .collect()
    )
    assert actual == {
        doc_id: text.replace(f"{passage} ", "") if doc_id else text
        for doc_id, text in rows
    }


@pytest.mark.parametrize("width, gram", [(3, 2), (4, 1), (1, 1)])
def test_line_dedup_matches_reference_on_edge_cases(spark, width, gram):
    rng = random.Random(width)
    rows = generate_edge_case_documents(width) + [
        (1000 + n, "\n".join(rng.choices(["a", "b", "c", ""], k=20))) for n in range(10)
    ]
    actual = collect_results(
        remove_repeated_lines(create_test_df(spark, rows), width, gram),
        "doc_id",
        "text",
        "spans",
        "kept",
    )
    assert actual == expected_dedup_rows(spark, rows, repeated_lines, width)


@pytest.mark.parametrize(
    "sizes, goes",
    [
        ([51], True),
        ([50], False),
        ([25, 26], True),
        ([25, 25], False),
        ([1, 50], True),
        ([60, 2], True),
    ],
)
def test_line_dedup_removes_one_or_two_line_duplicates_over_fifty_words(
    spark, sizes, goes
):
    rng = random.Random(0)
    passage = "\n\n".join(generate_text(rng, size) for size in sizes)
    rows = [(1, f"a\n{passage}\nb\n{passage}"), (2, f"c\n{passage}\nd"), (3, passage)]
    actual = remove_repeated_lines(create_test_df(spark, rows)).select("doc_id", "kept")
    assert_rows_equal(
        actual, [(1, f"a\n{passage}\nb"), (2, "c\nd"), (3, "")] if goes else rows
    )


def test_line_dedup_removes_exact_duplicate_texts_of_any_length(spark):
    rng = random.Random(0)
    texts = [
        "\n".join(generate_text(rng, size) for size in sizes)
        for sizes in ([1], [2, 3], [80], [40, 40])
    ]
    actual = remove_repeated_lines(
        create_test_df(spark, list(enumerate(texts * 2)))
    ).select("doc_id", "kept")
    assert_rows_equal(actual, list(enumerate(texts + [""] * len(texts))))


@pytest.mark.parametrize("width, gram, min_words", [(3, 2, 6), (5, 2, 9), (2, 2, 1)])
def test_line_dedup_matches_reference_on_mixed_line_lengths(
    spark, width, gram, min_words
):
    rng = random.Random(width)
    lines = ["", " \t", *(f" {generate_text(rng, size)}\r" for size in range(1, 8))]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 9))) for _ in range(100)]
    actual = remove_repeated_lines(
        create_test_df(spark, list(enumerate(texts))), width, gram, min_words
    )
    reference_results = enumerate(repeated_lines(texts, width, min_words))
    assert collect_results(actual, "doc_id", "spans", "kept") == sort_expected(
        (doc_id, *result) for doc_id, result in reference_results
    )


def test_line_dedup_drops_only_documents_with_all_words_removed(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "a\nb\nc\n"),
        (3, "x\na\n\nb\nc\ny"),
        (4, "a\nb"),
        (5, ""),
        (6, None),
    ]
    actual = collect_results(
        drop_repeated_lines(create_test_df(spark, rows)), "doc_id", "text"
    )
    assert actual == [(1, "a\nb\nc"), (3, "x\ny"), (4, "a\nb"), (5, ""), (6, None)]


def test_suffix_dedup_matches_reference_on_sample_data(spark, sample_dir):
    ids, texts = zip(*read_parquet_rows(sample_dir, "documents", "doc_id", "text"))
    reference_results = zip(ids, repeated_bytes(texts, 200))
    expected = [
        (
            doc_id,
            len(deduped_bytes) + length(spans),
            length(spans),
            len(spans),
            sha256(deduped_bytes),
        )
        for doc_id, (spans, deduped_bytes) in reference_results
    ]
    assert_rows_equal(suffix_dedup(spark, sample_dir), expected)


def test_substring_dedup_matches_reference_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *sorted(read_parquet_rows(sample_dir, "documents", "doc_id", "text"))
    )
    reference_results = zip(ids, repeated_words(texts, 20))
    expected = [
        (
            doc_id,
            len(deduped_words) + length(spans),
            length(spans),
            sha256(" ".join(deduped_words)),
        )
        for doc_id, (spans, deduped_words) in reference_results
    ]
    assert_rows_equal(substring_dedup(spark, sample_dir), expected)


def test_line_dedup_matches_reference_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *sorted(read_parquet_rows(sample_dir, "documents", "doc_id", "text"))
    )
    reference_results = zip(ids, texts, repeated_lines(texts, 3))
    expected = [
        (doc_id, text.count("\n") + 1, length(spans), len(spans), deduped_text)
        for doc_id, text, (spans, deduped_text) in reference_results
    ]
    assert_rows_equal(line_dedup(spark, sample_dir), expected)
