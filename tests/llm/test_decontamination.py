"""Test phrase search and contamination detection against a brute-force reference."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    sort_expected,
    create_test_df,
    lower,
    generate_edge_case_documents,
    generate_text,
    collect_results,
    positions_to_spans,
    sha256,
    read_parquet_rows,
)
from tests.support import assert_rows_equal
from tillstream.llm import corpus
from tillstream.llm.decontamination import (
    build_inverted_index,
    decontamination,
    drop_contaminated,
    find_phrases,
    flag_contamination,
)


def terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def expected_contamination(rows, items, width=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_terms = terms(text)
        for start in range(max(len(item_terms) - width + 1, bool(item_terms))):
            item_ids_by_ngram[item_terms[start : start + width]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        doc_terms = terms(text)
        positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(doc_terms) - length + 1):
                if (ngram := doc_terms[start : start + length]) in item_ids_by_ngram:
                    positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(doc_terms), positions, sorted(item_ids)


def assert_edge_case_contamination(spark):
    rng = random.Random(0)
    rows = generate_edge_case_documents()
    excerpts = [
        terms(text)[5 : rng.randrange(6, 40)] for _, text in rng.sample(rows, 25)
    ]
    items = [
        (item_id, ", ".join(excerpt).replace("w", "W"))
        for item_id, excerpt in enumerate(excerpts)
    ]
    items += [items[0], (1, items[2][1]), (None, "one"), (30, None), (31, "?!")]
    items += [(32, "same " * 12), (33, generate_text(rng, 30))]
    flagged_df = flag_contamination(
        create_test_df(spark, rows), create_test_df(spark, items, "benchmark")
    )
    expected = [
        (doc_id, positions_to_spans(positions), item_ids)
        for doc_id, _, positions, item_ids in expected_contamination(rows, items)
    ]
    assert collect_results(flagged_df, "doc_id", "spans", "item_ids") == sort_expected(
        expected
    )


def test_flags_contamination_on_edge_cases(spark):
    assert_edge_case_contamination(spark)


@pytest.mark.alone
def test_flags_contamination_on_edge_cases_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
    assert_edge_case_contamination(spark)


def test_proximity_match_allows_term_offsets_within_slop(spark):
    rows = [
        (1, "a rare b c"),
        (2, "a rare x b c"),
        (3, "a rare x x b c"),
        (4, "a b c " * 3),
        (5, "a rare b"),
    ]
    index = corpus.stored(build_inverted_index(create_test_df(spark, rows)))
    phrases_df = spark.createDataFrame(
        [("a rare b c",), ("a absent",)], "phrase string"
    )
    actual = find_phrases(index, phrases_df, slop=1).select(
        "phrase", "doc", "start", "end", "exact"
    )
    assert_rows_equal(
        actual, [("a rare b c", 1, 0, 4, True), ("a rare b c", 2, 0, 5, False)]
    )


def test_proximity_match_does_not_reuse_word_for_two_terms(spark):
    rows = [
        (1, "rare ha ha"),
        (2, "rare ha"),
        (3, "rare ha x ha"),
        (4, "rare x ha x ha"),
        (5, "ha rare ha ha ha"),
    ]
    index = corpus.stored(build_inverted_index(create_test_df(spark, rows)))
    actual = find_phrases(
        index, spark.createDataFrame([("rare ha ha",)], "phrase string"), slop=1
    )
    assert_rows_equal(
        actual.select("doc", "start", "end", "exact"),
        [(1, 0, 3, True), (3, 0, 4, False), (5, 1, 4, True)],
    )


def test_drops_contaminated_rows_using_prebuilt_index(spark):
    docs = create_test_df(
        spark,
        [
            (1, "To be, or NOT to be!"),
            (2, "to be or to be"),
            (3, None),
            (None, "or not to"),
        ],
    )
    index = corpus.stored(build_inverted_index(docs))
    clean_df = drop_contaminated(
        docs, create_test_df(spark, [(1, "or not to")], "benchmark"), index=index
    )
    assert collect_results(clean_df, "doc_id") == [(2,), (3,)]


def test_decontamination_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            bool(positions),
        )
        for doc_id, n_words, positions, item_ids in expected_contamination(
            rows, read_parquet_rows(sample_dir, "benchmark", "item_id", "text")
        )
    ]
    assert_rows_equal(decontamination(spark, sample_dir), expected)
