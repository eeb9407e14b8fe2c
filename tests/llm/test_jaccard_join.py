"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.support import (
    make_near_duplicate,
    sort_expected,
    create_test_df,
    lower,
    generate_edge_case_documents,
    generate_text,
    collect_results,
    read_parquet_rows,
    words,
)
from tests.support import assert_rows_equal
from tillstream.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    link_near_duplicates,
)


def expected_components(rows, width, percent):
    shingle_sets = []
    for _, text in rows:
        tokens = words(lower(text))
        shingle_sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        sizes = len(shingle_sets[a]), len(shingle_sets[b])
        if (
            min(sizes)
            and 100 * min(sizes) >= percent * max(sizes)
            and b not in components[a]
        ):
            if 100 * (overlap := len(shingle_sets[a] & shingle_sets[b])) >= percent * (
                sum(sizes) - overlap
            ):
                for i in (merged := components[a] | components[b]):
                    components[i] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def assert_components(spark, rows, width, percent, **options):
    components_df = link_near_duplicates(
        create_test_df(spark, rows), width, percent / 100, **options
    )
    assert collect_results(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == sort_expected(expected_components(rows, width, percent))


@pytest.mark.parametrize("width, percent", [(4, 85), (1, 50), (5, 100)])
def test_components_match_reference_on_edge_cases(spark, width, percent):
    assert_components(spark, generate_edge_case_documents(width), width, percent)


@pytest.mark.parametrize("tile_shingles", [4000, 1 << 18])
def test_clusters_borderline_near_duplicates_without_original(spark, tile_shingles):
    rng = random.Random(1)
    original = generate_text(rng, 80)
    texts = {
        make_near_duplicate(rng, original, rng.randrange(2, 6)) for _ in range(300)
    } - {original}
    assert_components(
        spark, list(enumerate(sorted(texts))), 4, 85, tile_shingles=tile_shingles
    )


def test_components_match_reference_with_small_vocabulary(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(4, 14), vocabulary=18))
        for doc_id in range(300)
    ]
    assert_components(spark, rows, 1, 75, tile_shingles=8000)


def test_clustering_is_transitive_and_threshold_is_inclusive(spark):
    chain = [
        (50 - i, " ".join(f"w{word_id}" for word_id in range(3 * i, 3 * i + 37)))
        for i in range(20)
    ]
    below_threshold_row = (0, " ".join(f"w{word_id}" for word_id in range(-4, 34)))
    components_df = link_near_duplicates(
        create_test_df(spark, [*chain, below_threshold_row]), 1, 0.85
    )
    assert dict(components_df.select("doc_id", "component_id").collect()) == {0: 0} | {
        doc_id: 31 for doc_id, _ in chain
    }


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(3)
    first_text = generate_text(rng, 200)
    second_text = generate_text(rng, 200)
    rows = [
        (4, f"{first_text} x"),
        (2, first_text),
        (2, first_text),
        (None, first_text),
        (9, second_text),
        (5, ""),
        (6, ""),
        (7, None),
    ]
    actual = collect_results(
        drop_near_duplicates(create_test_df(spark, rows)), "doc_id", "text"
    )
    assert actual == [(2, first_text), (5, ""), (6, ""), (7, None), (9, second_text)]


def test_jaccard_join_matches_reference_on_sample_data(spark, sample_dir):
    assert_rows_equal(
        jaccard_join(spark, sample_dir),
        expected_components(
            read_parquet_rows(sample_dir, "documents", "doc_id", "text"), 4, 85
        ),
    )
