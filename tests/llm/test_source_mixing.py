"""Test target sizes against a reference allocation, and sampled sizes against their targets."""

import itertools
import math
from collections import Counter

import pytest

from tests.llm.support import (
    create_test_df,
    generate_edge_case_documents,
    collect_results,
    read_parquet_rows,
    words,
)
from tests.support import to_sorted_tuples
from tillstream.llm.source_mixing import mix_sources, plan_mix, source_mixing


def expected_target_sizes(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name)),
            itertools.cycle([5, 2, 1]),
        )
    )
    capped = {}
    while True:
        remaining_budget, uncapped_weight = 1.5 * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes.keys() - capped)
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes.keys() - capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_valid_mix_plan(plan_rows, input_rows):
    sizes = Counter()
    for _, text, source in input_rows:
        sizes[source] += len(words(text))
    expected = expected_target_sizes(sizes)
    assert Counter(row[:3] for row in plan_rows) == Counter(
        (doc_id, source, len(words(text))) for doc_id, text, source in input_rows
    )
    for _, source, _, source_size, target, copies in plan_rows:
        assert (source_size, target) == (sizes[source], pytest.approx(expected[source]))
        assert (
            math.floor(target / max(source_size, 1))
            <= copies
            <= math.ceil(target / max(source_size, 1))
            <= 2
        )


def test_mix_plan_handles_edge_case_documents(spark):
    sources = itertools.cycle(
        ["big", "big", "big", None, "", "B", "a", "～", "😀", "big"]
    )
    rows = [
        (*row, source) for row, source in zip(generate_edge_case_documents(), sources)
    ] + [(1000, None, "wordless")]
    plan_df = plan_mix(
        create_test_df(
            spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
        )
    )
    assert_valid_mix_plan(
        collect_results(
            plan_df, "doc_id", "source", "size", "source_size", "target", "copies"
        ),
        rows,
    )


def test_mix_approximates_explicit_weights_regardless_of_partitioning(spark):
    sources = ["a", "b", None, "unlisted"]
    docs_df = create_test_df(
        spark,
        [(doc_id, "two words", None, sources[doc_id % 4]) for doc_id in range(8000)],
    )
    options = {"weights": {"a": 10, "b": 3, None: 1}, "budget": 1, "max_rate": 2.25}
    mixed_rows = to_sorted_tuples(
        mix_sources(docs_df, **options).select("source", "doc_id", "copy")
    )
    assert Counter(source for source, _, _ in mixed_rows) == pytest.approx(
        {"a": 4500, "b": 2625, None: 875}, abs=80
    )
    assert len(set(mixed_rows)) == len(mixed_rows)
    assert (
        to_sorted_tuples(
            mix_sources(docs_df.repartition(2), **options).select(
                "source", "doc_id", "copy"
            )
        )
        == mixed_rows
    )


def test_excess_budget_caps_every_source_at_max_rate(spark):
    plan_df = plan_mix(
        create_test_df(spark, [(1, "x", None, "a"), (2, "y z", None, "b")]), budget=5
    )
    assert to_sorted_tuples(plan_df.select("doc_id", "target", "copies")) == [
        (1, 2.0, 2),
        (2, 4.0, 2),
    ]


def test_mix_plan_matches_reference_on_sample_data(spark, sample_dir):
    plan_df = source_mixing(spark, sample_dir)
    plan_rows = to_sorted_tuples(
        plan_df.select("doc_id", "source", "size", "source_size", "target", "copies")
    )
    assert_valid_mix_plan(
        plan_rows,
        read_parquet_rows(sample_dir, "documents", "doc_id", "text", "source"),
    )
    assert plan_df.selectExpr("sum(taken) / sum(size)").first()[0] == pytest.approx(
        1.5, rel=0.03
    )
