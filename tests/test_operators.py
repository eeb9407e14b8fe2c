"""Compare operators with brute-force implementations on random rows with one hot key and many ties."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, to_sorted_tuples
from tillstream.operators.bloom import build_bloom_filter, filter_definitely_absent
from tillstream.operators.graphs import (
    connected_components,
    find_nearest_sources,
    page_rank,
    find_tree_roots,
)
from tillstream.operators.running import (
    RunningAggregate,
    with_range_blocks,
    with_running_aggregates,
)
from tillstream.operators.spans import sessions
from tillstream.operators.temporal import (
    asof_join,
    bounded_asof_join,
    flag_matches_in_range,
    has_hot_key,
    find_gap_starts,
    range_max_join,
    count_trailing_distinct,
    unbucketed_asof_join,
)

TIMED_ROW_SCHEMA = "k string, t bigint, v int"


def generate_timed_rows(seed, n_rows, keys=("hot", "hot", "hot", "a", "b")):
    rng = random.Random(seed)
    return [
        (rng.choice(keys), rng.randrange(-100, 100), rng.randrange(6))
        for _ in range(n_rows)
    ]


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_asof_join_finds_nearest_matches_across_blocks(spark, block):
    left_rows = generate_timed_rows(1, 200, ("hot", "hot", "a", "alone", None))
    right_rows = generate_timed_rows(2, 60, ("hot", "a", None))

    def find_nearest_matches(key, time):
        candidates = [(t, v) for k, t, v in right_rows if k == key and k is not None]
        before = max(
            (row for row in candidates if row[0] <= time), default=(None, None)
        )
        after = min(
            (row for row in candidates if row[0] >= time),
            key=lambda row: (row[0], -row[1]),
            default=(None, None),
        )
        return *before, *after

    input_dfs = (
        spark.createDataFrame(rows, TIMED_ROW_SCHEMA)
        for rows in (left_rows, right_rows)
    )
    result_df = asof_join(
        *input_dfs, ["k"], "t", block=block, before="last", after="next"
    )
    assert_rows_equal(
        result_df.select("k", "t", "v", "last.*", "next.*"),
        [(k, t, v, *find_nearest_matches(k, t)) for k, t, v in left_rows],
    )


def test_bounded_asof_join_matches_asof_join(spark):
    left_df = spark.createDataFrame(
        generate_timed_rows(12, 300, ("hot", "a", "alone", None)), TIMED_ROW_SCHEMA
    ).filter("t >= 60")
    right_df = spark.createDataFrame(
        generate_timed_rows(13, 40, ("hot", "a", None)), TIMED_ROW_SCHEMA
    )
    expected_df = asof_join(left_df, right_df, ["k"], "t", block=7, before="last")
    assert_rows_equal(
        bounded_asof_join(
            left_df, right_df, ["k"], "t", since=60, until=1000, before="last"
        ),
        to_sorted_tuples(expected_df),
    )


def test_unbucketed_asof_join_matches_asof_join(spark):
    left_df = spark.createDataFrame(
        generate_timed_rows(12, 300, ("a", "b", "alone", None)), TIMED_ROW_SCHEMA
    )
    right_df = spark.createDataFrame(
        generate_timed_rows(13, 300, ("a", "b", None)), TIMED_ROW_SCHEMA
    )
    expected_df = asof_join(left_df, right_df, ["k"], "t", block=7, before="last")
    assert_rows_equal(
        unbucketed_asof_join(left_df, right_df, ["k"], "t", before="last"),
        to_sorted_tuples(expected_df),
    )


def test_has_hot_key_uses_row_share_across_all_dataframes(spark):
    uniform_df = spark.range(3000)
    null_keys_df = spark.range(2000).selectExpr("bigint(NULL) AS id")
    assert has_hot_key(["id"], uniform_df, null_keys_df)
    assert not has_hot_key(["id"], uniform_df, uniform_df, null_keys_df)
    assert not has_hot_key(["id"], null_keys_df.limit(10))
    assert not has_hot_key(["id"], uniform_df.limit(0))


def test_find_gap_starts_returns_times_with_no_successor_within_gap(spark):
    rows = generate_timed_rows(14, 120)
    expected = {
        (key, time)
        for key, time, _ in rows
        if not any(k == key and time < t <= time + 4 for k, t, _ in rows)
    }
    assert_rows_equal(
        find_gap_starts(spark.createDataFrame(rows, TIMED_ROW_SCHEMA), ["k"], "t", 4),
        expected,
    )


@pytest.mark.parametrize("reach", [1, 10])
def test_range_max_join_includes_both_bounds(spark, reach):
    left_rows = generate_timed_rows(3, 200)
    right_rows = generate_timed_rows(4, 80)

    def find_max_in_range(key, start, end):
        return max(
            (v for k, t, v in right_rows if k == key and start <= t <= end),
            default=None,
        )

    right_df = spark.createDataFrame(right_rows, TIMED_ROW_SCHEMA).selectExpr(
        "k", "t", "v AS behind", "v AS ahead"
    )
    left_df = spark.createDataFrame(left_rows, TIMED_ROW_SCHEMA)
    result_df = range_max_join(
        left_df, right_df, ["k"], "t", reach=reach, before="behind", after="ahead"
    )
    assert_rows_equal(
        result_df,
        [
            (
                k,
                t,
                v,
                find_max_in_range(k, t - reach, t),
                find_max_in_range(k, t, t + reach),
            )
            for k, t, v in left_rows
        ],
    )


@pytest.mark.parametrize("length", [1, 9])
def test_flag_matches_in_range_includes_start_and_excludes_end(spark, length):
    left_rows = generate_timed_rows(5, 200)
    right_rows = generate_timed_rows(6, 50)
    input_dfs = (
        spark.createDataFrame(rows, TIMED_ROW_SCHEMA)
        for rows in (left_rows, right_rows)
    )
    result_df = flag_matches_in_range(
        *input_dfs, ["k"], "t", start="t - 4", length=length, flag="hit"
    )
    expected_matches = {
        (k, t + 4 - offset) for k, t, _ in right_rows for offset in range(length)
    }
    assert_rows_equal(
        result_df, [(k, t, v, (k, t) in expected_matches) for k, t, v in left_rows]
    )


def test_trailing_distinct_counts_each_value_once(spark):
    rows = generate_timed_rows(7, 300)
    result_df = count_trailing_distinct(
        spark.createDataFrame(rows, TIMED_ROW_SCHEMA),
        ["k"],
        "t",
        "v",
        length=8,
        count="n",
    )
    expected = {
        (key, time, len({v for k, t, v in rows if k == key and time - 8 < t <= time}))
        for key, time, _ in rows
    }
    assert_rows_equal(result_df, expected)


def test_sessions_split_only_when_gap_is_exceeded(spark):
    rows, expected = generate_timed_rows(8, 120), []
    for key, time, _ in sorted(rows):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= 4:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    assert_rows_equal(
        sessions(
            spark.createDataFrame(rows, TIMED_ROW_SCHEMA), ["k"], "t", 4, n=F.count("*")
        ),
        expected,
    )


def test_running_sums_match_standard_window_sums(spark):
    rows = generate_timed_rows(9, 200, ("hot", "hot", "a", None))
    blocks_df = with_range_blocks(
        spark.createDataFrame(rows, TIMED_ROW_SCHEMA), ["k", "t"]
    )
    result_df = with_running_aggregates(
        blocks_df,
        ["k"],
        ["t"],
        up=RunningAggregate(F.sum, "v"),
        down=RunningAggregate(F.sum, "v", ahead=True),
    )

    def sum_in_range(key, start, end):
        return sum(v for k, t, v in rows if k == key and start <= t <= end)

    expected = [
        (k, t, sum_in_range(k, -100, t), sum_in_range(k, t, 100)) for k, t, _ in rows
    ]
    assert_rows_equal(result_df.select("k", "t", "up", "down"), expected)


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = list(range(300))
    random.Random(10).shuffle(nodes)
    chain = nodes[:150]
    star = nodes[150:297]
    pair = nodes[297:299]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        tuple(pair),
        (nodes[-1], nodes[-1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges * 2, "a int, b int")), expected
    )


def test_find_nearest_sources_breaks_ties_by_smallest_source(spark):
    chain = [(node, hub) for node in range(7) for hub in (node, node + 1)]
    memberships_df = spark.createDataFrame(
        [*chain, (50, 50), (51, 50)], "node int, hub int"
    )
    result_df = find_nearest_sources(
        memberships_df, spark.createDataFrame([(0,), (6,), (6,), (99,)], "node int")
    )
    assert_rows_equal(
        result_df.select("node", "hops", "source"),
        [
            (0, 0, 0),
            (1, 1, 0),
            (2, 2, 0),
            (3, 3, 0),
            (4, 2, 6),
            (5, 1, 6),
            (6, 0, 6),
            (99, 0, 99),
        ],
    )


def test_find_tree_roots_distinguishes_long_chains_from_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(1, 70)]
    cycle_edges = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 103)]
    result_df = find_tree_roots(
        spark.createDataFrame(chain_edges + cycle_edges, "node int, parent int")
    )
    assert_rows_equal(
        result_df,
        [(node, 0, node) for node, _ in chain_edges]
        + [(node, None, None) for node, _ in cycle_edges],
    )


def solve_page_rank(edges, damping=0.85):
    """Compute reference PageRank scores by solving the linear system directly."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_probs = adjacency / adjacency.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition_probs.T, teleport_probs
            ),
        )
    )


@pytest.mark.parametrize("tolerance", [1e-12, 1e-3])
def test_page_rank_converges_to_exact_solution(spark, tolerance):
    rng = random.Random(11)
    pairs = [
        (f"p{source}", f"p{target}") for source in range(12) for target in range(1, 15)
    ]
    edges = [(*pair, rng.randrange(1, 9)) for pair in pairs if rng.random() < 0.6]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, weight bigint"
    )
    scores_df = page_rank(edges_df, tolerance=tolerance)
    assert dict(scores_df.collect()) == pytest.approx(
        solve_page_rank(edges), abs=tolerance
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_bloom_filter(spark.range(5000), ["id"])
    absent_ids = {
        row.id
        for row in filter_definitely_absent(
            spark.range(15_000), bloom_filter, ["id"]
        ).collect()
    }
    assert min(absent_ids) >= 5000
    assert len(absent_ids) >= 9980
