"""Test that estimates stay within their error bounds relative to the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import (
    append_rows,
    assert_rows_equal,
    run_reference_sql,
    epoch_millis_at,
    create_archive,
    create_temp_dir,
    read_table_rows,
    to_sorted_tuples,
)
from tests.test_operators import solve_page_rank
from tillstream.plans.behaviour import page_importance
from tillstream.plans.estimates import (
    ChannelSketchStore,
    active_devices_sketch_rollup,
    dau_seen_filter_approx,
    heavy_hitter_keys,
    find_heavy_hitters,
    order_amount_quantiles,
)
from tillstream.sources.archive import Archive
from tillstream.streaming.devices import ActiveEstimateJob, dau_approx_stream

parametrize_archives = pytest.mark.parametrize("data", ["sample", "awkward"])


def group_by_key(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def approx_device_count(startups):
    return pytest.approx(len({row["mid"] for row in startups}), rel=0.05, abs=2)


@parametrize_archives
def test_dau_estimates_are_within_tolerance(spark, archives, data):
    startups_by_day = group_by_key(
        run_reference_sql("good_startups", archives[data]).to_pylist(),
        lambda row: row["log_date"],
    )
    actual = {
        day: metrics
        for day, *metrics in to_sorted_tuples(dau_approx_stream(spark, archives[data]))
    }
    assert actual == {
        day: [approx_device_count(rows), max(row["ts"] for row in rows)]
        for day, rows in startups_by_day.items()
    }


def test_dau_estimates_are_unaffected_by_restarts_and_duplicates(spark, sample_dir):
    startups = read_table_rows(sample_dir, "startup_topic")
    archive_dir = create_archive(spark)
    store_dir = create_temp_dir(spark)
    for batch in (startups[:3000], startups[2000:]):
        append_rows(archive_dir, startup_topic=batch)
        ActiveEstimateJob(spark, store_dir).catch_up(Archive(spark, archive_dir))
    assert_rows_equal(
        ActiveEstimateJob(spark, store_dir).result(),
        to_sorted_tuples(dau_approx_stream(spark, sample_dir)),
    )


@parametrize_archives
def test_sketch_rollup_is_within_tolerance(spark, archives, data):
    groups = defaultdict(list)
    for row in run_reference_sql("good_startups", archives[data]).to_pylist():
        week_start = row["log_date"] - timedelta(days=row["log_date"].weekday())
        for key in (
            ("week_channel", week_start, row["ch"]),
            ("week", week_start, None),
            ("all", None, None),
        ):
            groups[key].append(row)
    actual = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(active_devices_sketch_rollup(spark, archives[data]))
    }
    assert actual == {
        key: (approx_device_count(rows), len({row["log_date"] for row in rows}))
        for key, rows in groups.items()
    }


def test_high_cardinality_sketches_are_compact_and_mergeable(spark):
    sketch_store = ChannelSketchStore(spark, create_temp_dir(spark))
    for start_id in (0, 100_000):
        devices_df = spark.range(start_id, start_id + 200_000)
        sketch_store.add(
            devices_df.selectExpr(
                "DATE'2024-03-12' AS log_date",
                "'web' AS ch",
                "CAST(id AS STRING) AS mid",
            )
        )
    assert sketch_store.rollup().first().devices_estimate == pytest.approx(
        300_000, rel=0.05
    )
    assert all(len(row.sketch) < 20_000 for row in sketch_store.table.read().collect())


@parametrize_archives
def test_quantiles_are_observed_amounts_within_rank_error(spark, archives, data):
    orders = [
        row
        for row in run_reference_sql("current_orders", archives[data]).to_pylist()
        if row["total_amount"] is not None
    ]
    orders_by_day = group_by_key(orders, lambda row: row["create_date"])
    actual = to_sorted_tuples(order_amount_quantiles(spark, archives[data]))
    assert {day: n_orders for day, n_orders, *_ in actual} == {
        day: len(rows) for day, rows in orders_by_day.items()
    }
    for day, n_orders, *estimates in actual:
        amounts = sorted(float(row["total_amount"]) for row in orders_by_day[day])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.002) * n_orders
            assert bisect_right(amounts, estimate) >= (quantile - 0.002) * n_orders


@parametrize_archives
def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(
    spark, archives, data
):
    events = run_reference_sql("good_events", archives[data])
    heavy_hitters = heavy_hitter_keys(spark, archives[data]).collect()
    for field in ("mid", "uid", "itemid"):
        counts = Counter(events[field].drop_null().to_pylist())
        total, hitters_by_value = counts.total(), {
            row.field_value: row for row in heavy_hitters if row.field_name == field
        }
        assert hitters_by_value.keys() >= {
            value for value, n in counts.items() if n >= 0.01 * total
        }
        for value, row in hitters_by_value.items():
            assert row.n_total == total and counts[value] >= 0.005 * total
            assert row.n_estimate == pytest.approx(counts[value], abs=0.005 * total)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'frequent' WHEN id % 250 = 1 THEN 'rare' ELSE CAST(id AS STRING) END AS value"
    (heavy_hitter,) = find_heavy_hitters(
        spark.range(100_000).selectExpr(value_expr), ["value"]
    ).collect()
    assert (heavy_hitter.field_value, heavy_hitter.n_estimate) == (
        "frequent",
        pytest.approx(1000, abs=500),
    )


@parametrize_archives
def test_seen_filter_excludes_seen_devices_with_few_false_positives(
    spark, archives, data
):
    startups_by_key = group_by_key(
        run_reference_sql("good_startups", archives[data]).to_pylist(),
        lambda row: (row["log_date"], row["mid"]),
    )
    expected = {
        (*key, min(row["ts"] for row in rows))
        for key, rows in startups_by_key.items()
        if min(row["arrived_us"] for row in rows) >= epoch_millis_at(0) * 1000
    }
    actual = to_sorted_tuples(dau_seen_filter_approx(spark, archives[data]))
    assert (
        len(actual)
        == len(expected.intersection(actual))
        >= len(expected) - max(2, 0.01 * len(expected))
    )


@parametrize_archives
def test_page_importance_matches_page_rank_of_observed_transitions(
    spark, archives, data
):
    transitions = [
        row[:3]
        for row in to_sorted_tuples(
            run_reference_sql("page_transitions", archives[data])
        )
        if row[1] is not None
    ]
    expected = [
        (
            page,
            score,
            sum(n for _, target, n in transitions if target == page),
            sum(n for source, _, n in transitions if source == page),
        )
        for page, score in solve_page_rank(transitions).items()
    ]
    assert_rows_equal(page_importance(spark, archives[data]), expected)
