"""Test the dashboard's single-day queries and live refresh."""

import pytest

from tests.support import (
    NOON,
    assert_rows_equal,
    run_reference_sql,
    create_archive,
    create_temp_dir,
    read_table_rows,
    to_sorted_tuples,
)
from tillstream.plans.search import (
    SHARE_COLUMNS,
    TOP_HITS,
    find_hits,
    paginate_hits,
    compute_hit_shares,
)
from tillstream.sources.archive import Archive
from tillstream.sources.brokers import FolderBroker
from tillstream.sources.replay import replay
from tillstream.sources.topics import ORDER, STARTUP
from tillstream.streaming.dashboard import (
    COUNTER_JOBS,
    Dashboard,
    dashboard_live_refresh,
)
from tillstream.streaming.devices import DailyActiveJob
from tillstream.streaming.ingest import OrderTableJob
from tillstream.streaming.job import await_all


def get_reference_rows(name, archive_dir, *key_prefix):
    return [
        row
        for row in to_sorted_tuples(run_reference_sql(name, archive_dir))
        if row[: len(key_prefix)] == key_prefix
    ]


@pytest.mark.parametrize("jobs", [(DailyActiveJob, OrderTableJob), COUNTER_JOBS])
def test_single_day_queries_match_reference(spark, awkward_dir, jobs):
    store_dir = create_temp_dir(spark)
    broker = FolderBroker(spark, create_temp_dir(spark))
    for _ in replay(Archive(spark, awkward_dir), [STARTUP, ORDER], broker, pieces=2):
        await_all(
            job_cls(spark, store_dir).start(broker, once=True) for job_cls in jobs
        )
    dashboard = Dashboard(spark, store_dir)
    day = "2024-03-13"
    assert_rows_equal(
        dashboard.totals(day), get_reference_rows("dashboard_totals", awkward_dir, day)
    )
    for metric in ("dau", "order_amount"):
        assert_rows_equal(
            dashboard.hours(day, metric),
            get_reference_rows("dashboard_hours", awkward_dir, day, metric),
        )


@pytest.mark.parametrize("top_hits", [TOP_HITS, 0])
def test_single_search_matches_batch_reference(spark, awkward_dir, top_hits):
    sales_df = spark.createDataFrame(run_reference_sql("sale_detail_job", awkward_dir))
    pages, stats = (
        to_sorted_tuples(run_reference_sql(f"sale_search_batch_{suffix}", awkward_dir))
        for suffix in ("pages", "stats")
    )
    requests = read_table_rows(awkward_dir, "search_requests")
    requests_with_hits = [
        request for request in requests if any(hit[0] == request[0] for hit in pages)
    ]
    for request_id, day, keyword, user_level, page, page_size in (
        sorted(requests_with_hits, key=lambda r: r[4])[-4:] + requests[:4]
    ):
        hits_df = find_hits(sales_df.filter(sales_df.dt == day), keyword, user_level)
        assert_rows_equal(
            compute_hit_shares(hits_df).select("total", *SHARE_COLUMNS),
            [row[1:] for row in stats if row[0] == request_id],
        )
        page_hits = paginate_hits(
            hits_df, page or 0, page_size or 0, top_hits
        ).collect()
        assert [hit.order_detail_id for hit in page_hits] == [
            hit[2] for hit in sorted(pages) if hit[0] == request_id
        ]


def test_empty_day_returns_zeros_and_null_total_amount(spark):
    dashboard = Dashboard(spark, create_temp_dir(spark))
    totals_df = dashboard.totals("2024-01-01").select("id", "value")
    assert_rows_equal(
        totals_df, [("dau", 0.0), ("new_mid", 0.0), ("order_amount", None)]
    )
    assert_rows_equal(
        dashboard.hours("2024-01-01", "dau").drop("dt", "id"),
        [(f"{hour:02}", 0.0, 0.0) for hour in range(24)],
    )


@pytest.mark.parametrize(
    "day, metric",
    [("2024-01-01", "clicks"), ("2024-13-01", "dau"), ("' OR true", "dau")],
)
def test_rejects_invalid_day_or_metric(spark, day, metric):
    with pytest.raises(ValueError):
        Dashboard(spark, create_temp_dir(spark)).hours(day, metric)


def test_live_snapshots_match_data_as_of_each_refresh(spark, awkward_dir):
    day = "2024-03-12"
    topics = ("startup_topic", "order_topic")
    rows_before_noon = {
        name: [row for row in read_table_rows(awkward_dir, name) if row[1] < NOON]
        for name in topics
    }
    snapshots_df = dashboard_live_refresh(spark, awkward_dir, day, interval_s=0)
    for refresh_no, archive_dir in enumerate(
        [create_archive(spark, **rows_before_noon), awkward_dir]
    ):
        expected_totals = [
            (day, metric, None, value, None)
            for _, metric, _, value in get_reference_rows(
                "dashboard_totals", archive_dir, day
            )
        ]
        actual_df = snapshots_df.filter(f"refresh_no = {refresh_no}").drop("refresh_no")
        assert_rows_equal(
            actual_df,
            expected_totals + get_reference_rows("dashboard_hours", archive_dir, day),
        )
