"""Check that payload repairs, backfills and the shared user table recover data the streams missed."""

import random

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    append_rows,
    assert_matches_reference,
    assert_rows_equal,
    run_reference_sql,
    messages,
    create_archive,
    create_temp_dir,
    to_sorted_tuples,
)
from tillstream.plans.sales import sale_detail_backfill
from tillstream.plans.search import sale_search_batch_pages, sale_search_batch_stats
from tillstream.sinks.tables import MAX_POINT_LOOKUP_KEYS, KeyedTable
from tillstream.sources.archive import Archive
from tillstream.streaming.dashboard import Dashboard
from tillstream.streaming.devices import DailyActiveJob
from tillstream.streaming.ingest import UserTableJob
from tillstream.streaming.repairs import (
    REPORTED_JOBS,
    replay_repairs,
    send_repairs,
    track_result_changes,
)
from tillstream.streaming.sales import SalesJob, StoredUsersSalesJob

DAY_SECONDS = 86_400


def purchase(order_id, arrival_seconds, day="2024-03-12", line_delay=1, first_id=0):
    """Return the messages, keyed by topic, for a synthetic order with one line item."""
    order = {"id": order_id, "user_id": "u", "create_time": f"{day} 10:00:00"}
    line = {"id": order_id, "order_id": order_id}
    return {
        "order_topic": messages((arrival_seconds, order), first_id=first_id),
        "detail_topic": messages(
            (arrival_seconds + line_delay, line), first_id=first_id
        ),
    }


def get_reference_rows_by_key(query_name, key_columns, data_dir):
    return {
        "|".join(str(row[column]) for column in key_columns): row
        for row in run_reference_sql(query_name, data_dir).to_pylist()
    }


def test_replayed_repairs_match_results_from_corrected_topics(spark, awkward_dir):
    parsed_messages = to_sorted_tuples(
        run_reference_sql("messages", awkward_dir).select(
            ["topic", "msg_id", "payload", "reason"]
        )
    )
    rng, candidate_repairs, repaired_payloads = (
        random.Random(0),
        [("Order", 0, "{}"), (None, 0, "{}")],
        {},
    )
    for topic, msg_id, _, reason in parsed_messages:
        valid_payloads = rng.sample(
            [row[2] for row in parsed_messages if row[0] == topic and not row[3]], 2
        )
        if rng.random() < (0.8 if reason else 0.1):
            candidate_repairs += [
                (topic, msg_id, payload) for payload in (None, "{}", *valid_payloads)
            ]
            repaired_payloads |= (
                {(f"{topic}_topic", msg_id): valid_payloads[0]} if reason else {}
            )
    topics = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name.endswith("_topic")
    }
    repaired_topics = {
        name: [
            (row_id, time, repaired_payloads.get((name, row_id), payload))
            for row_id, time, payload in rows
        ]
        for name, rows in topics.items()
    }
    repaired_dir, store, expected = (
        create_archive(spark, **repaired_topics),
        create_temp_dir(spark),
        [],
    )
    for job_name, (_, key_columns) in REPORTED_JOBS.items():
        old_rows, new_rows = (
            get_reference_rows_by_key(job_name, key_columns, data_dir)
            for data_dir in (awkward_dir, repaired_dir)
        )
        expected += [
            (job_name, row_key, "added", [])
            for row_key in new_rows.keys() - old_rows.keys()
        ]
        expected += [
            (job_name, row_key, "removed", [])
            for row_key in old_rows.keys() - new_rows.keys()
        ]
        for row_key in old_rows.keys() & new_rows.keys():
            if changed_columns := sorted(
                column
                for column, value in old_rows[row_key].items()
                if value != new_rows[row_key][column]
            ):
                expected.append((job_name, row_key, "changed", changed_columns))

    candidates_dir = create_archive(
        spark,
        payload_repairs=[
            (repair_id, *repair) for repair_id, repair in enumerate(candidate_repairs)
        ],
    )
    repairs = Archive(spark, candidates_dir).payload_repairs()
    archive = Archive(spark, awkward_dir)
    assert_rows_equal(replay_repairs(repairs, archive, store), expected)
    assert {row[0] for row in expected} == set(REPORTED_JOBS)
    assert replay_repairs(repairs, archive, store).isEmpty()
    for job_name, (job_class, _) in REPORTED_JOBS.items():
        assert_matches_reference(
            job_class(spark, store).result(), job_name, repaired_dir
        )


@pytest.mark.alone
def test_send_repairs_can_be_retried_after_failing_to_clear_quarantine(
    spark, monkeypatch
):
    data_dir = create_archive(
        spark,
        user_topic=messages((0, "{")),
        payload_repairs=[(1, "user", 0, '{"id": "u"}')],
    )
    archive = Archive(spark, data_dir)
    store = create_temp_dir(spark)
    job = UserTableJob(spark, store)
    job.catch_up(archive)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(KeyedTable, "upsert")
        send_repairs(archive.payload_repairs(), store)
    assert send_repairs(archive.payload_repairs(), store).count() == 1
    append_rows(data_dir, user_topic=messages((0, "{")))
    job.catch_up(archive)
    assert (job.result().count(), job.quarantine.read().count()) == (1, 0)


def test_late_line_items_write_sales_only_for_affected_orders(spark):
    data_dir = create_archive(spark)
    job = SalesJob(spark, create_temp_dir(spark))
    for i, order_id in enumerate("abc"):
        append_rows(data_dir, **purchase(order_id, i * 100, first_id=i))
    job.catch_up(Archive(spark, data_dir))
    late_lines = messages(
        (2, {"id": "a2", "order_id": "a"}),
        (202, {"id": "c2", "order_id": "c"}),
        first_id=3,
    )
    append_rows(data_dir, detail_topic=late_lines)
    job.catch_up(Archive(spark, data_dir))
    assert {sale.order_id for sale in job.sales.written_by(1).collect()} == {"a", "c"}
    assert_rows_equal(
        job.result().select("order_detail_id"),
        [("a",), ("a2",), ("b",), ("c",), ("c2",)],
    )


@pytest.mark.alone
def test_change_report_compares_only_keys_written_since_tracking_started(
    spark, monkeypatch
):
    data_dir = create_archive(
        spark, user_topic=messages((0, {"id": "kept"}), (0, {"id": "changed"}))
    )
    job = UserTableJob(spark, create_temp_dir(spark))
    job.catch_up(Archive(spark, data_dir))
    get_changes = track_result_changes(job, ["id"])
    append_rows(
        data_dir,
        user_topic=messages(
            (1, {"id": "changed", "gender": "F"}), (1, {"id": "added"}), first_id=2
        ),
    )
    job.catch_up(Archive(spark, data_dir))
    assert_rows_equal(
        get_changes(),
        [("added", "added", []), ("changed", "changed", ["gender", "payload"])],
    )
    monkeypatch.setattr(
        "tillstream.streaming.repairs.row_changes",
        lambda old, new, key: old.union(new).select(key),
    )
    assert_rows_equal(get_changes(), [("added",), ("changed",), ("changed",)])


def test_change_report_omits_unchanged_rows_above_point_lookup_limit(spark):
    launches = [
        {"mid": f"d{i}", "uid": "u", "ts": 1} for i in range(MAX_POINT_LOOKUP_KEYS + 2)
    ]
    data_dir = create_archive(
        spark, startup_topic=messages(*((0, launch) for launch in launches[1:]))
    )
    job = DailyActiveJob(spark, create_temp_dir(spark))
    job.catch_up(Archive(spark, data_dir))
    get_changes = track_result_changes(job, ["mid", "log_date"])
    append_rows(
        data_dir,
        startup_topic=messages(
            *((60, launch) for launch in launches), first_id=len(launches)
        ),
    )
    job.catch_up(Archive(spark, data_dir))
    assert_rows_equal(get_changes(), [("d0|1970-01-01", "added", [])])


def test_backfill_overwrites_only_affected_date_partitions(spark):
    path = f"{create_temp_dir(spark)}/history"
    for order_id, day in (
        ("monday", "2024-03-11"),
        ("replaced", "2024-03-12"),
        *[("tuesday", "2024-03-12")] * 2,
    ):
        history = sale_detail_backfill(
            spark, create_archive(spark, **purchase(order_id, 0, day)), path
        )
    assert_rows_equal(
        history.select("order_detail_id", "dt"),
        [("monday", "2024-03-11"), ("tuesday", "2024-03-12")],
    )


def test_backfill_makes_dropped_line_items_searchable_without_overwriting_live_sales(
    spark,
):
    data_dir = create_archive(spark, **purchase("met", 0))
    store = create_temp_dir(spark)
    append_rows(data_dir, **purchase("lost", 0, line_delay=DAY_SECONDS, first_id=1))
    job = SalesJob(spark, store)
    job.catch_up(Archive(spark, data_dir))
    with pytest.raises(ValueError, match="something else"):
        sale_detail_backfill(spark, data_dir, job.sales.path)
    for _ in range(2):
        sale_detail_backfill(spark, data_dir, store=store)
    assert_rows_equal(
        Dashboard(spark, store).search("2024-03-12").page.select("order_detail_id"),
        [("lost",), ("met",)],
    )
    assert job.sales.versions().count() == 2


@pytest.mark.parametrize("kind", [SalesJob, StoredUsersSalesJob])
def test_sales_are_enriched_with_users_stored_before_and_during_run(spark, kind):
    store = create_temp_dir(spark)
    users_dir = create_archive(spark)
    orders_dir = create_archive(spark)
    for i, level in enumerate(["bronze", "silver"]):
        append_rows(
            users_dir,
            user_topic=messages(
                (i * 100, {"id": "u", "user_level": level}), first_id=i
            ),
        )
        UserTableJob(spark, store).catch_up(Archive(spark, users_dir))
        append_rows(orders_dir, **purchase(level, i * 100 + 1, first_id=i))
        kind(spark, store).catch_up(Archive(spark, orders_dir))
    assert_rows_equal(
        kind(spark, store).result().select("order_id", "user_level"),
        [("bronze",) * 2, ("silver",) * 2],
    )


def test_saved_searches_can_be_served_from_store(spark, awkward_dir):
    store = create_temp_dir(spark)
    SalesJob(spark, store).catch_up(Archive(spark, awkward_dir))
    for search in (sale_search_batch_stats, sale_search_batch_pages):
        assert_matches_reference(
            search(spark, awkward_dir, store), search.__name__, awkward_dir
        )
