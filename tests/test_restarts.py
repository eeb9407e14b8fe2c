"""Check that job output matches a single batch run despite restarts, crashes, redelivery and lagging topics."""

from bisect import bisect
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    append_rows,
    assert_matches_reference,
    at,
    create_archive,
    create_temp_dir,
)
from tillstream.catalog import jobs
from tillstream.sources.archive import Archive
from tillstream.streaming.changes import OrderMergeJob, propagate_changes_to_sales
from tillstream.streaming.ingest import OrderTableJob
from tillstream.streaming.warehouse import CORE_JOBS, Warehouse

REFERENCE_SQL_BY_JOB = {
    "sale_detail_job": "sale_detail_job",
    "session_job": "event_sessions_stream",
    "coupon_alert_job": "coupon_alert_job",
    "device_time_alert_job": "coupon_alert_five_minutes",
    "extending_wait_job": "order_detail_buffer_join",
    "unmatched_job": "order_detail_expired_stream",
    "user_history_job": "user_version_history",
    "trending_job": "trending_items_stream",
    "dau_job": "dau_job",
    "dau_hourly_job": "dau_hourly_stream",
    "device_registry_job": "new_device_stream",
    "gmv_hourly_job": "gmv_hourly_stream",
    "order_table_job": "order_table_job",
    "detail_table_job": "detail_table_ingest",
    "user_dim_job": "user_dim_job",
    "startup_log_job": "startup_log_ingest",
    "event_log_job": "event_log_ingest",
    "dead_letter_job": "dead_letter_messages",
    "document_store_job": "document_bulk_upsert",
    "cdc_route_job": "cdc_route_job",
    "change_ingest_job": "cdc_topic_ingest",
}

STREAM_TABLES = {
    name: rows
    for name, rows in generate_edge_case_tables().items()
    if name.endswith(("_topic", "_entries"))
}
# Both cutoffs fall inside a traffic burst, in the middle of a time slot.
BATCH_CUTOFFS = (at(15.5), at(43_200 + 21.5))


def pieces(**cutoffs_by_table):
    """Split the edge-case streams into three batches by arrival time, at ``BATCH_CUTOFFS`` unless overridden per table."""
    return [
        {
            name: [
                row
                for row in rows
                if bisect(cutoffs_by_table.get(name, BATCH_CUTOFFS), row[1])
                == batch_index
            ]
            for name, rows in STREAM_TABLES.items()
        }
        for batch_index in range(3)
    ]


def simulate_crash_before_commit(store, job_name):
    """Delete the latest checkpoint commit so the job replays that batch, as if it had crashed after writing it."""
    commits_dir = Path(store, "checkpoints", job_name, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_after_restarts_crash_and_redelivery(
    spark, awkward_dir, name
):
    data_dir = create_archive(spark)
    store = create_temp_dir(spark)
    first_batch, second_batch, third_batch = pieces()

    def resume_job(*batches):
        for batch in batches:
            append_rows(data_dir, **batch)
        job = jobs()[name](spark, store)
        job.catch_up(Archive(spark, data_dir))
        return job

    resume_job(first_batch)
    resume_job(second_batch)
    simulate_crash_before_commit(store, name)
    job = resume_job(third_batch, second_batch, first_batch)
    job.compact()
    assert_matches_reference(job.result(), REFERENCE_SQL_BY_JOB[name], awkward_dir)


@pytest.mark.parametrize(
    "name, failing",
    [
        ("sale_detail_job", "sales"),
        ("session_job", "sessions"),
        ("coupon_alert_job", "journal"),
        ("dau_hourly_job", "hourly_active"),
        ("gmv_hourly_job", "counted_orders"),
        ("cdc_route_job", "routed_entries"),
    ],
)
def test_job_recovers_from_partially_written_batch(spark, awkward_dir, name, failing):
    def raise_disk_full(*_, **__):
        raise OSError("disk full")

    data_dir = create_archive(spark, **pieces()[0])
    store = create_temp_dir(spark)
    job = jobs()[name](spark, store)
    job.catch_up(Archive(spark, data_dir))
    append_rows(data_dir, **STREAM_TABLES)
    (table,) = (table for table in job.tables if table.path.endswith(f"/{failing}"))
    table.append = table.append_between = raise_disk_full
    with pytest.raises(StreamingQueryException, match="disk full"):
        job.catch_up(Archive(spark, data_dir))
    jobs()[name](spark, store).catch_up(Archive(spark, data_dir))
    assert_matches_reference(job.result(), REFERENCE_SQL_BY_JOB[name], awkward_dir)


@pytest.mark.parametrize(
    "name, lagging",
    [
        ("sale_detail_job", "user_topic"),
        ("sale_detail_job", "order_topic"),
        ("sale_detail_job", "detail_topic"),
        ("extending_wait_job", "detail_topic"),
        ("unmatched_job", "order_topic"),
        ("traffic_job", "user_topic"),
    ],
)
def test_job_matches_reference_when_one_topic_lags(spark, awkward_dir, name, lagging):
    data_dir = create_archive(spark)
    job = jobs()[name](spark, create_temp_dir(spark))
    for batch in pieces(**{lagging: (at(-30), at(40))}):
        append_rows(data_dir, **batch)
        job.catch_up(Archive(spark, data_dir))
    assert_matches_reference(
        job.result(),
        REFERENCE_SQL_BY_JOB.get(name, "topic_traffic_stream"),
        awkward_dir,
    )


@pytest.mark.parametrize("name", [*REFERENCE_SQL_BY_JOB, "traffic_job"])
def test_job_matches_reference_with_out_of_order_batches(spark, awkward_dir, name):
    data_dir = create_temp_dir(spark)
    job = jobs()[name](spark, create_temp_dir(spark))
    for remainder in range(3):
        append_rows(
            data_dir,
            **{
                table: [row for row in rows if row[0] % 3 == remainder]
                for table, rows in STREAM_TABLES.items()
            },
        )
    job.catch_up(Archive(spark, data_dir, {"maxFilesPerTrigger": "1"}))
    assert max(table.last_batch() for table in job.tables) == 2
    assert_matches_reference(
        job.result(),
        REFERENCE_SQL_BY_JOB.get(name, "topic_traffic_stream"),
        awkward_dir,
    )


@pytest.mark.parametrize("kind", CORE_JOBS)
def test_core_job_matches_reference_with_codegen_enabled(spark, awkward_dir, kind):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", "true")
    session.conf.set("spark.sql.codegen.factoryMode", "CODEGEN_ONLY")
    session.conf.set("spark.sql.codegen.fallback", "false")
    data_dir = create_archive(spark)
    job = kind(session, create_temp_dir(spark))
    for batch in (pieces()[1], STREAM_TABLES):
        append_rows(data_dir, **batch)
        job.catch_up(Archive(session, data_dir))
    assert_matches_reference(job.result(), kind.name, awkward_dir)


def test_warehouse_report_is_unaffected_by_restarts_and_redelivery(spark, awkward_dir):
    data_dir = create_archive(spark)
    store = create_temp_dir(spark)
    for batch in (pieces()[0], STREAM_TABLES):
        append_rows(data_dir, **batch)
        Warehouse(spark, store).run(Archive(spark, data_dir), once=True)
    assert_matches_reference(
        Warehouse(spark, store).report(), "warehouse_run_all", awkward_dir
    )


def test_cdc_changes_propagate_to_sales_table_across_restarts(spark, awkward_dir):
    data_dir = create_archive(spark)
    store = create_temp_dir(spark)
    for batch in (pieces()[0], STREAM_TABLES):
        append_rows(data_dir, **batch)
        sales_job = propagate_changes_to_sales(Archive(spark, data_dir), store)
    assert_matches_reference(sales_job.result(), "cdc_to_sale_detail_job", awkward_dir)


def test_interrupted_merge_can_be_retried(spark, awkward_dir):
    data_dir = create_archive(spark)
    store = create_temp_dir(spark)
    OrderTableJob(spark, store).catch_up(Archive(spark, awkward_dir))
    for batch in (pieces()[0], STREAM_TABLES):
        append_rows(data_dir, **batch)
        OrderMergeJob(spark, store).catch_up(Archive(spark, data_dir))
        simulate_crash_before_commit(store, OrderMergeJob.name)
    assert_matches_reference(
        OrderMergeJob(spark, store).result(), "cdc_order_merge", awkward_dir
    )
