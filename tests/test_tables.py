"""Tests for directory-per-batch tables: upserts, replays, interrupted writes, compaction and cleanup."""

import threading
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_temp_dir
from tillstream.sinks.tables import AppendTable, KeyedTable
from tillstream.sources.archive import Archive
from tillstream.streaming.ingest import UserTableJob
from tillstream.streaming.traffic import TrafficJob

SCHEMA = "id string, version int, day string"


def create_keyed_table(spark, *batches):
    table = KeyedTable(
        spark,
        create_temp_dir(spark),
        SCHEMA,
        key=["id"],
        prefer=[F.desc("version")],
        partition_by="day",
    )
    for batch_id, rows in enumerate(batches):
        table.upsert(
            spark.createDataFrame(rows, SCHEMA), batch_id, deleted="day IS NULL"
        )
    return table


def test_upsert_keeps_highest_version_regardless_of_write_order(spark):
    table = create_keyed_table(
        spark, [("a", 2, "mon"), ("b", 1, "mon")], [("a", 1, "tue"), ("b", 1, "tue")]
    )
    assert_rows_equal(table.read(), [("a", 2, "mon"), ("b", 1, "tue")])


def test_partition_read_excludes_superseded_and_deleted_rows(spark):
    monday_rows = [
        ("stays", 1, "mon"),
        ("moves", 1, "mon"),
        ("goes", 1, "mon"),
        ("changes", 1, "mon"),
    ]
    table = create_keyed_table(
        spark,
        monday_rows,
        [("moves", 2, "tue"), ("goes", 2, None), ("changes", 2, "mon")],
    )
    assert_rows_equal(
        table.read_days("mon"), [("stays", 1, "mon"), ("changes", 2, "mon")]
    )
    assert_rows_equal(table.read_days("sun"), [])


def test_replayed_batch_reads_same_snapshot_and_writes_nothing(spark):
    table = create_keyed_table(spark, [("a", 1, "mon")], [("a", 2, "mon")])
    table.upsert(spark.createDataFrame([("a", 9, "mon")], SCHEMA), 1)
    assert_rows_equal(table.read(before=1), [("a", 1, "mon")])
    assert_rows_equal(table.read(), [("a", 2, "mon")])


def test_failed_write_commits_no_rows_and_can_be_retried(spark):
    table = AppendTable(spark, create_temp_dir(spark), "id bigint")
    with pytest.raises(Exception, match="disk full"):
        table.append(
            spark.range(4, numPartitions=2).selectExpr(
                "IF(id = 3, raise_error('disk full'), id) AS id"
            ),
            0,
        )
    assert table.read().count() == 0
    table.append(spark.range(4), 0)
    assert table.read().count() == 4


def test_compaction_preserves_tombstones_and_existing_readers(spark):
    table = create_keyed_table(
        spark, [("a", 1, "mon"), ("b", 1, "mon")], [("a", 2, "tue"), ("b", 3, None)]
    )
    pre_compaction_df = table.read()
    table.compact()
    table.compact()
    assert len(table.parts()) == 1
    table.upsert(spark.createDataFrame([("b", 2, "mon")], SCHEMA), 2)
    for df in (pre_compaction_df, table.read()):
        assert_rows_equal(df, [("a", 2, "tue")])


def test_superseded_versions_are_hidden_until_compaction_drops_them(spark):
    table = create_keyed_table(spark)
    for batch_id, versions in enumerate([(3, 1), (2,), (0,)]):
        table.upsert_versions(
            spark.createDataFrame(
                [("a", version, "mon") for version in versions], SCHEMA
            ),
            batch_id,
        )
        assert_rows_equal(table.read(), [("a", 3, "mon")])
    assert (table.versions().count(), len(table.versions().inputFiles())) == (4, 3)
    table.compact()
    assert (table.versions().count(), len(table.versions().inputFiles())) == (1, 1)


def test_readers_ignore_interrupted_compaction(spark):
    table = create_keyed_table(spark, [("a", 1, "mon")], [("b", 1, "tue")])
    table.compact()
    compacted_dir = Path(table.parts()[0].path)
    for file_path in [compacted_dir / "_SUCCESS", *compacted_dir.glob("day=tue/*")]:
        file_path.unlink()
    reopened_table = KeyedTable(
        spark, table.path, SCHEMA, key=["id"], partition_by="day"
    )
    assert_rows_equal(reopened_table.read(), [("a", 1, "mon"), ("b", 1, "tue")])


def test_rebuild_replaces_all_rows(spark):
    table = AppendTable(spark, create_temp_dir(spark), "id bigint")
    table.rebuild(spark.range(5))
    table.rebuild(spark.range(2))
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_cleanup_removes_only_obsolete_directories_from_current_run(spark):
    path = create_temp_dir(spark)
    AppendTable(spark, path, "id bigint").append(spark.range(1), 0)
    table = AppendTable(spark, path, "id bigint")
    for batch_id in (14, 15, 16, 31, 32):
        table.tidy(batch_id, grace_s=0)
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(table.read(), [(0,), (14,), (15,), (16,), (31,), (32,)])
    assert [part[1:3] for part in table.parts()] == [(0, 15), (16, 31), (32, 32)]
    assert {part[1:3] for part in table.obsolete()} == {(0, 0), (16, 16), (31, 31)}


def test_compaction_does_not_block_batch_processing(spark):
    job = TrafficJob(spark, create_temp_dir(spark))
    compaction_allowed = threading.Event()
    original_compact = job.counters.compact
    deliveries_df = spark.createDataFrame([("user", 0, 1, 5, 5)], job.counters.schema)
    job.counters.compact = lambda *args: compaction_allowed.wait(
        600
    ) and original_compact(*args)
    for batch_id in (14, 15, 16):
        job.handle(deliveries_df, batch_id)
    assert len(job.counters.parts()) == 3
    compaction_allowed.set()
    job.await_housekeeping()
    assert len(job.counters.parts()) == 2
    assert_rows_equal(job.counters.read(), [("user", 0, 3, 15, 5)])


def test_job_fails_when_tables_are_ahead_of_checkpoint(spark):
    job = UserTableJob(spark, create_temp_dir(spark))
    job.users.upsert(spark.range(1), 5)
    with pytest.raises(RuntimeError, match="ahead"):
        job.handle(spark.range(0), 0)


def test_job_fails_to_start_on_existing_tables_without_checkpoint(spark, awkward_dir):
    job = UserTableJob(spark, create_temp_dir(spark))
    job.users.upsert(spark.range(1), 0)
    with pytest.raises(RuntimeError, match="ahead"):
        job.start(Archive(spark, awkward_dir))
