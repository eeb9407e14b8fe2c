"""Tests for the query plan properties that determine whether the jobs scale on a cluster."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_reference,
    assert_rows_equal,
    run_reference_sql,
    create_temp_dir,
)
from tillstream.operators.joins import skew_join
from tillstream.operators.temporal import asof_join, range_max_join
from tillstream.plans.activity import count_rolling_active_devices
from tillstream.plans.quality import count_duplicates, topic_arrival_lag
from tillstream.plans.sales import join_wait_coverage, with_buyers_asof
from tillstream.scratch import materialize
from tillstream.sinks.tables import PAGE_ROWS, AppendTable, TimelineTable
from tillstream.sources.archive import Archive
from tillstream.sources.brokers import FolderBroker
from tillstream.sources.replay import replay
from tillstream.sources.topics import EVENT, ORDER
from tillstream.streaming.dashboard import Dashboard
from tillstream.streaming.ingest import DeadLetterJob, StartupLogJob
from tillstream.streaming.sales import SalesJob

N_ROWS = 30_000


def create_session(spark, **sql_conf):
    session = spark.newSession()
    for name, value in sql_conf.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", value)
    return session


def create_skewed_df(spark):
    """Create a DataFrame in which a third of the rows have key 0."""
    range_df = spark.range(N_ROWS, numPartitions=8)
    return range_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "id AS t", "md5(string(id)) AS v"
    )


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_skew_join_splits_hot_key_between_aggregations_on_same_key(spark):
    df = create_skewed_df(
        create_session(
            spark,
            shuffle_partitions="32",
            autoBroadcastJoinThreshold="-1",
            adaptive_skewJoin_skewedPartitionThresholdInBytes="1k",
            adaptive_advisoryPartitionSizeInBytes="50k",
        )
    )
    joined_df = (
        skew_join(df, df.groupBy("k").count(), ["k"])
        .groupBy("k")
        .agg(F.max("v"), F.max("count"))
    )
    assert "skew=true" in get_executed_plan(joined_df)


def test_temporal_joins_distribute_hot_key_across_partitions(spark):
    df = create_skewed_df(
        create_session(
            spark, shuffle_partitions="16", adaptive_coalescePartitions_enabled="false"
        )
    )
    right_df = df.selectExpr("k", "t", "v AS behind", "v AS ahead")
    for joined_df in (
        asof_join(df, right_df, ["k"], "t", block=100, before="behind"),
        range_max_join(
            df, right_df, ["k"], "t", reach=100, before="behind", after="ahead"
        ),
    ):
        assert (
            get_max_partition_rows(joined_df.filter("behind IS NOT NULL")) < N_ROWS / 10
        )


def test_hot_buyer_key_in_three_second_batch_is_distributed_across_partitions(spark):
    df = create_skewed_df(
        create_session(
            spark, shuffle_partitions="32", adaptive_coalescePartitions_enabled="false"
        )
    )
    matches_df = df.selectExpr(
        "string(k) AS user_id",
        "t * 100 AS matched_us",
        "DATE'2024-03-12' AS index_date",
    )
    users_df = df.filter("t % 10 = 0").selectExpr(
        "string(k) AS id",
        "t * 100 AS arrived_us",
        "t AS msg_id",
        "0 AS row_pos",
        "v AS gender",
        "v AS user_level",
    )
    for span_us in (None, (0, 3_000_000)):
        sales_df = with_buyers_asof(
            matches_df, users_df.withColumn("birthday", F.lit("")), span_us
        )
        assert (
            get_max_partition_rows(sales_df.filter("NOT user_gender <=> ''"))
            < N_ROWS / 10
        )
        latest_version_expr = "md5(string(matched_us div 3000 * 30))"
        assert (
            sales_df.filter(
                f"user_id = '0' AND user_gender = {latest_version_expr}"
            ).count()
            == N_ROWS / 3
        )


def test_versions_are_deduplicated_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*, 1, Partial",
        get_executed_plan(Archive(spark, sample_dir).latest(ORDER)),
    )


def test_filters_do_not_duplicate_payload_parsing(spark, sample_dir):
    claims_df = (
        Archive(spark, sample_dir)
        .good(EVENT, "uid", "evid")
        .filter("evid = 'coupon' AND uid IS NOT NULL")
    )
    plan = get_executed_plan(claims_df.select("mid", "log_date"))
    assert (
        sum("from_json" in node for node in plan.splitlines()) == 2
    ), "one to parse and one for the rare second look"
    assert "ReadSchema: struct<payload:string>" in plan


def test_reused_inputs_are_scanned_once(spark, sample_dir):
    assert (
        get_executed_plan(topic_arrival_lag(spark, sample_dir)).count("FileScan") == 3
    )
    assert (
        get_executed_plan(join_wait_coverage(spark, sample_dir)).count("FileScan") == 2
    )


@pytest.mark.parametrize("n_rows", [4000, 12_000])
def test_count_duplicates_scales_partitions_with_row_count(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "'event' AS topic",
        "id div 2 AS msg_id",
        "timestamp_seconds(0) AS arrived_at",
        "string(id div 4) AS payload",
    )
    counts_df = count_duplicates(df, messages_per_task=200)
    shuffle_match = re.search(
        r"hashpartitioning\([^)]*msg_id[^)]*, (\d+)\), REPARTITION_BY_NUM",
        get_executed_plan(counts_df),
    )
    assert int(shuffle_match[1]) >= n_rows / 200
    assert_rows_equal(
        counts_df.drop("arrival_date"),
        [("event", n_rows, n_rows // 2, n_rows // 2, n_rows // 4)],
    )


def test_lookup_prunes_partitions_and_pushes_down_key_filters(spark):
    df = spark.range(100).selectExpr(
        "id", "date_add(DATE'2024-03-01', int(id % 5)) AS day"
    )
    table = AppendTable(
        spark,
        create_temp_dir(spark),
        "id bigint, day date",
        partition_by="day",
        sort_by="id",
    )
    table.append(df, 0)
    plan = get_executed_plan(table.lookup(df.filter("id IN (10, 20)")))
    assert re.search(r"PartitionFilters: \[[^]]*2024-03-01", plan)
    assert "In(id, [10,20])" in plan
    plan = get_executed_plan(
        table.lookup(
            spark.range(10, 5001).withColumn("day", F.expr("DATE'2024-03-02'"))
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*2024-03-02", plan)
    assert "GreaterThanOrEqual(id,10), LessThanOrEqual(id,5000)" in plan


def test_lookup_rows_scanned_do_not_grow_with_table_size(spark):
    session = create_session(
        spark, parquet_pushdown_inFilterThreshold="256", adaptive_enabled="false"
    )
    rows_read = []
    for n_rows in (100_000, 1_000_000):
        table = AppendTable(session, create_temp_dir(spark), "id string", sort_by="id")
        table.append(
            session.range(n_rows, numPartitions=1).selectExpr("md5(string(id)) AS id"),
            0,
        )
        result_df = table.lookup(session.range(20).selectExpr("md5(string(id)) AS id"))
        assert len(result_df.collect()) == 20
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        rows_read.append(scan.metrics().apply("numOutputRows").value())
    assert max(rows_read) <= 20 * PAGE_ROWS


def test_timeline_table_reads_only_directories_in_requested_ranges(spark):
    table = TimelineTable(spark, create_temp_dir(spark), "id bigint", sort_by="id")
    for batch_id, start in enumerate((-10, 0, 10, 20)):
        table.append_between(
            spark.range(start, start + 10, numPartitions=1), batch_id, start, start + 9
        )
    table.compact(since=2)
    result_df = table.read_between([(-2, -1), (29, 40)])
    assert (
        len(result_df.inputFiles()),
        sorted(row.id for row in result_df.collect()),
        table.newest(),
    ) == (2, [-2, -1, 29], 29)


def test_search_prunes_to_date_partition_and_materializes_hits(spark, awkward_dir):
    broker = FolderBroker(spark, create_temp_dir(spark))
    store_dir = create_temp_dir(spark)
    for _ in replay(
        Archive(spark, awkward_dir), list(SalesJob.reads), broker, pieces=2
    ):
        SalesJob(spark, store_dir).catch_up(broker)
    dashboard = Dashboard(spark, store_dir)
    day = "2024-03-13"
    partition_filters = re.findall(
        r"PartitionFilters: \[([^]]*)", get_executed_plan(dashboard.sales_of(day))
    )
    assert partition_filters and all(
        day in predicate for predicate in partition_filters
    )
    result = dashboard.search(day, page_size=1000)
    assert not any(store_dir in file for df in result for file in df.inputFiles())
    sales = run_reference_sql("sale_detail_job", awkward_dir).to_pylist()
    expected = [sale["order_detail_id"] for sale in sales if sale["dt"] == day]
    assert [sale.order_detail_id for sale in result.page.collect()] == sorted(expected)


@pytest.mark.parametrize(
    "key_length, join", [(1000, "BroadcastHashJoin"), (100_000, "SortMergeJoin")]
)
def test_lookup_broadcasts_keys_only_below_size_threshold(spark, key_length, join):
    session = create_session(spark, autoBroadcastJoinThreshold="-1")
    keys_df = session.range(1000).selectExpr(
        f"rpad(string(id % 3), {key_length}, 'x') AS id"
    )
    table = AppendTable(session, create_temp_dir(spark), "id string")
    table.append(keys_df.limit(2), 0)
    result_df = table.lookup(keys_df)
    assert join in get_executed_plan(result_df) and result_df.count() == 2


def test_aqe_and_page_skipping_are_enabled_in_micro_batch(spark, awkward_dir):
    session = spark.newSession()
    conf_keys = [
        "spark.sql.adaptive.enabled",
        "spark.sql.parquet.pushdown.inFilterThreshold",
    ]
    job = DeadLetterJob(session, create_temp_dir(spark))
    conf_values = []
    job.process = lambda batch: conf_values.extend(
        map(batch.rows.sparkSession.conf.get, conf_keys)
    )
    job.catch_up(Archive(session, awkward_dir))
    assert conf_values == ["true", "256"]


def test_transforms_run_on_stored_tables_without_reparsing(spark, awkward_dir):
    job = StartupLogJob(spark, create_temp_dir(spark))
    job.catch_up(Archive(spark, awkward_dir))
    rolling_df = count_rolling_active_devices(job.log.read())
    assert_matches_reference(rolling_df, "active_devices_rolling", awkward_dir)
    assert "ReadSchema: struct<mid:string>" in get_executed_plan(rolling_df)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    session = create_session(spark, legacy_setCommandRejectsSparkCoreConfs="false")
    checkpoint_dir = create_temp_dir(spark)
    session.conf.set("spark.checkpoint.dir", checkpoint_dir)
    assert materialize(session.range(3)).count() == 3
    assert any(Path(checkpoint_dir).rglob("*.parquet"))
