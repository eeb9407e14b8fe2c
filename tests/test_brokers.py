"""Test live topics: the folder broker, conversion to and from Kafka records, and tailing."""

import json
from itertools import batched

from pyspark.sql import functions as F

from tests.support import (
    assert_matches_reference,
    assert_rows_equal,
    at,
    run_reference_sql,
    create_temp_dir,
    to_sorted_tuples,
)
from tillstream.operators.frames import union_all
from tillstream.sources.archive import Archive
from tillstream.sources.brokers import (
    MESSAGES_PER_FILE,
    FolderBroker,
    MergedFeed,
    from_kafka_records,
    to_kafka_records,
)
from tillstream.sources.changelog import route
from tillstream.sources.replay import split_by_arrival, replay
from tillstream.sources.topics import CHANGE, DETAIL, MESSAGE_SCHEMA, ORDER, USER
from tillstream.streaming.changes import RouterJob
from tillstream.streaming.job import stopping
from tillstream.streaming.sales import SalesJob
from tillstream.streaming.tail import tail, topic_tail_from_latest


def users(spark, *user_ids):
    rows = [
        ("user", user_id, 0, at(user_id), json.dumps({"id": user_id}))
        for user_id in user_ids
    ]
    return spark.createDataFrame(rows, f"topic string, {MESSAGE_SCHEMA}")


def test_publish_is_idempotent_per_batch(spark):
    broker = FolderBroker(spark, create_temp_dir(spark))
    for _ in range(2):
        broker.publish(users(spark, 1, 2), 0)
    assert_rows_equal(
        broker.read().select("topic", "msg_id"), [("user", 1), ("user", 2)]
    )


def test_kafka_round_trip_preserves_routed_messages(spark):
    messages_df = users(spark, 1, 2)
    produced_df = to_kafka_records(messages_df, {"user": "shop.user"})
    consumed_df = produced_df.selectExpr(
        "*", "3 AS partition", "99L AS offset", "now() AS timestamp"
    )
    assert {row.topic for row in consumed_df.collect()} == {"shop.user"}
    assert_rows_equal(
        from_kafka_records(consumed_df), to_sorted_tuples(messages_df.drop("topic"))
    )


def test_kafka_records_preserve_per_key_order_and_produce_all_sales(spark, awkward_dir):
    archive = Archive(spark, awkward_dir)
    produced_df = to_kafka_records(route(archive.changelog()), {"user": "user"})
    records = produced_df.collect()
    positions_by_key = {}
    for record in records:
        entity_id = json.loads(record.value).get(
            "order_id" if record.topic == "detail" else "id"
        )
        assert record.key == (entity_id.encode() if entity_id else None)
        origin = json.loads(record.headers[0].value)
        positions_by_key.setdefault(record.key, []).append(
            (origin["arrived_us"], origin["msg_id"], origin["row_pos"])
        )
    assert all(
        positions == sorted(positions)
        for key, positions in positions_by_key.items()
        if key
    )

    broker = FolderBroker(spark, create_temp_dir(spark))
    job = SalesJob(spark, create_temp_dir(spark))
    for batch_id, batch in enumerate(batched(records, len(records) // 3 + 1)):
        consumed_df = spark.createDataFrame(list(batch), produced_df.schema)
        consumed_df = consumed_df.selectExpr(
            "*", "0 AS partition", "0L AS offset", "now() AS timestamp"
        )
        topic_names = (topic.name for topic in SalesJob.reads)
        topic_dfs = (
            from_kafka_records(
                consumed_df.filter(consumed_df.topic == name)
            ).withColumn("topic", F.lit(name))
            for name in topic_names
        )
        broker.publish(union_all(topic_dfs), batch_id)
        job.catch_up(
            MergedFeed({ORDER: [broker], DETAIL: [broker], USER: [archive, broker]})
        )
    assert_matches_reference(job.result(), "cdc_to_sale_detail_job", awkward_dir)


def test_router_consumes_topic_and_quarantines_invalid_messages(spark, awkward_dir):
    # These synthetic payloads are intentionally corrupted.
    valid_payload = '{"entry_id":9000,"executed_at":5,"entry_type":"ROWDATA"}'
    expected_reasons = {
        None: "empty",
        "{}": "missing_key",
        valid_payload.replace("5", "null"): "bad_time",
    }
    malformed_payloads = [
        valid_payload[:-1],
        f"{valid_payload} x",
        f"[{valid_payload}]",
        valid_payload.replace("}", ',"row_images":7}'),
    ]
    expected_reasons |= dict.fromkeys(malformed_payloads, "not_entry")
    broker = FolderBroker(spark, create_temp_dir(spark))
    job = RouterJob(spark, create_temp_dir(spark))
    list(replay(Archive(spark, awkward_dir), [CHANGE], broker, pieces=1))
    invalid_rows = [
        ("change", msg_id, None, at(0), payload)
        for msg_id, payload in enumerate(expected_reasons)
    ]
    broker.publish(
        spark.createDataFrame(invalid_rows, f"topic string, {MESSAGE_SCHEMA}"), 1
    )
    job.catch_up(broker)
    assert_matches_reference(job.result(), "cdc_route_job", awkward_dir)
    assert_rows_equal(
        job.quarantine.read().select("payload", "reason"), expected_reasons.items()
    )


def test_replay_batches_do_not_rescan_archive(spark, awkward_dir):
    orders_df = Archive(spark, awkward_dir).table(ORDER)
    batch_dfs = list(split_by_arrival(orders_df, 4))
    assert not any(
        awkward_dir in file for batch_df in batch_dfs for file in batch_df.inputFiles()
    )
    arrival_times = [
        sorted(to_sorted_tuples(batch_df.select("arrived_at")))
        for batch_df in batch_dfs
    ]
    assert all(arrival_times) and sum(arrival_times, []) == sorted(
        to_sorted_tuples(orders_df.select("arrived_at"))
    )


def test_single_partition_is_split_into_files_for_parallel_reads(spark):
    broker = FolderBroker(spark, create_temp_dir(spark))
    n_messages = 2 * MESSAGES_PER_FILE + 1
    messages_df = spark.range(n_messages, numPartitions=1).selectExpr(
        "'change' AS topic",
        "id AS msg_id",
        "0 AS row_pos",
        "timestamp_seconds(0) AS arrived_at",
        "'{}' AS payload",
    )
    broker.publish(messages_df, 0)
    for stored_df in (broker.read(), *split_by_arrival(messages_df, 1)):
        rows_per_file_df = (
            stored_df.groupBy(F.input_file_name()).count().select("count")
        )
        assert_rows_equal(
            rows_per_file_df, [(MESSAGES_PER_FILE,), (MESSAGES_PER_FILE,), (1,)]
        )


def test_external_kafka_records_derive_ids_from_offset_and_partition(spark):
    records_df = spark.createDataFrame(
        [
            (0, 1, at(0), b"a", None),
            (1, 1, at(1), b"b", []),
            (0, 2, at(2), None, [("trace", b"x")]),
        ],
        "partition int, offset bigint, timestamp timestamp, value binary,"
        " headers array<struct<key: string, value: binary>>",
    )
    assert_rows_equal(
        from_kafka_records(records_df),
        [
            (65_536, None, at(0), "a"),
            (65_537, None, at(1), "b"),
            (131_072, None, at(2), None),
        ],
    )


def test_tail_emits_first_rows_published_after_subscribing(spark):
    broker = FolderBroker(spark, create_temp_dir(spark))
    output_rows = []
    broker.publish(users(spark, 1, 2), 0)
    with stopping(
        [
            tail(
                broker,
                [USER],
                lambda batch_df, _: output_rows.extend(batch_df.collect()),
                n_rows=2,
            )
        ]
    ) as (query,):
        broker.publish(users(spark, 5, 4, 3), 1)
        query.processAllAvailable()
    assert sorted((row.row_no, row.fields) for row in output_rows) == [
        (1, '{"id":"3"}'),
        (2, '{"id":"4"}'),
    ]


def test_tail_starts_at_replay_midpoint_for_all_topics(spark, sample_dir):
    output_rows = (
        topic_tail_from_latest(spark, sample_dir)
        .selectExpr("topic", "unix_micros(arrived_at) AS us")
        .collect()
    )
    arrival_times = sorted(
        run_reference_sql("deliveries", sample_dir)["arrived_us"].to_pylist()
    )
    assert len(output_rows) == 50 and len({row.topic for row in output_rows}) == 5
    assert (
        min(row.us for row in output_rows)
        > arrival_times[int(0.49 * len(arrival_times))]
    )
