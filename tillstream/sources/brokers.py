"""Streaming topic sources: Kafka, a file-based substitute for it, and composite feeds."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillstream.files import HadoopPath
from tillstream.operators.frames import union_all
from tillstream.sources.topics import CHANGE, MESSAGE_SCHEMA, TOPICS, Topic

# Payloads compress so well that a file of a million messages looks small to Spark, and one task would parse them all.
MESSAGES_PER_FILE = 50_000

# Payload field used as each topic's partition key, so Kafka preserves ordering per device, order or user.
_PARTITION_KEY_FIELDS = {
    "startup": "mid",
    "event": "mid",
    "order": "id",
    "detail": "order_id",
    "user": "id",
}


class Feed(Protocol):
    """A source that provides a topic as a stream of ``MESSAGE_SCHEMA`` rows."""

    def stream(self, topic: Topic) -> DataFrame: ...


class Broker(Feed, Protocol):
    """A feed that also supports publishing messages and consuming from the latest offset."""

    def stream_from_latest(self, topic: Topic) -> DataFrame: ...

    def publish(self, messages_df: DataFrame, batch_id: int) -> None: ...


class FolderBroker:
    """A broker that stores topics as Parquet files under ``<folder>/batch=<n>/topic=<name>``.

    Each batch is committed once with a single rename, giving exactly-once delivery on file systems
    with atomic directory renames.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Publish ``MESSAGE_SCHEMA`` rows to the topics given by their ``topic`` column."""
        target_path = HadoopPath(self.spark, f"{self.folder}/batch={batch_id}")
        if target_path.exists():
            return
        staging_path = f"{self.folder}/_staged-{uuid.uuid4().hex}"
        sort_cols = ["topic", "arrived_at", "msg_id", "row_pos"]
        writer = (
            messages_df.select(*sort_cols, "payload")
            .sortWithinPartitions(*sort_cols)
            .write
        )
        writer.option("maxRecordsPerFile", MESSAGES_PER_FILE).parquet(
            staging_path, partitionBy="topic"
        )
        HadoopPath(self.spark, staging_path).rename_to(target_path)

    def read(self) -> DataFrame:
        """Read all published messages, including their ``topic`` column."""
        schema = f"{MESSAGE_SCHEMA}, batch bigint, topic string"
        if not HadoopPath(self.spark, self.folder).exists():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.folder)

    def stream(self, topic: Topic) -> DataFrame:
        return self._stream(topic.name).drop("batch", "topic")

    def stream_from_latest(self, topic: Topic) -> DataFrame:
        """Stream only messages published after this call. Files from earlier batches are not opened."""
        return (
            self._stream(topic.name)
            .filter(f"batch > {self.last_batch()}")
            .drop("batch", "topic")
        )

    def last_batch(self) -> int:
        """Return the last published batch ID, or -1 if there is none."""
        names = HadoopPath(self.spark, self.folder).names()
        return max(
            (
                int(name.removeprefix("batch="))
                for name in names
                if name.startswith("batch=")
            ),
            default=-1,
        )

    def stream_all(self) -> DataFrame:
        """Return all topics as a single stream with a ``topic`` column."""
        return self._stream("*").drop("batch")

    def _stream(self, topic_glob: str) -> DataFrame:
        HadoopPath(self.spark, self.folder).create()
        reader = self.spark.readStream.schema(
            f"{MESSAGE_SCHEMA}, batch bigint, topic string"
        )
        return reader.option("basePath", self.folder).parquet(
            f"{self.folder}/batch=*/topic={topic_glob}"
        )


class KafkaBroker:
    """A Kafka-backed broker, with optional topic name overrides in ``names``. Requires Spark's Kafka connector.

    Configure topics with ``message.timestamp.type=LogAppendTime`` so record timestamps are arrival times.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        names: Mapping[str, str] | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.names = {topic.name: topic.name for topic in (*TOPICS, CHANGE)} | dict(
            names or {}
        )
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Publish with at-least-once delivery. Redelivered messages keep their identity, so jobs deduplicate them."""
        to_kafka_records(messages_df, self.names).write.format("kafka").options(
            **self.options
        ).save()

    def stream(self, topic: Topic) -> DataFrame:
        return self._stream(topic, "earliest")

    def stream_from_latest(self, topic: Topic) -> DataFrame:
        return self._stream(topic, "latest")

    def _stream(self, topic: Topic, starting_offsets: str) -> DataFrame:
        options = {
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            **self.options,
        }
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.names[topic.name], **options
        )
        return from_kafka_records(reader.load())


def to_kafka_records(messages_df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Convert messages to Kafka sink records, partitioned so one task sends each key's messages in log order.

    The ``origin`` header preserves message identity and ordering. Messages with no key are distributed by ``msg_id``.
    """
    origin_expr = (
        "to_json(struct(msg_id, row_pos, unix_micros(arrived_at) AS arrived_us))"
    )
    cases = " ".join(
        f"WHEN '{topic}' THEN get_json_object(payload, '$.{key}')"
        for topic, key in _PARTITION_KEY_FIELDS.items()
    )
    keyed_df = messages_df.selectExpr(
        "*",
        f"nullif(CASE topic {cases} END, '') AS key",
        "nvl2(key, 0, msg_id) AS spread",
    )
    sorted_df = keyed_df.repartition("key", "spread").sortWithinPartitions(
        "arrived_at", "msg_id", "row_pos"
    )
    return sorted_df.replace(dict(names), subset=["topic"]).selectExpr(
        "topic",
        "CAST(key AS BINARY) AS key",
        "CAST(payload AS BINARY) AS value",
        f"array(struct('origin' AS key, CAST({origin_expr} AS BINARY) AS value)) AS headers",
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, identified by the ``origin`` header or else by offset and partition."""
    header_expr = (
        "CAST(get(filter(headers, header -> header.key = 'origin'), 0).value AS STRING)"
    )
    return records_df.selectExpr(
        "*",
        f"from_json({header_expr}, 'msg_id bigint, row_pos int, arrived_us bigint') AS origin",
    ).selectExpr(
        "coalesce(origin.msg_id, shiftleft(offset, 16) + partition) AS msg_id",
        "origin.row_pos",
        "coalesce(timestamp_micros(origin.arrived_us), timestamp) AS arrived_at",
        "CAST(value AS STRING) AS payload",
    )


class MergedFeed:
    """A feed that unions the feeds configured for each topic."""

    def __init__(self, feeds: Mapping[Topic, Sequence[Feed]]):
        self.feeds = feeds

    def stream(self, topic: Topic) -> DataFrame:
        return union_all(feed.stream(topic) for feed in self.feeds[topic])


class SupplementedFeed:
    """A feed that unions a base feed with a stream of extra messages, routed by their ``topic`` column."""

    def __init__(self, feed: Feed, extra_messages_df: DataFrame):
        self.feed = feed
        self.more = extra_messages_df

    def stream(self, topic: Topic) -> DataFrame:
        return union_all(
            [
                self.feed.stream(topic),
                self.more.filter(f"topic = '{topic.name}'").drop("topic"),
            ]
        )
