"""Readers for a directory of Parquet inputs: one table per topic, the change log and the auxiliary tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstream.files import HadoopPath
from tillstream.sources.changelog import ENTRY_SCHEMA, to_change_messages
from tillstream.sources.topics import (
    CHANGE,
    MESSAGE_SCHEMA,
    Topic,
    get_latest_per_id,
    filter_valid_messages,
    parse_messages,
)

# Spark's minimum split size. Parsing is costly enough that much smaller inputs are still worth repartitioning.
_BYTES_PER_SCAN_TASK = 4 << 20
_MIN_REPARTITION_BYTES = 512 << 10
BYTES_PER_BATCH = 32 << 30


class Archive:
    """Batch and streaming reader for ``<folder>/<table>.parquet``, which may be a file or a directory.

    Streams read new files in micro-batches of at most ``BYTES_PER_BATCH`` per topic, unless
    ``stream_options`` sets another limit. The files need not be in arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stream_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.stream_options = dict(stream_options or {})
        if not any(name.lower().endswith("pertrigger") for name in self.stream_options):
            self.stream_options["maxBytesPerTrigger"] = str(BYTES_PER_BATCH)

    def table(self, topic: Topic) -> DataFrame:
        """Read the topic's raw messages, including duplicate and invalid ones."""
        return (
            to_change_messages(self.changelog())
            if topic == CHANGE
            else self._read(f"{topic.name}_topic", MESSAGE_SCHEMA)
        )

    def raw(self, topic: Topic) -> DataFrame:
        """Read the topic's raw messages, repartitioned if needed for parallel parsing."""
        return self._spread(self.table(topic), topic)

    def good(self, topic: Topic, *fields: str) -> DataFrame:
        """Return valid messages with the given fields parsed, without deduplicating them."""
        return filter_valid_messages(
            parse_messages(self.raw(topic), topic, fields), topic
        )

    def messages(self, topic: Topic, *columns: str) -> DataFrame:
        """Return ``msg_id`` and the given columns for all valid messages, deduplicated."""
        return self.good(topic, *columns).select("msg_id", *columns).distinct()

    def latest(self, topic: Topic, *fields: str) -> DataFrame:
        """Return the latest valid message for each order, detail or user."""
        return get_latest_per_id(self.good(topic, *fields))

    def stream(self, topic: Topic) -> DataFrame:
        return self._spread(self._stream(f"{topic.name}_topic", MESSAGE_SCHEMA), topic)

    def changelog(self) -> DataFrame:
        """Read the raw change log entries, including duplicates."""
        return self._read("cdc_entries", ENTRY_SCHEMA)

    def changelog_stream(self) -> DataFrame:
        return self._stream("cdc_entries", ENTRY_SCHEMA)

    def provinces(self) -> DataFrame:
        return self._read("provinces", "province_id string, province_name string")

    def search_requests(self) -> DataFrame:
        schema = "request_id bigint, dt string, keyword string, user_level string, startpage int, page_size int"
        return self._read("search_requests", schema)

    def device_reviews(self) -> DataFrame:
        schema = (
            "review_id bigint, mid string, reviewed_at timestamp_ltz, is_abuser boolean"
        )
        return self._read("device_reviews", schema)

    def payload_repairs(self) -> DataFrame:
        return self._read(
            "payload_repairs",
            "repair_id bigint, topic string, msg_id bigint, payload string",
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")

    def _stream(self, table: str, schema: str) -> DataFrame:
        # The streaming file source accepts a single file only when its path is a glob.
        reader = self.spark.readStream.schema(schema).options(**self.stream_options)
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    def _spread(self, df: DataFrame, topic: Topic) -> DataFrame:
        """Repartition a small table whose scan would leave cores idle. Large tables are not shuffled."""
        size_bytes = HadoopPath(
            self.spark, f"{self.folder}/{topic.name}_topic.parquet"
        ).size()
        cores = self.spark.sparkContext.defaultParallelism
        scan_tasks = size_bytes // _BYTES_PER_SCAN_TASK + 1
        return (
            df.repartition(cores)
            if size_bytes >= _MIN_REPARTITION_BYTES and cores >= 2 * scan_tasks
            else df
        )
