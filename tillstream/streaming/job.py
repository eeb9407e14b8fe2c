"""Shared infrastructure for streaming jobs: parsing, quarantine, checkpoints and table maintenance.

Simple aggregation jobs keep their state in Spark's state store. The others apply a batch transformation
to the subset of their stored tables that a micro-batch can affect. This lets arbitrarily late messages
correct earlier results, and allows adaptive query execution to split skewed keys.
"""

from __future__ import annotations

import logging
import threading
import zlib
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from itertools import accumulate, pairwise
from typing import ClassVar, NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.util import inheritable_thread_target

from tillstream.files import HadoopPath
from tillstream.functions.times import HOUR_US, SLOT_S, floor_div
from tillstream.operators.frames import union_all
from tillstream.scratch import create_scratch_dir
from tillstream.sinks.tables import KEYS_PER_IN_FILTER, AppendTable, KeyedTable
from tillstream.sources.archive import Archive
from tillstream.sources.brokers import Feed, FolderBroker, SupplementedFeed
from tillstream.sources.topics import Topic, parse_messages

TableT = TypeVar("TableT", bound=AppendTable)

QUARANTINE_SCHEMA = "job string, topic string, msg_id bigint, row_pos int, arrived_at timestamp_ltz, reason string, payload string"

# PySpark initializes foreachBatch support on first use, and that initialization is not thread-safe.
_INIT_LOCK = threading.Lock()
_MAX_RANGES = 16
_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"

log = logging.getLogger(__name__)


def open_quarantine_table(spark: SparkSession, store: str, writer: str) -> KeyedTable:
    """Open the store's table of invalid messages per job. Deleted messages stay deleted if redelivered."""
    key = ["job", "topic", "msg_id", "row_pos"]
    tombstones_first = [F.desc("_deleted")]
    return KeyedTable(
        spark,
        f"{store}/quarantine",
        QUARANTINE_SCHEMA,
        key=key,
        prefer=tombstones_first,
        writer=writer,
    )


def open_repair_broker(spark: SparkSession, store: str) -> FolderBroker:
    """Open the store's internal broker for quarantined messages that have been repaired."""
    return FolderBroker(spark, f"{store}/repaired")


def build_batch_writer(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    once: bool = False,
    interval_s: int = SLOT_S,
) -> DataStreamWriter:
    """Build a foreachBatch writer triggered every ``interval_s``. With ``once``, it stops after the available data."""
    with _INIT_LOCK:
        writer = df.writeStream.foreachBatch(batch_handler)
    return (
        writer.trigger(availableNow=True)
        if once
        else writer.trigger(processingTime=f"{interval_s} seconds")
    )


@contextmanager
def stopping(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop all started ``queries`` on exit, even if a later one fails to start."""
    with ExitStack() as stack:
        started = []
        for query in queries:
            stack.callback(query.stop)
            started.append(query)
        yield started


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with stopping(queries) as running:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]


def await_caught_up(queries: Sequence[StreamingQuery]) -> None:
    """Wait until the running ``queries`` have processed all available data."""
    with ThreadPoolExecutor(len(queries)) as pool:
        list(pool.map(StreamingQuery.processAllAvailable, queries))


class ArrivalRange(NamedTuple):
    """The earliest and latest arrival time of a group of valid messages in a batch."""

    first_us: int
    last_us: int


class Batch:
    """A micro-batch with its cached DataFrames and background writes.

    ``arrivals`` maps each topic to one range per hour in which valid messages arrived.
    """

    def __init__(self, df: DataFrame, batch_id: int):
        self.rows = df
        self.id = batch_id
        self.arrivals: dict[Topic, list[ArrivalRange]] = {}
        self._cached: list[DataFrame] = []
        self._pool = ThreadPoolExecutor()
        self._writes: list[Future] = []

    def ranges(self, topics: Iterable[Topic], margin_us: int = 0) -> list[ArrivalRange]:
        """Return a bounded, sorted list of time ranges covering the topics' messages, padded by ``margin_us``.

        Splitting at the largest gaps keeps a single week-old message from forcing a scan of the whole week.
        """
        hours = sorted(
            hour for topic in topics for hour in self.arrivals.get(topic, ())
        )
        max_ends = list(accumulate((hour.last_us for hour in hours), max))
        gaps = sorted(
            (hour.first_us - end, index)
            for index, (hour, end) in enumerate(zip(hours[1:], max_ends), 1)
        )
        splits = sorted(
            {
                0,
                len(hours),
                *(index for gap, index in gaps[1 - _MAX_RANGES :] if gap > HOUR_US),
            }
        )
        return [
            ArrivalRange(hours[a].first_us - margin_us, max_ends[b - 1] + margin_us)
            for a, b in pairwise(splits)
        ]

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the batch ends."""
        self._cached.append(df.persist())
        return df

    def compute(self, df: DataFrame) -> DataFrame:
        """Eagerly cache ``df`` so that downstream joins are planned with accurate size statistics."""
        self.keep(df).write.format("noop").mode("append").save()
        return df

    def alongside(
        self, write_fn: Callable[[DataFrame, int], None], df: DataFrame
    ) -> None:
        """Run ``write_fn(df, batch_id)`` in a background thread. The batch waits for it on exit."""
        self._writes.append(
            self._pool.submit(
                inheritable_thread_target(df.sparkSession)(write_fn), df, self.id
            )
        )

    def __enter__(self) -> Batch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._pool.shutdown()
        for df in reversed(self._cached):
            df.unpersist()
        for future in self._writes:
            future.result()


class Job(ABC):
    """A streaming query with its tables and checkpoint, all under the ``store`` directory.

    Jobs with different names can share a store, and each tracks its own offsets. If ``takes_repairs``
    is set, the job reads the store's repaired messages in addition to its feed.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    takes_repairs: ClassVar[bool] = True

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store
        self.tables: list[AppendTable] = []
        self._shown_rows = 0
        self._housekeeper = ThreadPoolExecutor(1)
        self._chores: deque[Future] = deque()

    @abstractmethod
    def source(self, feed: Feed) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``process``."""

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Apply a batch to the tables. Must be idempotent, as the same batch is retried after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has stored so far."""

    def table(
        self, kind: type[TableT], name: str, schema: str, **table_options
    ) -> TableT:
        """Register a table in the store that this job writes to."""
        table = kind(
            self.spark,
            f"{self.store}/{name}",
            schema,
            writer=self.name,
            **table_options,
        )
        self.tables.append(table)
        return table

    def state(
        self, kind: type[TableT], name: str, schema: str, **table_options
    ) -> TableT:
        """Register a state table that is private to this job."""
        return self.table(kind, f"state/{self.name}/{name}", schema, **table_options)

    def show_batches(self, n_rows: int = 10) -> None:
        """After every batch, print the first ``n_rows`` rows written to each non-state table."""
        self._shown_rows = n_rows

    def start(
        self, feed: Feed, once: bool = False, interval_s: int = SLOT_S
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. With ``once``, it stops after the available data."""
        checkpoint = f"{self.store}/checkpoints/{self.name}"
        if not HadoopPath(self.spark, checkpoint).exists():
            self._require_tables_up_to(-1)
        # For IN lists above this threshold, Parquet would skip pages using only the keys' min/max range.
        if self.spark.conf.get(_IN_FILTER_THRESHOLD_KEY, None) is None:
            self.spark.conf.set(_IN_FILTER_THRESHOLD_KEY, KEYS_PER_IN_FILTER)
        if self.takes_repairs:
            feed = SupplementedFeed(
                feed, open_repair_broker(self.spark, self.store).stream_all()
            )
        return build_batch_writer(
            self.source(feed), self.handle, once, interval_s
        ).start(
            outputMode=self.output_mode,
            queryName=f"{self.name}_{zlib.crc32(self.store.encode()):08x}",
            checkpointLocation=checkpoint,
        )

    def catch_up(self, feed: Feed) -> None:
        """Process all data that has arrived since the last run, then stop."""
        await_all([self.start(feed, once=True)])
        self.await_housekeeping()

    def await_housekeeping(self) -> None:
        """Wait for background compactions to finish."""
        while self._chores:
            self._chores.popleft().result()

    def compact(self) -> None:
        """Compact each table except for its last batch, which may be replayed. The job must be stopped."""
        self.await_housekeeping()
        for table in self.tables:
            table.compact(before=table.last_batch())

    def handle(self, df: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch. This is the foreachBatch callback."""
        self._require_tables_up_to(batch_id)
        while self._chores and self._chores[0].done():
            self._chores.popleft().result()
        self._chores.extend(
            self._housekeeper.submit(table.tidy, batch_id) for table in self.tables
        )
        with Batch(df, batch_id) as batch:
            self.dispatch(batch)
        for table in self.tables:
            if self._shown_rows and not table.path.startswith(f"{self.store}/state/"):
                print(f"Batch {batch_id} of {table.path}")
                table.written_by(batch_id).show(self._shown_rows, truncate=False)

    def dispatch(self, batch: Batch) -> None:
        """Pass a batch to ``process``. Subclasses can override this to preprocess it."""
        self.process(batch)

    @classmethod
    def run_over(cls, spark: SparkSession, data_dir: str, **options) -> DataFrame:
        """Run the job over an entire archive using a scratch store, and return its result."""
        job = cls(spark, create_scratch_dir(spark, cls.name), **options)
        job.catch_up(Archive(spark, data_dir))
        return job.result()

    def _require_tables_up_to(self, batch_id: int) -> None:
        """Raise if a table is past ``batch_id``. Tables skip committed batches, so a stale checkpoint loses data."""
        for table in self.tables:
            if table.last_batch() > batch_id:
                raise RuntimeError(
                    f"{table.path} is ahead of the job's checkpoint: restore that or use a new store"
                )


class AggregateJob(Job):
    """A streaming aggregation whose updated rows are upserted into the ``output`` table."""

    output_mode = "update"
    output: KeyedTable

    def process(self, batch: Batch) -> None:
        if batch.id > self.output.last_batch():
            self.output.upsert(batch.rows, batch.id)
        else:
            # The batch is already written, but it must still be evaluated for the state store to commit.
            batch.compute(batch.rows)

    def result(self) -> DataFrame:
        return self.output.read()


class TopicJob(Job):
    """A job that parses topics and quarantines invalid messages.

    ``reads`` maps each topic to its required columns, in addition to the message identity and arrival time.
    """

    reads: ClassVar[Mapping[Topic, Sequence[str]]]

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.quarantine = open_quarantine_table(spark, store, self.name)
        self.tables.append(self.quarantine)
        self.receipts: AppendTable | None = None

    def keep_receipts(self) -> None:
        """Enable recording the identity of every consumed message so that ingestion can be audited."""
        self.receipts = self.state(
            AppendTable,
            "receipts",
            "topic string, msg_id bigint, row_pos int, is_bad boolean",
        )

    def source(self, feed: Feed) -> DataFrame:
        return union_all(
            parse_messages(feed.stream(topic), topic, columns).selectExpr(
                f"'{topic.name}' AS topic",
                "reason",
                "IF(reason IS NULL, NULL, payload) AS bad_payload",
                *self._columns(topic),
            )
            for topic, columns in self.reads.items()
        )

    def good(self, batch: Batch, topic: Topic) -> DataFrame:
        """Return the batch's valid rows for ``topic``. Redelivered messages are not deduplicated."""
        return self.of_topic(batch.rows.filter("reason IS NULL"), topic)

    def of_topic(self, messages: DataFrame, topic: Topic) -> DataFrame:
        """Filter ``messages`` to one topic and select its columns."""
        return messages.filter(f"topic = '{topic.name}'").selectExpr(
            *self._columns(topic)
        )

    def dispatch(self, batch: Batch) -> None:
        """Quarantine invalid messages, record the valid ones' arrival ranges per topic, and process them."""
        hour = floor_div("arrived_us", HOUR_US)
        grouped = batch.keep(batch.rows).groupBy(
            "topic", F.expr("reason IS NULL AS is_good"), hour
        )
        summary = grouped.agg(
            F.count("*").alias("n"), F.min("arrived_us"), F.max("arrived_us")
        ).collect()
        topics_by_name = {topic.name: topic for topic in self.reads}
        for name, is_valid, _, _, *bounds in summary:
            if is_valid:
                batch.arrivals.setdefault(topics_by_name[name], []).append(
                    ArrivalRange(*bounds)
                )
        n_rows = sum(row.n for row in summary)
        n_invalid = sum(row.n for row in summary if not row.is_good)
        log.info(
            "%s: batch %d has %d rows, %d of them bad",
            self.name,
            batch.id,
            n_rows,
            n_invalid,
        )
        if n_invalid:
            invalid_df = batch.rows.filter("reason IS NOT NULL").selectExpr(
                f"'{self.name}' AS job",
                "topic",
                "msg_id",
                "row_pos",
                "timestamp_micros(arrived_us) AS arrived_at",
                "reason",
                "bad_payload AS payload",
            )
            batch.alongside(self.quarantine.upsert, invalid_df.distinct())
        if self.receipts and n_rows:
            batch.alongside(
                self.receipts.append,
                batch.rows.withColumn("is_bad", F.isnotnull("reason")),
            )
        if batch.arrivals:
            self.process(batch)

    def _columns(self, topic: Topic) -> list[str]:
        return ["msg_id", "row_pos", "arrived_us", *self.reads[topic]]
