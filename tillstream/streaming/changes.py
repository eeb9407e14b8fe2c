"""Change data capture (CDC) jobs that route the changelog to topics and merge it into the order table."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.frames import conform_to_schema
from tillstream.scratch import create_scratch_dir
from tillstream.sinks.tables import AppendTable
from tillstream.sources.archive import Archive
from tillstream.sources.brokers import Broker, Feed, FolderBroker, MergedFeed
from tillstream.sources.changelog import (
    ENTRY_SCHEMA,
    decode,
    get_image_field,
    explode_row_images,
    route,
    get_target_topic,
)
from tillstream.sources.replay import replay
from tillstream.sources.topics import (
    CHANGE,
    DETAIL,
    ORDER,
    USER,
    get_latest_per_id,
    with_typed_fields,
)
from tillstream.streaming.ingest import OrderTableJob, UserTableJob, open_order_table
from tillstream.streaming.job import Batch, Job, await_all, open_quarantine_table
from tillstream.streaming.sales import SalesJob


def open_routed_broker(spark: SparkSession, store: str) -> FolderBroker:
    """Return the store's file-based broker for routed CDC rows."""
    return FolderBroker(spark, f"{store}/routed")


class ChangeJob(Job):
    """Base class for jobs that consume the changelog from archive files or a broker's change topic."""

    takes_repairs = False

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.quarantine = open_quarantine_table(spark, store, self.name)
        self.tables.append(self.quarantine)

    @abstractmethod
    def apply(self, entries: DataFrame, batch: Batch) -> None:
        """Apply a batch of changelog entries to the tables. The entries may include duplicates."""

    def source(self, feed: Feed) -> DataFrame:
        return (
            feed.changelog_stream()
            if isinstance(feed, Archive)
            else decode(feed.stream(CHANGE))
        )

    def process(self, batch: Batch) -> None:
        entries = batch.rows
        if "bad" in entries.columns:
            invalid = batch.keep(entries).filter("bad IS NOT NULL")
            if not invalid.isEmpty():
                dead_letters = invalid.selectExpr(
                    f"'{self.name}' AS job", f"'{CHANGE.name}' AS topic", "bad.*"
                )
                batch.alongside(self.quarantine.upsert, dead_letters.distinct())
            entries = entries.filter("bad IS NULL").drop("bad")
        self.apply(entries, batch)


class RouterJob(ChangeJob):
    """Publish order and order line inserts, and user inserts and updates, to their topics as JSON messages.

    Topics are directories in the store unless another broker is passed as ``output``.
    """

    name = "cdc_route_job"

    def __init__(self, spark: SparkSession, store: str, output: Broker | None = None):
        super().__init__(spark, store)
        self.topics = open_routed_broker(spark, store)
        self.output = output or self.topics
        self.routed = self.state(
            AppendTable, "routed_entries", "msg_id bigint", sort_by="msg_id"
        )

    def apply(self, entries: DataFrame, batch: Batch) -> None:
        messages = batch.keep(self.routed.unseen(route(entries), batch.id))
        self.output.publish(messages, batch.id)
        self.routed.append(messages.filter("row_pos = 0"), batch.id)

    def result(self) -> DataFrame:
        """Return the messages published to the store's routed topics."""
        messages = self.topics.read().withColumn(
            "members", F.from_json("payload", "map<string, string>")
        )
        return messages.select(
            F.expr("msg_id AS entry_id"),
            "row_pos",
            "topic",
            get_image_field("members", "id").alias("record_id"),
            F.expr("size(members) AS n_members"),
            "payload",
        )


class ChangeIngestJob(RouterJob):
    """Route the changelog and also store the raw row-change entries from all source tables."""

    name = "change_ingest_job"

    def __init__(self, spark: SparkSession, store: str, output: Broker | None = None):
        super().__init__(spark, store, output)
        self.entries = self.table(
            AppendTable, "change_entries", ENTRY_SCHEMA, sort_by="entry_id"
        )

    def apply(self, entries: DataFrame, batch: Batch) -> None:
        batch.alongside(
            self.entries.append,
            self.entries.unseen(entries.filter("entry_type = 'ROWDATA'"), batch.id),
        )
        super().apply(entries, batch)

    def result(self) -> DataFrame:
        """Return one record per database row change, with its target topic."""
        entries = self.entries.read().withColumn(
            "topic", F.coalesce(get_target_topic(), F.lit("dropped"))
        )
        changes = entries.select(
            "*", F.posexplode("row_images").alias("row_pos", "image")
        )
        return changes.select(
            "entry_id",
            "row_pos",
            "executed_at",
            "source_table",
            "event_type",
            "image.*",
            "topic",
        )


class OrderMergeJob(ChangeJob):
    """Merge order inserts, updates and deletes from the changelog into the order table.

    Versions are ranked by changelog position, so the merge is idempotent.
    """

    name = "order_merge_job"

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.orders = open_order_table(self)

    def apply(self, entries: DataFrame, batch: Batch) -> None:
        order_entries = entries.filter(
            "entry_type = 'ROWDATA' AND source_table = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')"
        )
        changes = explode_row_images(order_entries).selectExpr(
            "entry_id AS msg_id",
            "row_pos",
            "unix_micros(executed_at) AS arrived_us",
            "event_type AS last_change",
            "IF(event_type = 'DELETE', before, after) AS image",
        )
        flattened = changes.withColumns(
            {name: get_image_field("image", name) for name in ORDER.members}
        )
        orders = with_typed_fields(flattened.drop("image"), ORDER)
        valid_orders = orders.filter(
            "id IS NOT NULL AND (last_change = 'DELETE' OR created_ms IS NOT NULL)"
        )
        self.orders.upsert(
            get_latest_per_id(valid_orders), batch.id, deleted="last_change = 'DELETE'"
        )

    def result(self) -> DataFrame:
        return conform_to_schema(
            self.orders.read(),
            "id string, user_id string, order_status string, total_amount double, create_time string,"
            " operate_time string, tracking_no string, last_change string",
        )


class RoutedUsersJob(UserTableJob):
    """Upsert users from the store's routed topics into the user table."""

    name = "routed_users_job"

    def source(self, feed: Feed) -> DataFrame:
        return super().source(open_routed_broker(self.spark, self.store))


class RoutedSalesJob(SalesJob):
    """Build sales from routed orders and order lines. Users are read from both the routed topics and the feed."""

    name = "routed_sales_job"

    def source(self, feed: Feed) -> DataFrame:
        routed = open_routed_broker(self.spark, self.store)
        return super().source(
            MergedFeed({ORDER: [routed], DETAIL: [routed], USER: [feed, routed]})
        )


def propagate_changes_to_sales(archive: Archive, store: str) -> SalesJob:
    """Route all new changes, then update the user and sales tables from the routed topics."""
    spark = archive.spark
    sales_job = RoutedSalesJob(spark, store)
    for stage in (
        [RouterJob(spark, store), UserTableJob(spark, store)],
        [sales_job, RoutedUsersJob(spark, store)],
    ):
        await_all(job.start(archive, once=True) for job in stage)
    return sales_job


def cdc_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route database changes to the order, detail and user topics, returning one JSON message per changed row."""
    return RouterJob.run_over(spark, data_dir)


def cdc_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived changelog to the change topic and return all row changes decoded by the router."""
    store = create_scratch_dir(spark, ChangeIngestJob.name)
    broker = FolderBroker(spark, f"{store}/topics")
    for _ in replay(Archive(spark, data_dir), [CHANGE], broker, pieces=2):
        ChangeIngestJob(spark, store).catch_up(broker)
    return ChangeIngestJob(spark, store).result()


def cdc_order_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changelog into the order table and return the current state of each order."""
    store = create_scratch_dir(spark, "order_merge")
    archive = Archive(spark, data_dir)
    merge_job = OrderMergeJob(spark, store)
    await_all(
        job.start(archive, once=True)
        for job in (OrderTableJob(spark, store), merge_job)
    )
    return merge_job.result()


def cdc_to_sale_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CDC pipeline end to end and return the sales table."""
    return propagate_changes_to_sales(
        Archive(spark, data_dir), create_scratch_dir(spark, "routed_sales")
    ).result()
