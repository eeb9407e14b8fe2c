"""Streaming jobs that ingest topics into typed tables: app logs, orders, order lines and users."""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.frames import conform_to_schema, string_columns_ddl
from tillstream.sinks.tables import AppendTable, KeyedTable
from tillstream.sources.topics import (
    DETAIL,
    EVENT,
    IDENTITY_SCHEMA,
    ORDER,
    STARTUP,
    TOPICS,
    USER,
    get_latest_per_id,
    newest_first,
)
from tillstream.streaming.job import Batch, Job, TopicJob


def _build_order_schema(amount_type: str) -> str:
    return ", ".join(
        f"{name} {amount_type if name == 'total_amount' else 'string'}"
        for name in ORDER.members
    )


class LogJob(TopicJob):
    """Deduplicate a log topic's valid messages and append them to a table partitioned by ``log_date``."""

    fields: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        (self.topic,) = self.reads
        self._head = f"msg_id bigint, arrived_at timestamp_ltz, {string_columns_ddl(*self.fields)}, ts bigint"
        schema = f"{self._head}, log_date date, log_hour string"
        self.log = self.table(
            AppendTable,
            f"{self.topic.name}_log",
            schema,
            partition_by="log_date",
            sort_by="msg_id",
        )

    def process(self, batch: Batch) -> None:
        messages = self.log.unseen(self.good(batch, self.topic), batch.id)
        self.log.append(
            messages.withColumn("arrived_at", F.timestamp_micros("arrived_us")),
            batch.id,
        )

    def result(self) -> DataFrame:
        return conform_to_schema(
            self.log.read(), f"{self._head}, log_date string, log_hour string"
        )


class StartupLogJob(LogJob):
    """Ingest app launches into a typed log table."""

    name = "startup_log_job"
    fields = ("mid", "uid", "appid", "area", "os", "ch", "log_type", "vs")
    reads = {STARTUP: (*fields, "ts", "log_date", "log_hour")}


class EventLogJob(LogJob):
    """Ingest in-app events into a typed log table."""

    name = "event_log_job"
    fields = (
        "mid",
        "uid",
        "appid",
        "area",
        "os",
        "log_type",
        "evid",
        "pgid",
        "npgid",
        "itemid",
    )
    reads = {EVENT: (*fields, "ts", "log_date", "log_hour")}


def open_order_table(job: Job) -> KeyedTable:
    """Open the order table as an output of ``job``. Changelog versions take precedence over topic versions."""
    return job.table(
        KeyedTable,
        "orders",
        f"{_build_order_schema('decimal(14, 2)')}, create_date date, create_hour string, last_change string,"
        f" {IDENTITY_SCHEMA}",
        key=["id"],
        prefer=[F.expr("last_change = 'NONE'"), *newest_first()],
        partition_by="create_date",
        sort_by="id",
    )


def mark_as_topic_sourced(orders: DataFrame) -> DataFrame:
    """Mark order rows as coming from the topic rather than the changelog."""
    return orders.withColumn("last_change", F.lit("NONE"))


class OrderTableJob(TopicJob):
    """Upsert the latest valid message for each order into the order table, partitioned by ``create_date``."""

    name = "order_table_job"
    reads = {ORDER: (*ORDER.members, "create_date", "create_hour")}

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.orders = open_order_table(self)

    def process(self, batch: Batch) -> None:
        self.orders.upsert(
            mark_as_topic_sourced(get_latest_per_id(self.good(batch, ORDER))), batch.id
        )

    def result(self) -> DataFrame:
        return conform_to_schema(
            self.orders.read(),
            f"{_build_order_schema('double')}, create_date string, create_hour string",
        )


class DetailTableJob(TopicJob):
    """Upsert the latest valid message for each order line, whether or not its order has arrived."""

    name = "detail_table_job"
    reads = {DETAIL: DETAIL.members}
    _text = string_columns_ddl("id", "order_id", "sku_id", "sku_name", "img_url")

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        schema = (
            f"{self._text}, order_price decimal(14, 2), sku_num int, {IDENTITY_SCHEMA}"
        )
        self.details = self.table(
            KeyedTable,
            "details",
            schema,
            key=["id"],
            prefer=newest_first(),
            sort_by="id",
        )

    def process(self, batch: Batch) -> None:
        self.details.upsert(get_latest_per_id(self.good(batch, DETAIL)), batch.id)

    def result(self) -> DataFrame:
        order_lines = self.details.read().withColumn(
            "line_amount", F.expr("order_price * sku_num")
        )
        return conform_to_schema(
            order_lines,
            f"{self._text}, order_price double, sku_num int, line_amount double",
        )


class UserTableJob(TopicJob):
    """Maintain the user dimension table: the latest version of each user, with its raw payload."""

    name = "user_dim_job"
    reads = {USER: (*USER.members, "payload")}
    _schema = string_columns_ddl(*USER.members, "payload")

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        schema = f"{self._schema}, {IDENTITY_SCHEMA}"
        self.users = self.table(
            KeyedTable, "users", schema, key=["id"], prefer=newest_first(), sort_by="id"
        )

    def process(self, batch: Batch) -> None:
        self.users.upsert(get_latest_per_id(self.good(batch, USER)), batch.id)

    def result(self) -> DataFrame:
        return conform_to_schema(self.users.read(), self._schema)


class DeadLetterJob(TopicJob):
    """Validate all five topics and store only the invalid messages."""

    name = "dead_letter_job"
    reads = dict.fromkeys(TOPICS, ())

    def process(self, batch: Batch) -> None:
        """No-op: valid messages require no processing."""

    def result(self) -> DataFrame:
        dead_letters = self.quarantine.read(F.col("job") == self.name)
        return dead_letters.select("topic", "msg_id", "arrived_at", "reason", "payload")


def startup_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid app launches as typed rows, with the date and hour derived from event time."""
    return StartupLogJob.run_over(spark, data_dir)


def event_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid app events as typed rows, with the date and hour derived from event time."""
    return EventLogJob.run_over(spark, data_dir)


def order_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table used for revenue metrics: one row per order, from its latest valid message."""
    return OrderTableJob.run_over(spark, data_dir)


def detail_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per order line, from its latest valid message, with the line amount."""
    return DetailTableJob.run_over(spark, data_dir)


def user_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each user."""
    return UserTableJob.run_over(spark, data_dir)


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid messages from all five topics with their rejection reasons, retained for repair and replay."""
    return DeadLetterJob.run_over(spark, data_dir)
