"""Jobs on the order topic: live hourly revenue, and compaction of the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.frames import union_all
from tillstream.scratch import materialize, create_scratch_dir
from tillstream.sinks.tables import CounterTable, KeyedTable
from tillstream.sources.archive import Archive
from tillstream.sources.replay import split_by_arrival
from tillstream.sources.topics import IDENTITY_SCHEMA, ORDER, get_latest_per_id
from tillstream.streaming.ingest import OrderTableJob, mark_as_topic_sourced
from tillstream.streaming.job import Batch, TopicJob

_HOUR_KEY = ["create_date", "create_hour"]


class HourlyRevenueJob(TopicJob):
    """Maintain hourly order counts and revenue. A new order version retracts the previous one's contribution."""

    name = "gmv_hourly_job"
    reads = {ORDER: ("id", "total_amount", *_HOUR_KEY)}

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        hour_schema = "create_date date, create_hour string"
        orders_schema = (
            f"id string, total_amount decimal(14, 2), {hour_schema}, {IDENTITY_SCHEMA}"
        )
        self.counted = self.state(
            KeyedTable, "counted_orders", orders_schema, key=["id"], sort_by="id"
        )
        totals_schema = (
            f"{hour_schema}, n_orders bigint, n_amounts bigint, amount decimal(28, 2)"
        )
        self.hours = self.table(
            CounterTable,
            "hourly_revenue",
            totals_schema,
            key=_HOUR_KEY,
            sort_by="create_date",
        )

    def process(self, batch: Batch) -> None:
        messages = self.good(batch, ORDER)
        previous_orders = batch.keep(
            self.counted.lookup(messages.select("id"), batch.id)
        )
        latest_orders = batch.keep(
            get_latest_per_id(union_all([messages, previous_orders]))
        )
        batch.alongside(self.counted.upsert, latest_orders)
        deltas = union_all(
            orders.selectExpr(
                *_HOUR_KEY,
                f"{sign} AS n_orders",
                f"nvl2(total_amount, {sign}, 0) AS n_amounts",
                f"{sign} * total_amount AS amount",
            )
            for orders, sign in ((latest_orders, 1), (previous_orders, -1))
        )
        self.hours.add(deltas, batch.id)

    def result(self) -> DataFrame:
        nonempty_hours = self.hours.read().filter("n_orders > 0")
        return nonempty_hours.selectExpr(
            "CAST(create_date AS STRING)",
            "create_hour",
            "n_orders",
            "IF(n_amounts > 0, CAST(amount AS DOUBLE), NULL) AS order_amount",
        )


def gmv_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and revenue per hour, counting only the latest version of each order."""
    return HourlyRevenueJob.run_over(spark, data_dir)


def order_table_compaction(
    spark: SparkSession, data_dir: str, increments: int = 3
) -> DataFrame:
    """Build an order table by incremental upserts, compact it, and report retained and superseded rows per day."""
    job = OrderTableJob(spark, create_scratch_dir(spark, "compaction"))
    columns = ("row_pos", "arrived_at", "arrived_us", *job.reads[ORDER])
    messages = materialize(Archive(spark, data_dir).messages(ORDER, *columns))
    for batch_id, batch_df in enumerate(split_by_arrival(messages, increments)):
        job.orders.upsert_versions(mark_as_topic_sourced(batch_df), batch_id)
    uncompacted_versions = job.orders.versions()
    job.orders.compact()
    return (
        job.orders.read()
        .join(uncompacted_versions.groupBy("id").count(), "id")
        .groupBy("create_date")
        .agg(
            F.expr("count(*) AS n_orders"),
            F.expr("sum(count - 1) AS n_superseded"),
            F.expr("CAST(sum(total_amount) AS DOUBLE) AS order_amount"),
        )
    )
