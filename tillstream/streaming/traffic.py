"""Per-minute throughput of each topic, for detecting stalled producers and traffic spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import MINUTE_US, floor_to
from tillstream.operators.frames import union_all
from tillstream.sinks.tables import CounterTable
from tillstream.sources.brokers import Feed
from tillstream.sources.topics import TOPICS
from tillstream.streaming.job import Batch, Job

_COUNTER_COLUMNS = ["n_deliveries", "n_bytes", "max_bytes"]


class TrafficJob(Job):
    """Count each topic's deliveries and bytes per minute of arrival.

    Each batch only increments the counters, so the job is stateless and counts arbitrarily late deliveries.
    """

    name = "traffic_job"
    takes_repairs = False

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        schema = "topic string, minute_us bigint, n_deliveries bigint, n_bytes bigint, max_bytes int"
        self.counters = self.table(
            CounterTable,
            "traffic",
            schema,
            key=["topic", "minute_us"],
            greatest=["max_bytes"],
            sort_by="minute_us",
        )

    def source(self, feed: Feed) -> DataFrame:
        deliveries = union_all(
            feed.stream(topic).withColumn("topic", F.lit(topic.name))
            for topic in TOPICS
        )
        n_bytes = F.zeroifnull(F.octet_length("payload"))
        minute = floor_to("unix_micros(arrived_at)", MINUTE_US)
        return deliveries.select("topic", minute, F.lit(1), n_bytes, n_bytes).toDF(
            *self.counters.schema.names
        )

    def process(self, batch: Batch) -> None:
        self.counters.add(batch.rows, batch.id)

    def result(self) -> DataFrame:
        """Return one row per topic and minute from the first to the last delivery overall, zero-filling gaps."""
        counters = self.counters.read()
        first_us, last_us = counters.selectExpr(
            "nvl(min(minute_us), 0)", "nvl(max(minute_us), -1)"
        ).first()
        topic_col = F.explode(F.lit([topic.name for topic in TOPICS]))
        time_spine = (
            self.spark.range(first_us, last_us + 1, MINUTE_US)
            .select(topic_col, "id")
            .toDF(*self.counters.key)
        )
        filled_df = time_spine.join(counters, self.counters.key, "left").fillna(
            0, _COUNTER_COLUMNS
        )
        return filled_df.selectExpr(
            "topic", "timestamp_micros(minute_us) AS minute_start", *_COUNTER_COLUMNS
        )


def topic_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery and byte counts per topic and minute, including duplicates and invalid messages."""
    return TrafficJob.run_over(spark, data_dir)
