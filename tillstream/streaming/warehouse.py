"""Orchestration of the five core streaming jobs on a shared store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.frames import union_all
from tillstream.plans.dashboard import active_counts
from tillstream.scratch import create_scratch_dir
from tillstream.sources.archive import Archive
from tillstream.sources.brokers import Feed, FolderBroker
from tillstream.sources.replay import replay
from tillstream.sources.topics import DETAIL, EVENT, ORDER, STARTUP, TOPICS, USER
from tillstream.streaming.alerts import CouponAlertJob
from tillstream.streaming.devices import ActiveCountsJob, DailyActiveJob
from tillstream.streaming.ingest import OrderTableJob, UserTableJob
from tillstream.streaming.job import await_all
from tillstream.streaming.orders import HourlyRevenueJob
from tillstream.streaming.sales import SalesJob

# Maps each job to the topics it consumes. The sales job also reads users, but only for lookups.
CORE_JOBS = {
    SalesJob: (ORDER, DETAIL),
    CouponAlertJob: (EVENT,),
    DailyActiveJob: (STARTUP,),
    OrderTableJob: (ORDER,),
    UserTableJob: (USER,),
}


class Warehouse:
    """Run the sales, alert, daily-active, order and user jobs, each tracking its own offsets.

    Dates and hours are in ``time_zone``. If ``counters`` is true, the dashboard counter jobs also run.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        time_zone: str = "UTC",
        counters: bool = False,
    ):
        job_kwargs = {
            SalesJob: {"time_zone": time_zone},
            DailyActiveJob: {"time_zone": time_zone},
        }
        self.jobs = [
            job_cls(spark, store, **job_kwargs.get(job_cls, {}))
            for job_cls in CORE_JOBS
        ]
        self.counters = (
            [ActiveCountsJob(spark, store, time_zone), HourlyRevenueJob(spark, store)]
            if counters
            else []
        )
        for job in self.jobs:
            job.keep_receipts()

    def run(self, feed: Feed, once: bool = False) -> None:
        """Resume all jobs and block until one fails or, if ``once`` is true, until all have caught up."""
        await_all(job.start(feed, once) for job in self.jobs + self.counters)

    def report(self) -> DataFrame:
        """Return per-job counts of distinct messages read, invalid messages among them, and stored rows."""
        consumed_messages = union_all(
            job.receipts.read(
                F.col("topic").isin([topic.name for topic in topics])
            ).withColumn("job", F.lit(job.name))
            for job, topics in zip(self.jobs, CORE_JOBS.values())
        )
        row_counts = (
            job.result().selectExpr(f"'{job.name}' AS job", "count(*) AS n_rows")
            for job in self.jobs
        )
        by_job = union_all([consumed_messages.distinct(), *row_counts]).groupBy("job")
        return by_job.agg(
            F.count("msg_id").alias("n_messages"),
            F.count_if("is_bad").alias("n_bad"),
            F.sum("n_rows").alias("n_rows"),
        )


def warehouse_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five jobs on half of the archive, stop them, resume them on the rest, and return the report."""
    store = create_scratch_dir(spark, "warehouse")
    broker = FolderBroker(spark, f"{store}/topics")
    for _ in replay(Archive(spark, data_dir), TOPICS, broker, pieces=2):
        Warehouse(spark, store).run(broker, once=True)
    return Warehouse(spark, store).report()


def warehouse_local_days(
    spark: SparkSession, data_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Return daily counts of active devices (total and by hour), new devices and sales in ``time_zone``."""
    store = create_scratch_dir(spark, "local_days")
    archive = Archive(spark, data_dir)
    dau_job = DailyActiveJob(spark, store, time_zone)
    sales_job = SalesJob(spark, store, time_zone=time_zone)
    await_all(job.start(archive, once=True) for job in (sales_job, dau_job))
    sales = sales_job.sales.read().selectExpr(
        "index_date AS log_date", "true AS is_sale"
    )
    hourly_counts_sql = ", ".join(
        f"count_if(n_active = 1 AND log_hour = '{hour:02}')" for hour in range(24)
    )
    by_date = union_all([active_counts(dau_job.actives.read()), sales]).groupBy(
        F.expr("string(log_date) AS local_date")
    )
    return by_date.agg(
        F.expr("count_if(n_active = 1) AS dau"),
        F.expr("count_if(n_new = 1) AS new_mid"),
        F.expr(f"array({hourly_counts_sql}) AS dau_by_hour"),
        F.expr("count(is_sale) AS n_sales"),
    )
