"""Dashboard queries that read from a store while streaming jobs write to it."""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import date, timedelta
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import DAY_US, micros_to_date, parse_utc_micros
from tillstream.operators.frames import conform_to_schema, union_all
from tillstream.plans.dashboard import (
    METRICS,
    active_counts,
    compute_daily_totals,
    compute_hourly_metrics,
    count_recorded_active_devices,
)
from tillstream.plans.sales import build_sale_schema
from tillstream.plans.search import (
    DEFAULT_KEYWORD,
    build_charts_column,
    find_hits,
    paginate_hits,
    compute_hit_shares,
)
from tillstream.scratch import materialize, create_scratch_dir
from tillstream.sinks.tables import AppendTable
from tillstream.sources.archive import Archive
from tillstream.sources.brokers import FolderBroker
from tillstream.sources.replay import replay
from tillstream.sources.topics import ORDER, STARTUP
from tillstream.streaming.devices import ActiveCountsJob, DailyActiveJob
from tillstream.streaming.ingest import OrderTableJob
from tillstream.streaming.job import Job, await_all, await_caught_up, stopping
from tillstream.streaming.orders import HourlyRevenueJob
from tillstream.streaming.sales import SalesJob

REFRESH_S = 5
COUNTER_JOBS = (ActiveCountsJob, HourlyRevenueJob)

_SNAPSHOT_SCHEMA = (
    "refresh_no bigint, dt string, id string, hr string, today double, yesterday double"
)


class SearchResult(NamedTuple):
    """A one-row summary (``total`` hit count and ``stat`` charts) and the requested page of sales."""

    summary: DataFrame
    page: DataFrame


class Dashboard:
    """Query interface for a store's tables. ``day`` arguments use the ``yyyy-MM-dd`` format.

    If the ``COUNTER_JOBS`` run on the store, single-day metrics come from their small pre-aggregated
    tables. Otherwise they are aggregated from the daily active and order tables.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.actives = DailyActiveJob(spark, store).actives
        self.orders = OrderTableJob(spark, store).orders
        self.sales = SalesJob(spark, store).sales
        self.active_counts = ActiveCountsJob(spark, store).counts
        self.revenue = HourlyRevenueJob(spark, store).hours
        self.snapshots = AppendTable(
            spark,
            f"{store}/dashboard_snapshots",
            _SNAPSHOT_SCHEMA,
            sort_by="refresh_no",
        )

    def totals(self, day: str | None = None) -> DataFrame:
        """Return active device, new device and order amount totals for ``day``, or for every day if omitted."""
        if day is None:
            return compute_daily_totals(
                active_counts(self.actives.read()), self.orders.read()
            )
        day, _ = _get_day_and_previous(day)
        return self._day_totals(day, self._amounts_of(day))

    def hours(self, day: str | None = None, metric: str | None = None) -> DataFrame:
        """Return hourly metrics with the previous day's values, optionally filtered by day and metric."""
        if metric not in (None, *METRICS):
            raise ValueError(f"unknown metric {metric!r}, expected one of {METRICS}")
        if day is None:
            hourly = compute_hourly_metrics(
                count_recorded_active_devices(self.actives.read()), self.orders.read()
            )
        else:
            days = _get_day_and_previous(day)
            hourly = self._day_curves(days, self._amounts_of(*days))
        return hourly if metric is None else hourly.filter(F.col("id") == metric)

    def sales_of(self, day: str) -> DataFrame:
        """Return the sales for orders placed on ``day``.

        A later match can move an order line to another day, but never has an earlier ``index_date``.
        """
        day_filter = F.col("dt") == day
        min_index_date = (
            self.sales.versions()
            .filter(day_filter)
            .select(F.min("index_date"))
            .first()[0]
        )
        return self.sales.read_where(
            day_filter, rivals=F.col("index_date") >= F.lit(min_index_date)
        )

    def search(
        self,
        day: str,
        keyword: str | None = None,
        page: int = 1,
        page_size: int = 10,
        user_level: str | None = None,
    ) -> SearchResult:
        """Search one day's sales for any word in ``keyword``. Hits are materialized once for the summary and page."""
        hits = materialize(
            find_hits(
                conform_to_schema(self.sales_of(day), build_sale_schema("double")),
                keyword,
                user_level,
            )
        )
        return SearchResult(
            compute_hit_shares(hits).select(
                "total", build_charts_column().alias("stat")
            ),
            paginate_hits(hits, page, page_size),
        )

    def figures(self, day: str) -> DataFrame:
        """Return a day's hourly metrics and totals from the batches committed so far. Totals have a null hour."""
        days = _get_day_and_previous(day)
        amounts = self._amounts_of(*days)
        totals = self._day_totals(days[0], amounts).withColumnRenamed("value", "today")
        return union_all([self._day_curves(days, amounts), totals])

    def store_snapshot(self, metrics: DataFrame) -> DataFrame:
        """Append ``metrics`` as a snapshot with the next ``refresh_no`` and return the written rows."""
        refresh_no = self.snapshots.last_batch() + 1
        self.snapshots.tidy(refresh_no)
        self.snapshots.append(
            metrics.withColumn("refresh_no", F.lit(refresh_no)), refresh_no
        )
        return self.snapshots.written_by(refresh_no)

    def _day_totals(self, day: str, amounts: DataFrame) -> DataFrame:
        if self.active_counts.parts():
            counts = self.active_counts.read(_is_on_days("log_date", day))
        else:
            # Identifying new devices only requires the history of devices active on this day.
            devices = self.actives.read(_is_on_days("log_date", day)).select("mid")
            counts = active_counts(
                self.actives.lookup(devices, where=f"log_date <= DATE'{day}'")
            )
        return compute_daily_totals(counts, amounts).filter(F.col("dt") == day)

    def _day_curves(self, days: tuple[str, str], amounts: DataFrame) -> DataFrame:
        if self.active_counts.parts():
            counts = self.active_counts.read(_is_on_days("log_date", *days))
        else:
            counts = count_recorded_active_devices(
                self.actives.read(_is_on_days("log_date", *days))
            )
        return compute_hourly_metrics(counts, amounts).filter(F.col("dt") == days[0])

    def _amounts_of(self, *days: str) -> DataFrame:
        """Return order amounts for ``days``, plus a placeholder row so the first day appears even with no data."""
        if self.revenue.parts():
            hourly_revenue = self.revenue.read(_is_on_days("create_date", *days))
            amounts = hourly_revenue.filter("n_amounts > 0").withColumnRenamed(
                "amount", "total_amount"
            )
        else:
            amounts = self.orders.read_days(*days)
        return union_all(
            [
                amounts,
                self.spark.sql(
                    f"SELECT DATE'{days[0]}' AS create_date, '00' AS create_hour"
                ),
            ]
        )


def _is_on_days(column: str, *days: str) -> Column:
    return F.col(column).isin(*map(date.fromisoformat, days))


def _get_day_and_previous(day: str) -> tuple[str, str]:
    parsed_day = date.fromisoformat(day)
    return parsed_day.isoformat(), (parsed_day - timedelta(days=1)).isoformat()


def generate_ticks(interval_s: float) -> Iterator[None]:
    """Yield immediately, then each time ``interval_s`` seconds have elapsed since the previous tick."""
    while True:
        next_tick = time.monotonic() + interval_s
        yield
        time.sleep(max(0.0, next_tick - time.monotonic()))


def _load_dashboard(
    spark: SparkSession, data_dir: str, *job_classes: type[Job]
) -> Dashboard:
    store = create_scratch_dir(spark, "dashboard")
    archive = Archive(spark, data_dir)
    await_all(
        job_cls(spark, store).start(archive, once=True) for job_cls in job_classes
    )
    return Dashboard(spark, store)


def _find_busiest_day(archive: Archive) -> str:
    """Return the day with the most order arrivals, or the Unix epoch date if there are none."""
    busiest_day = F.mode(micros_to_date("unix_micros(arrived_at)"), deterministic=True)
    return (
        archive.table(ORDER)
        .select(F.coalesce(busiest_day, micros_to_date("0")))
        .first()[0]
        .isoformat()
    )


def dashboard_totals(
    spark: SparkSession, data_dir: str, day: str | None = None
) -> DataFrame:
    """Return the dashboard's daily totals: active devices, new devices and order amount."""
    return _load_dashboard(spark, data_dir, DailyActiveJob, OrderTableJob).totals(day)


def dashboard_hours(
    spark: SparkSession,
    data_dir: str,
    day: str | None = None,
    metric: str | None = None,
) -> DataFrame:
    """Return the dashboard's hourly active device counts and order amounts, with the previous day's values."""
    return _load_dashboard(spark, data_dir, DailyActiveJob, OrderTableJob).hours(
        day, metric
    )


def dashboard_search(
    spark: SparkSession,
    data_dir: str,
    day: str | None = None,
    keyword: str = DEFAULT_KEYWORD,
    page: int = 2,
    page_size: int = 5,
    user_level: str | None = None,
) -> DataFrame:
    """Search the sales table and return a page of full records, each with the total hit count and charts as JSON.

    ``day`` defaults to the day with the most orders. An empty page returns one row with null sale columns.
    """
    dashboard = _load_dashboard(spark, data_dir, SalesJob)
    result = dashboard.search(
        day or _find_busiest_day(Archive(spark, data_dir)),
        keyword,
        page,
        page_size,
        user_level,
    )
    total, stat = result.summary.select("total", F.to_json("stat")).first()
    sales = union_all([result.page, spark.range(int(result.page.isEmpty())).select()])
    return sales.select(
        F.lit(total).cast("bigint").alias("total"), F.lit(stat).alias("stat"), "*"
    )


def dashboard_live_refresh(
    spark: SparkSession,
    data_dir: str,
    day: str | None = None,
    n_refreshes: int = 2,
    interval_s: float = REFRESH_S,
) -> DataFrame:
    """Return dashboard snapshots taken every ``interval_s`` seconds while the jobs consume an archive replay.

    ``day`` is treated as today and defaults to the day with the most orders. It is replayed in equal time
    chunks: each snapshot includes one more chunk and is computed while the jobs write the next. The final
    snapshot covers the entire archive.
    """
    archive = Archive(spark, data_dir)
    store = create_scratch_dir(spark, "live_dashboard")
    broker = FolderBroker(spark, f"{store}/topics")
    dashboard = Dashboard(spark, store)
    day = day or _find_busiest_day(archive)
    cutoffs_us = [
        parse_utc_micros(day) + DAY_US * i // n_refreshes for i in range(1, n_refreshes)
    ]
    chunks = replay(archive, [STARTUP, ORDER], broker, cutoffs_us)
    next(chunks)
    with stopping(
        job_cls(spark, store).start(broker) for job_cls in COUNTER_JOBS
    ) as queries:
        for _ in islice(generate_ticks(interval_s), n_refreshes):
            await_caught_up(queries)
            metrics = dashboard.figures(day)
            next(chunks, None)
            dashboard.store_snapshot(metrics)
    return dashboard.snapshots.read()
