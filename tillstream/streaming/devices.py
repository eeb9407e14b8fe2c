"""Streaming jobs for the startup topic: daily active devices, hourly counters and the device registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.sketches import estimate_distinct_count, build_hll_sketch
from tillstream.functions.times import SLOT_US, millis_to_date, floor_div, format_hour
from tillstream.operators.frames import conform_to_schema, union_all
from tillstream.operators.ranking import first_per_key
from tillstream.plans.activity import LAUNCH_FIELDS, build_launch_schema
from tillstream.plans.dashboard import active_counts
from tillstream.sinks.tables import CounterTable, KeyedTable
from tillstream.sources.brokers import Feed
from tillstream.sources.topics import (
    STARTUP,
    with_local_log_time,
    filter_valid_messages,
    parse_messages,
)
from tillstream.streaming.job import AggregateJob, Batch, TopicJob

_DEVICE_DAY_KEY = ["mid", "log_date"]


def _earliest_arrival_first() -> list[Column | str]:
    return ["slot", "ts", F.asc_nulls_last("uid"), "msg_id"]


class LaunchJob(TopicJob):
    """Base class for app launch jobs that derive dates and hours in the shop's ``time_zone``."""

    def __init__(self, spark: SparkSession, store: str, time_zone: str = "UTC"):
        super().__init__(spark, store)
        self.time_zone = time_zone

    def launches(self, batch: Batch) -> DataFrame:
        """Return the batch's valid startup messages with their arrival ``slot``."""
        startups = with_local_log_time(self.good(batch, STARTUP), self.time_zone)
        return startups.withColumn("slot", floor_div("arrived_us", SLOT_US))


class DailyActiveJob(LaunchJob):
    """Deduplicate launches by device and day, keeping the first to arrive.

    Launches in the same arrival slot are treated as simultaneous, with event time as the tiebreaker. The
    table applies the same ordering because a batch may end mid-slot. Filtering out previously seen devices
    is therefore only a write optimization, and a batch too large for per-key lookups upserts them all.
    """

    name = "dau_job"
    reads = {STARTUP: ("mid", *LAUNCH_FIELDS, "ts")}

    def __init__(self, spark: SparkSession, store: str, time_zone: str = "UTC"):
        super().__init__(spark, store, time_zone)
        schema = f"{build_launch_schema('date')}, slot bigint, msg_id bigint"
        table_options = {
            "key": _DEVICE_DAY_KEY,
            "partition_by": "log_date",
            "sort_by": "mid",
        }
        self.actives = self.table(
            KeyedTable,
            "daily_active",
            schema,
            prefer=_earliest_arrival_first(),
            **table_options,
        )

    def process(self, batch: Batch) -> None:
        startups = self.launches(batch)
        existing = self.actives.peek(startups.select(*_DEVICE_DAY_KEY), batch.id)
        seen = existing.selectExpr(*_DEVICE_DAY_KEY, "slot AS seen_slot")
        first_launches = first_per_key(
            startups, _DEVICE_DAY_KEY, _earliest_arrival_first()
        ).join(seen, _DEVICE_DAY_KEY, "left")
        self.actives.upsert(
            first_launches.filter("seen_slot IS NULL OR slot <= seen_slot"), batch.id
        )

    def result(self) -> DataFrame:
        return conform_to_schema(self.actives.read(), build_launch_schema("string"))


class ActiveCountsJob(LaunchJob):
    """Maintain the dashboard's counts of daily active and new devices, by the hour of their recorded launch.

    Each batch retracts its devices' previous contributions and adds their updated ones, so a late
    launch can move a device to another hour or backdate its first active day.
    """

    name = "active_counts_job"
    reads = {STARTUP: ("mid", "uid", "ts")}

    def __init__(self, spark: SparkSession, store: str, time_zone: str = "UTC"):
        super().__init__(spark, store, time_zone)
        hour_ddl = "log_date date, log_hour string"
        state_schema = (
            f"mid string, {hour_ddl}, slot bigint, ts bigint, uid string, msg_id bigint"
        )
        self.counted = self.state(
            KeyedTable, "counted_days", state_schema, key=_DEVICE_DAY_KEY, sort_by="mid"
        )
        counts_schema = f"{hour_ddl}, n_active bigint, n_new bigint"
        key = ["log_date", "log_hour"]
        self.counts = self.table(
            CounterTable, "active_counts", counts_schema, key=key, sort_by="log_date"
        )

    def process(self, batch: Batch) -> None:
        launches = self.launches(batch)
        existing = batch.keep(self.counted.lookup(launches.select("mid"), batch.id))
        merged = batch.keep(
            first_per_key(
                union_all([launches, existing]),
                _DEVICE_DAY_KEY,
                _earliest_arrival_first(),
            )
        )
        batch.alongside(self.counted.upsert, merged.filter("arrived_us IS NOT NULL"))
        retractions = active_counts(existing).withColumns(
            {name: -F.col(name) for name in ("n_active", "n_new")}
        )
        self.counts.add(union_all([active_counts(merged), retractions]), batch.id)

    def result(self) -> DataFrame:
        return self.counts.read().filter("n_active > 0")


class HourlyActiveJob(LaunchJob):
    """Maintain hourly active device counts, correcting them when late startup messages arrive.

    Each device's active hours for a day are stored as a bitmask. When the mask changes, the old
    mask's contribution is retracted from the counters and the new mask's is added.
    """

    name = "dau_hourly_job"
    reads = {STARTUP: ("mid", "ts")}

    def __init__(self, spark: SparkSession, store: str, time_zone: str = "UTC"):
        super().__init__(spark, store, time_zone)
        table_options = {
            "key": _DEVICE_DAY_KEY,
            "partition_by": "log_date",
            "sort_by": "mid",
        }
        self.masks = self.state(
            KeyedTable, "masks", "mid string, log_date date, hours int", **table_options
        )
        schema = "log_date date, hour int, n_active bigint, n_first bigint"
        self.counters = self.table(
            CounterTable, "hourly_active", schema, key=["log_date", "hour"]
        )

    def process(self, batch: Batch) -> None:
        startups = self.launches(batch)
        existing_masks = self.masks.lookup(startups.select(*_DEVICE_DAY_KEY), batch.id)
        changed_masks = batch.keep(
            startups.groupBy(*_DEVICE_DAY_KEY)
            .agg(F.expr("bit_or(shiftleft(1, CAST(log_hour AS INT))) AS added"))
            .join(existing_masks, _DEVICE_DAY_KEY, "left")
            .selectExpr(
                *_DEVICE_DAY_KEY,
                "coalesce(hours, 0) AS old_hours",
                "coalesce(hours, 0) | added AS hours",
            )
            .filter("hours != old_hours")
        )
        batch.alongside(self.masks.upsert, changed_masks)
        deltas = (
            changed_masks.selectExpr(
                "log_date", "stack(2, hours, 1, old_hours, -1) AS (mask, sign)"
            )
            .selectExpr("*", "explode(sequence(0, 23)) AS hour")
            .filter("getbit(mask, hour) = 1")
            .selectExpr(
                "log_date",
                "hour",
                "sign AS n_active",
                "IF(mask & -mask = 1 << hour, sign, 0) AS n_first",
            )
        )
        self.counters.add(deltas, batch.id)

    def result(self) -> DataFrame:
        running_total = F.sum("n_first").over(
            Window.partitionBy("log_date").orderBy("hour")
        )
        counters = self.counters.read().withColumns(
            {"log_hour": format_hour("hour"), "dau_so_far": running_total}
        )
        return conform_to_schema(
            counters,
            "log_date string, log_hour string, n_active bigint, n_first bigint, dau_so_far bigint",
        )


class DeviceRegistryJob(AggregateJob):
    """Maintain a registry of all devices with their first launch and active days.

    The state store holds one row per device, whose set of active days grows by at most one per calendar day.
    """

    name = "device_registry_job"

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        schema = (
            "mid string, first_ts bigint, first_date date, uid string, ch string, os string, area string, vs string,"
            " last_date date, n_active_days bigint"
        )
        self.output = self.table(
            KeyedTable, "devices", schema, key=["mid"], sort_by="mid"
        )

    def source(self, feed: Feed) -> DataFrame:
        fields = ("uid", "ch", "os", "area", "vs")
        startups = filter_valid_messages(
            parse_messages(feed.stream(STARTUP), STARTUP, fields), STARTUP
        )
        devices = startups.groupBy("mid").agg(
            F.expr(
                f"min(struct(ts AS first_ts, msg_id, {', '.join(fields)})) AS launch"
            ),
            F.expr("collect_set(log_date) AS days"),
        )
        registry = devices.selectExpr(
            "mid",
            "launch.*",
            "array_max(days) AS last_date",
            "size(days) AS n_active_days",
        )
        return registry.withColumn("first_date", millis_to_date("first_ts"))


class ActiveEstimateJob(AggregateJob):
    """Maintain approximate daily active device counts using one HyperLogLog sketch per day."""

    name = "dau_estimate_job"

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        schema = "log_date date, dau_estimate bigint, last_ts bigint"
        self.output = self.table(
            KeyedTable, "active_estimates", schema, key=["log_date"]
        )

    def source(self, feed: Feed) -> DataFrame:
        by_day = filter_valid_messages(
            parse_messages(feed.stream(STARTUP), STARTUP, ()), STARTUP
        ).groupBy("log_date")
        return by_day.agg(
            estimate_distinct_count(build_hll_sketch("mid")).alias("dau_estimate"),
            F.max("ts").alias("last_ts"),
        )


def dau_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily active table: the earliest-arriving launch for each device and day."""
    return DailyActiveJob.run_over(spark, data_dir)


def dau_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of active devices and of each day's first appearances, with a daily running total."""
    return HourlyActiveJob.run_over(spark, data_dir)


def new_device_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's earliest launch, last active day and number of active days."""
    return DeviceRegistryJob.run_over(spark, data_dir)


def dau_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active device counts without storing device IDs."""
    return ActiveEstimateJob.run_over(spark, data_dir)
