"""Device activity metrics: daily active devices (DAU), rolling counts, retention and lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import DAY_US, HOUR_US, parse_utc_micros
from tillstream.operators.frames import conform_to_schema, string_columns_ddl
from tillstream.operators.joins import skew_join
from tillstream.operators.ranking import first_per_key
from tillstream.scratch import materialize, create_scratch_dir
from tillstream.sinks.tables import AppendTable
from tillstream.sources.archive import Archive
from tillstream.sources.topics import STARTUP

DEFAULT_CUTOFF = "2024-03-12 12:00:00"

LAUNCH_FIELDS = ("uid", "appid", "area", "os", "ch", "log_type", "vs")


def build_launch_schema(date_type: str) -> str:
    """Return the DDL schema of a daily active device record."""
    return f"mid string, {string_columns_ddl(*LAUNCH_FIELDS)}, log_date {date_type}, log_hour string, ts bigint"


def get_first_daily_launches(startups: DataFrame) -> DataFrame:
    """Return the earliest launch by ``ts`` and the launch count for each device and day."""
    first_launch_expr = f"min(struct(ts, uid IS NULL AS anonymous, uid AS account, msg_id, log_hour, {', '.join(LAUNCH_FIELDS)}))"
    device_days = startups.groupBy("mid", "log_date").agg(
        F.expr(f"{first_launch_expr} AS first"), F.expr("count(*) AS n_startups")
    )
    return conform_to_schema(
        device_days.selectExpr("*", "first.*"),
        f"{build_launch_schema('string')}, n_startups bigint",
    )


def count_dau_by_segment(startups: DataFrame) -> DataFrame:
    """Count DAU over a cube of area, OS and channel, using each device's first launch of the day."""
    dimensions = ("area", "os", "ch")
    first_launches = first_per_key(startups, ["mid", "log_date"], ["ts", "msg_id"])
    segment_counts = first_launches.groupBy("log_date", *dimensions).count()
    grouping_label = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    cubed = segment_counts.cube("log_date", *dimensions).agg(
        grouping_label.alias("dims"), F.sum("count").alias("dau")
    )
    return cubed.filter("log_date IS NOT NULL").selectExpr(
        "log_date", "IF(dims = '', 'all', dims) AS dims", *dimensions, "dau"
    )


def build_device_daily_activity(startups: DataFrame) -> DataFrame:
    """Return one row per device and active day, with its first-seen date and gaps to adjacent active days.

    Launches are deduplicated first, so the window processes only one row per device and day.
    """
    device_window = Window.partitionBy("mid").orderBy("log_date")
    return (
        startups.select("mid", "log_date")
        .distinct()
        .withColumns(
            {
                "first_date": F.min("log_date").over(device_window),
                "days_since": F.datediff(
                    "log_date", F.lag("log_date").over(device_window)
                ),
                "days_until": F.datediff(
                    F.lead("log_date").over(device_window), "log_date"
                ),
            }
        )
    )


def count_rolling_active_devices(
    startups: DataFrame, week_days: int = 7, month_days: int = 30
) -> DataFrame:
    """Compute exact distinct device counts per day, trailing week and trailing month.

    Each activity record covers the days until the device's next active day, so no device is counted
    twice. Counts are pre-aggregated by interval length (``reach``) before being exploded into days.
    """
    interval_counts = (
        build_device_daily_activity(startups)
        .groupBy("log_date", F.expr(f"least(days_until, {month_days}) AS reach"))
        .count()
    )
    exploded = interval_counts.selectExpr("*", "explode(sequence(0, reach - 1)) AS age")
    totals = exploded.groupBy(F.expr("date_add(log_date, age) AS log_date")).agg(
        F.expr("sum(count) FILTER (WHERE age = 0) AS dau"),
        F.expr(f"sum(count) FILTER (WHERE age < {week_days}) AS wau"),
        F.expr("sum(count) AS mau"),
    )
    return totals.filter("dau > 0").withColumn("stickiness", F.expr("dau / mau"))


def compute_retention_cohorts(startups: DataFrame) -> DataFrame:
    """Compute day-N retention for device cohorts grouped by first-seen date."""
    cohort_counts = (
        build_device_daily_activity(startups)
        .groupBy(
            F.expr("first_date AS cohort_date"),
            F.expr("datediff(log_date, first_date) AS day_offset"),
        )
        .agg(F.expr("count(*) AS n_active"))
    )
    with_cohort_size = cohort_counts.withColumn(
        "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_date"))
    )
    return with_cohort_size.selectExpr(
        "cohort_date",
        "day_offset",
        "cohort_size",
        "n_active",
        "n_active / cohort_size AS retention",
    )


def count_devices_by_lifecycle_stage(startups: DataFrame) -> DataFrame:
    """Count new, retained, resumed and lapsed (inactive, but active the day before) devices per day."""
    lifecycle_events = build_device_daily_activity(startups).selectExpr(
        "*", "explode(IF(days_until <=> 1, array(0), array(0, 1))) AS lapse"
    )
    daily_counts = lifecycle_events.groupBy(
        F.expr("date_add(log_date, lapse) AS log_date")
    ).agg(
        F.expr("count_if(lapse = 0) AS dau"),
        F.expr("count_if(lapse = 0 AND days_since IS NULL) AS n_new"),
        F.expr("count_if(lapse = 0 AND days_since = 1) AS n_retained"),
        F.expr("count_if(lapse = 0 AND days_since > 1) AS n_resumed"),
        F.expr("count_if(lapse = 1) AS n_lapsed"),
    )
    return daily_counts.filter("dau > 0")


def compute_late_arrival_corrections(startups: DataFrame) -> DataFrame:
    """Compute DAU as of the end of each day, 1 hour later, 24 hours later and with all late data."""
    first_arrivals = startups.groupBy("mid", "log_date").agg(
        F.expr("min(arrived_us) AS known_us")
    )
    delays = first_arrivals.selectExpr(
        "log_date", f"known_us - (unix_date(log_date) + 1) * {DAY_US} AS delay_us"
    )
    daily_counts = delays.groupBy("log_date").agg(
        F.expr("count_if(delay_us < 0) AS dau_at_midnight"),
        F.expr(f"count_if(delay_us < {HOUR_US}) AS dau_after_1h"),
        F.expr(f"count_if(delay_us < {DAY_US}) AS dau_after_24h"),
        F.expr("count(*) AS dau_final"),
    )
    return daily_counts.withColumn(
        "late_share", F.expr("(dau_final - dau_at_midnight) / dau_final")
    )


class SeenDeviceStore:
    """Persistent set of devices seen per day, used for deduplication across numbered batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(
            spark, path, "log_date date, mid string", partition_by="log_date"
        )

    def unseen(self, startups: DataFrame, batch_id: int) -> DataFrame:
        """Return the startups whose (date, device) key is not in any earlier batch."""
        seen = self.table.lookup(startups.select("log_date", "mid"), before=batch_id)
        return skew_join(startups, seen, ["log_date", "mid"], "left_anti")

    def admit(self, startups: DataFrame, batch_id: int) -> DataFrame:
        """Return the unseen startups and record their devices. Replaying a batch returns the same rows."""
        unseen = self.unseen(startups, batch_id)
        self.table.append(unseen.select("log_date", "mid").distinct(), batch_id)
        return unseen


def dau_first_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild daily active device records in batch, using event time rather than arrival time."""
    startups = Archive(spark, data_dir).messages(
        STARTUP, "mid", *LAUNCH_FIELDS, "ts", "log_date", "log_hour"
    )
    return get_first_daily_launches(startups)


def dau_unseen_increment(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return startups arriving at or after ``cutoff`` whose (date, device) key was not seen before it."""
    columns = ("msg_id", "mid", "uid", "log_date", "ts")
    is_new = f"arrived_us >= {parse_utc_micros(cutoff)} AS is_new"
    startups = materialize(
        Archive(spark, data_dir).good(STARTUP, "uid").selectExpr(*columns, is_new)
    )
    store = SeenDeviceStore(spark, create_scratch_dir(spark, "seen_devices"))
    store.admit(startups.filter("NOT is_new"), 0)
    unseen = store.admit(startups.filter("is_new"), 1)
    return conform_to_schema(
        unseen, "msg_id bigint, mid string, uid string, log_date string, ts bigint"
    ).distinct()


def dau_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily active devices by area, operating system and channel, with all subtotals."""
    return count_dau_by_segment(
        Archive(spark, data_dir).good(STARTUP, "area", "os", "ch")
    )


def active_devices_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, 7-day and 30-day active device counts and stickiness (DAU/MAU) per day."""
    return count_rolling_active_devices(Archive(spark, data_dir).good(STARTUP))


def device_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day-N retention for each daily cohort of new devices."""
    return compute_retention_cohorts(Archive(spark, data_dir).good(STARTUP))


def device_lifecycle_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily change in DAU into new, retained, resumed and lapsed devices."""
    return count_devices_by_lifecycle_stage(Archive(spark, data_dir).good(STARTUP))


def dau_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much late-arriving data increases each day's DAU after midnight."""
    return compute_late_arrival_corrections(Archive(spark, data_dir).good(STARTUP))
