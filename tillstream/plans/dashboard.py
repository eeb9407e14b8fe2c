"""Daily totals and hourly time series for the dashboard, built from device counts and order amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import format_hour
from tillstream.operators.frames import union_all
from tillstream.operators.spines import compare_with_previous_day

# Metric IDs that the dashboard uses to request hourly time series.
METRICS = ("dau", "order_amount")


def active_counts(active_devices: DataFrame) -> DataFrame:
    """Return active and new device indicators to be summed by ``log_date`` and ``log_hour``."""
    first_seen = active_devices.groupBy("mid").agg(
        F.expr("min(struct(log_date, log_hour)) AS first")
    )
    return count_recorded_active_devices(active_devices).union(
        first_seen.selectExpr("first.*", "0L", "1L")
    )


def count_recorded_active_devices(active_devices: DataFrame) -> DataFrame:
    """Return active device indicators with ``n_new`` set to 0, as finding new devices needs the full history."""
    return active_devices.selectExpr(
        "log_date", "log_hour", "1L AS n_active", "0L AS n_new"
    )


def compute_daily_totals(device_counts: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute active devices, new devices and order amount for each day with a launch or an order."""
    metric_inputs = [
        device_counts.selectExpr("log_date AS day", "n_active", "n_new"),
        orders.selectExpr("create_date AS day", "total_amount"),
    ]
    daily_totals = (
        union_all(metric_inputs)
        .groupBy("day")
        .agg(
            F.expr("CAST(zeroifnull(sum(n_active)) AS DOUBLE) AS dau"),
            F.expr("CAST(zeroifnull(sum(n_new)) AS DOUBLE) AS new_mid"),
            F.expr("CAST(sum(total_amount) AS DOUBLE) AS order_amount"),
        )
    )
    return daily_totals.selectExpr(
        "CAST(day AS STRING) AS dt",
        """stack(3, 'dau', 'Active devices', dau,
                    'new_mid', 'New devices', new_mid,
                    'order_amount', 'Order amount', order_amount) AS (id, name, value)""",
    )


def compute_hourly_metrics(device_counts: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute ``METRICS`` for all 24 hours of each day with activity, alongside the previous day's values."""
    # Both metrics share one slot index: 0-23 for DAU and 24-47 for order amount.
    metric_inputs = [
        device_counts.selectExpr(
            "log_date AS day", "CAST(log_hour AS INT) AS slot", "n_active AS value"
        ),
        orders.selectExpr(
            "create_date AS day",
            "CAST(create_hour AS INT) + 24 AS slot",
            "total_amount AS value",
        ),
    ]
    hourly_totals = (
        union_all(metric_inputs)
        .groupBy("day", "slot")
        .agg(F.expr("sum(value) AS value"))
    )
    return compare_with_previous_day(hourly_totals, 24 * len(METRICS)).select(
        F.expr("CAST(day AS STRING) AS dt"),
        F.expr(f"array{METRICS}[CAST(slot div 24 AS INT)] AS id"),
        format_hour("slot % 24").alias("hr"),
        F.expr("CAST(today AS DOUBLE)"),
        F.expr("CAST(yesterday AS DOUBLE)"),
    )
