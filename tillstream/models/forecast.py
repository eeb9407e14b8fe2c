"""Hourly order and revenue forecasts: a daily baseline multiplied by hour-of-day seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import DAY_MS, HOUR_MS
from tillstream.scratch import materialize
from tillstream.sources.archive import Archive
from tillstream.sources.topics import ORDER

DEFAULT_FIRST_DAY = "2024-03-19"

_IS_WEEKEND = "weekday(day) >= 5"


def _weighted_median_sql(total_col: str, day_filter: str) -> str:
    """Build SQL for the weighted median of a daily total over days matching ``day_filter``, or all days if none do.

    The median is robust to promotion spikes, and weighting by order count discounts days with very few orders.
    """
    median = f"percentile({total_col}, 0.5, ceil(1000 * weight * n_orders))"
    return f"greatest(coalesce({median} FILTER (WHERE {day_filter}), {median}), 0)"


def fit_seasonality(history: DataFrame) -> DataFrame:
    """Return one struct with 24 hourly shares (``rhythm``) and the ``workday`` and ``weekend`` daily baselines.

    All days contribute, with weights that decay with ``age``: a two-week-old day has a quarter of today's weight.
    """
    daily_totals = history.groupBy(
        "day", F.expr("pow(1 + age / 14, -2) AS weight")
    ).agg(
        F.expr("sum(n) AS n_orders"),
        F.expr("sum(amount) AS amount"),
        *(F.expr(f"sum(IF(hour = {hour}, n, 0)) AS n_{hour}") for hour in range(24)),
    )
    hourly_shares = ", ".join(
        f"coalesce(sum(weight * n_{hour}) / sum(weight * n_orders), 0)"
        for hour in range(24)
    )
    workday, weekend = (
        f"struct({_weighted_median_sql('n_orders', day_filter)} AS orders, {_weighted_median_sql('amount', day_filter)} AS amount)"
        for day_filter in (f"NOT {_IS_WEEKEND}", _IS_WEEKEND)
    )
    return daily_totals.selectExpr(
        f"struct(array({hourly_shares}) AS rhythm, {workday} AS workday, {weekend} AS weekend)"
    )


def hourly_forecast(orders: DataFrame, first_day: str, n_days: int = 3) -> DataFrame:
    """Return hourly actuals and forecasts for ``n_days`` starting at ``first_day``, fitted on all earlier days."""
    start = f"DATE'{date.fromisoformat(first_day)}'"
    hourly_totals = materialize(
        orders.groupBy(
            F.expr("create_date AS day"), F.expr("CAST(create_hour AS INT) AS hour")
        ).agg(
            F.expr("count(*) AS n"),
            F.expr("CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS amount"),
        )
    )
    model = fit_seasonality(
        hourly_totals.withColumn("age", F.expr(f"datediff({start}, day)")).filter(
            "age > 0"
        )
    )
    horizon = orders.sparkSession.range(0, 24 * n_days, numPartitions=1).selectExpr(
        f"date_add({start}, CAST(id div 24 AS INT)) AS day",
        "CAST(id % 24 AS INT) AS hour",
    )
    baseline = f"IF({_IS_WEEKEND}, model.weekend, model.workday)"
    return (
        horizon.join(hourly_totals, ["day", "hour"], "left")
        .withColumn("model", model.scalar())
        .selectExpr(
            f"timestamp_millis(unix_date(day) * {DAY_MS}L + hour * {HOUR_MS}) AS hour_start",
            "coalesce(n, 0) AS actual_orders",
            "coalesce(amount, 0) AS actual_amount",
            f"{baseline}.orders * model.rhythm[hour] AS forecast_orders",
            f"{baseline}.amount * model.rhythm[hour] AS forecast_amount",
        )
    )


def gmv_hourly_forecast(
    spark: SparkSession, data_dir: str, first_day: str = DEFAULT_FIRST_DAY
) -> DataFrame:
    """Return a three-day forecast of hourly orders and revenue alongside the actuals."""
    return hourly_forecast(
        Archive(spark, data_dir).latest(ORDER, "total_amount"), first_day
    )
