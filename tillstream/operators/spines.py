"""Gap-filled intraday time series from sparse aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_with_previous_day(slot_values: DataFrame, n_slots: int) -> DataFrame:
    """Return ``day``, ``slot``, ``today`` and ``yesterday`` for every slot of each day in the input.

    ``slot_values`` has one ``value`` per ``day`` and ``slot`` below ``n_slots``. Missing values are filled with 0.
    """
    slot_map_sql = (
        "map_from_entries(collect_list(IF(age = {}, struct(slot, value), NULL)))"
    )
    days = (
        slot_values.selectExpr("*", "explode(array(0, 1)) AS age")
        .groupBy(F.expr("date_add(day, age) AS day"))
        .agg(
            F.expr(f"{slot_map_sql.format(0)} AS own"),
            F.expr(f"{slot_map_sql.format(1)} AS previous"),
        )
        .filter("size(own) > 0")
    )
    return days.selectExpr(
        "*", f"explode(sequence(0, {n_slots - 1})) AS slot"
    ).selectExpr(
        "day",
        "slot",
        "coalesce(own[slot], 0) AS today",
        "coalesce(previous[slot], 0) AS yesterday",
    )
