"""Change data capture (CDC) reports: routing, column changes, status transitions and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import real_time_millis
from tillstream.operators.frames import union_all
from tillstream.sources.archive import Archive
from tillstream.sources.changelog import (
    ROUTES,
    get_image_field,
    explode_row_images,
    get_target_topic,
)

_IS_UPDATE = "entry_type = 'ROWDATA' AND event_type = 'UPDATE'"


def count_changes_by_route(entries: DataFrame) -> DataFrame:
    """Count changelog entries and row images by change type, source table and target topic."""
    group_cols = ["entry_type", "source_table", "event_type"]
    image_counts = entries.selectExpr(
        "entry_id", *group_cols, "coalesce(array_size(row_images), 0) AS n"
    ).distinct()
    return image_counts.groupBy(
        *group_cols, F.coalesce(get_target_topic(), F.lit("dropped")).alias("topic")
    ).agg(
        F.expr("count(*) AS n_entries"),
        F.expr("sum(n) AS n_images"),
        F.expr("max(n) AS max_images"),
    )


def count_column_changes(entries: DataFrame) -> DataFrame:
    """Count the updates that include, change, set or clear each column of each table."""
    updates = explode_row_images(
        entries.filter(f"{_IS_UPDATE} AND source_table IS NOT NULL").distinct()
    )
    before_after_expr = "map_zip_with(before, after, (name, old, new) -> struct(nvl(old, '') AS old, nvl(new, '') AS new))"
    return (
        updates.selectExpr(
            "source_table", f"explode({before_after_expr}) AS (col_name, value)"
        )
        .groupBy("source_table", "col_name")
        .agg(
            F.expr("count(*) AS n_images"),
            F.expr("count_if(value.old != value.new) AS n_changed"),
            F.expr("count_if(value.old = '' AND value.new != '') AS n_set"),
            F.expr("count_if(value.old != '' AND value.new = '') AS n_cleared"),
        )
    )


def summarize_status_transitions(entries: DataFrame) -> DataFrame:
    """Count order status transitions and compute their mean time since order creation."""
    updates = explode_row_images(
        entries.filter(f"{_IS_UPDATE} AND source_table = 'order_info'").distinct()
    )
    transitions = updates.select(
        "executed_at",
        get_image_field("before", "order_status").alias("from_status"),
        get_image_field("after", "order_status").alias("to_status"),
        get_image_field("after", "id").alias("id"),
        get_image_field("after", "create_time").alias("create_time"),
    ).filter("id IS NOT NULL AND from_status != to_status")
    return (
        transitions.withColumn("created_ms", real_time_millis("create_time"))
        .groupBy("from_status", "to_status")
        .agg(
            F.expr("count(*) AS n_moves"),
            F.expr("count(DISTINCT id) AS n_orders"),
            F.expr(
                "avg(unix_micros(executed_at) - created_ms * 1000) / 1e6 AS mean_age_s"
            ),
        )
    )


def detect_schema_drift(entries: DataFrame) -> DataFrame:
    """Compare the columns of routed rows with their target topics' declared schemas."""
    routed_images = explode_row_images(
        entries.filter(F.isnotnull(get_target_topic())).distinct()
    )
    # Append a null column name as a sentinel to get each table's total image count in the same pass.
    observed_columns = routed_images.selectExpr(
        "source_table",
        "executed_at",
        "explode(array_append(map_keys(after), NULL)) AS col_name",
    )
    values_sql = ", ".join(
        str((table, name, True))
        for table, (topic, _) in ROUTES.items()
        for name in topic.members
    )
    declared_columns = entries.sparkSession.sql(f"VALUES {values_sql}").toDF(
        "source_table", "col_name", "declared"
    )
    column_stats = (
        union_all([observed_columns, declared_columns])
        .groupBy("source_table", "col_name")
        .agg(
            F.expr("count(declared) > 0 AS declared"),
            F.expr("count(executed_at) AS n_with"),
            F.expr("min(executed_at) AS first_seen"),
            F.expr("max(executed_at) AS last_seen"),
        )
    )
    with_totals = column_stats.withColumn(
        "n_images", F.max("n_with").over(Window.partitionBy("source_table"))
    )
    return with_totals.filter("col_name IS NOT NULL").selectExpr(
        "source_table",
        "col_name",
        "declared",
        "n_with",
        "n_images - n_with AS n_without",
        "first_seen",
        "last_seen",
    )


def cdc_route_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which change types the CDC router forwards and which it drops."""
    return count_changes_by_route(Archive(spark, data_dir).changelog())


def cdc_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often database updates change each column's value."""
    return count_column_changes(Archive(spark, data_dir).changelog())


def cdc_order_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order status transitions from the updates that the router drops."""
    return summarize_status_transitions(Archive(spark, data_dir).changelog())


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed and declared columns, with their first- and last-seen timestamps."""
    return detect_schema_drift(Archive(spark, data_dir).changelog())
