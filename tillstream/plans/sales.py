"""Build sales by joining order lines to their orders and buyers, and audit that join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import (
    BLOCK_US,
    SECOND_US,
    SLOT_US,
    age_on,
    micros_to_date,
    floor_to,
    to_local_micros,
)
from tillstream.operators.frames import conform_to_schema, union_all
from tillstream.operators.joins import skew_join
from tillstream.operators.ranking import first_per_key
from tillstream.operators.temporal import (
    asof_join,
    bounded_asof_join,
    flag_matches_in_range,
    has_hot_key,
    range_max_join,
    unbucketed_asof_join,
)
from tillstream.scratch import materialize, materialize_all, create_scratch_dir
from tillstream.sinks.tables import DailyTable, KeyedTable
from tillstream.sources.archive import Archive
from tillstream.sources.topics import (
    DETAIL,
    ORDER,
    USER,
    Topic,
    get_latest_per_id,
    position,
)

DEFAULT_WAIT_S = 30
CANDIDATE_WAITS_S = (3, 10, 30, 60, 300, 3600)

_BUYER_FIELDS = ("gender", "user_level", "birthday")
SALE_INPUT_FIELDS = {
    ORDER: ("id", "order_status", "create_time", "user_id"),
    DETAIL: ("id", "order_id", "sku_id", "sku_name", "order_price"),
    USER: ("id", *_BUYER_FIELDS),
}


def build_sale_schema(price_type: str) -> str:
    """Return the DDL schema of a sale record."""
    return (
        "order_detail_id string, order_id string, order_status string, create_time string, user_id string,"
        f" sku_id string, user_gender string, user_age int, user_level string, sku_price {price_type},"
        " sku_name string, dt string"
    )


def latest_match_first() -> list[Column]:
    """Return the sort order for deduplicating matches: match time, then message positions, all descending."""
    return [F.desc("matched_us"), F.desc("detail_position"), F.desc("order_position")]


def open_sales_table(
    spark: SparkSession, store: str, writer: str = "main"
) -> KeyedTable:
    """Open the sales table in ``store``, partitioned by match date and then by order date."""
    position_type = "struct<committed_us: bigint, msg_id: bigint, row_pos: int>"
    match_schema = f"index_date date, matched_us bigint, detail_position {position_type}, order_position {position_type}"
    return KeyedTable(
        spark,
        f"{store}/sales",
        f"{build_sale_schema('decimal(14, 2)')}, {match_schema}",
        key=["order_detail_id"],
        prefer=latest_match_first(),
        partition_by="index_date",
        then_by="dt",
        sort_by="order_detail_id",
        writer=writer,
    )


def with_index_date(sales: DataFrame, time_col: str, time_zone: str) -> DataFrame:
    """Add ``index_date``, the local date of ``time_col`` in ``time_zone``."""
    localized_df = sales.withColumn("index_date", to_local_micros(time_col, time_zone))
    return localized_df.withColumn("index_date", micros_to_date("index_date"))


def match_lines_to_orders(
    details: DataFrame,
    orders: DataFrame,
    wait_s: int = DEFAULT_WAIT_S,
    time_zone: str = "UTC",
) -> DataFrame:
    """Join each order line message to the best matching order message that arrived within ``wait_s``.

    The match time is the later of the two arrival times, so the latest order message after the line is
    preferred. If there is none, all earlier order messages tie and the highest position breaks the tie.
    """
    order_struct = F.struct("order_status", "create_time", "user_id").alias("order")
    order_versions = orders.distinct().select(
        F.expr("id AS order_id"),
        "arrived_us",
        F.struct(position().alias("position"), order_struct).alias("earlier"),
        F.struct("arrived_us", position().alias("position"), order_struct).alias(
            "later"
        ),
    )
    renamed_details = details.withColumnsRenamed(
        {"id": "order_detail_id", "order_price": "sku_price"}
    )
    lines = renamed_details.distinct().withColumn("detail_position", position())
    joined = range_max_join(
        lines,
        order_versions,
        ["order_id"],
        "arrived_us",
        reach=wait_s * SECOND_US,
        before="earlier",
        after="later",
    )
    matches = joined.filter("earlier IS NOT NULL OR later IS NOT NULL").selectExpr(
        "* EXCEPT (msg_id, row_pos, arrived_us, earlier, later)",
        "greatest(arrived_us, later.arrived_us) AS matched_us",
        "IF(later.arrived_us > arrived_us, later.position, earlier.position) AS order_position",
        "IF(later.arrived_us > arrived_us, later.order, earlier.order) AS order",
    )
    flattened_df = matches.selectExpr(
        "* EXCEPT (order)", "order.*", "left(order.create_time, 10) AS dt"
    )
    return with_index_date(flattened_df, "matched_us", time_zone)


def deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Return the latest match for each order line."""
    return first_per_key(matches, ["order_detail_id"], latest_match_first())


def with_buyers_asof(
    matches: DataFrame, users: DataFrame, span_us: tuple[int, int] | None = None
) -> DataFrame:
    """Add the buyer's gender, level and age as of the match time. Both DataFrames are read more than once.

    Rows are counted per buyer first, and the join is bucketed by time only if a hot key is too large for a task.
    A micro-batch covers only seconds, so passing its match time range as ``span_us`` makes bucketing cheaper.
    """
    user_versions = users.select(
        F.expr("id AS user_id"),
        F.expr("arrived_us AS matched_us"),
        position().alias("position"),
        *_BUYER_FIELDS,
    )
    if not has_hot_key(["user_id"], matches, user_versions):
        joined = unbucketed_asof_join(
            matches, user_versions, ["user_id"], "matched_us", before="buyer"
        )
    elif span_us and span_us[1] - span_us[0] <= BLOCK_US:
        since, until = span_us
        joined = bounded_asof_join(
            matches,
            user_versions,
            ["user_id"],
            "matched_us",
            since=since,
            until=until,
            before="buyer",
        )
    else:
        joined = asof_join(
            matches,
            user_versions,
            ["user_id"],
            "matched_us",
            block=BLOCK_US,
            before="buyer",
        )
    attributes = {
        "user_gender": F.expr("buyer.gender"),
        "user_level": F.expr("buyer.user_level"),
        "user_age": age_on("buyer.birthday", "index_date"),
    }
    return joined.withColumns(attributes).drop("buyer")


def _read_input_messages(archive: Archive, topic: Topic, *fields: str) -> DataFrame:
    fields = fields or SALE_INPUT_FIELDS[topic]
    return archive.good(topic, *fields).selectExpr(
        "msg_id", "row_pos", "arrived_us", *fields
    )


def compute_matches_from_archive(archive: Archive, *detail_fields: str) -> DataFrame:
    """Recompute the streaming job's sales in batch, without buyers. Lines keep only IDs and ``detail_fields``."""
    details = _read_input_messages(archive, DETAIL, *DETAIL.required, *detail_fields)
    return deduplicate_matches(
        match_lines_to_orders(details, _read_input_messages(archive, ORDER))
    )


def compute_sales_from_archive(archive: Archive, *detail_fields: str) -> DataFrame:
    """Recompute the streaming job's sales in batch, including the order date and buyer attributes."""
    matches = compute_matches_from_archive(archive, *detail_fields).drop(
        "order_id", "order_status", "create_time", "detail_position", "order_position"
    )
    return with_buyers_asof(
        *materialize_all(matches, _read_input_messages(archive, USER))
    )


def order_lines(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Join current order lines to their current order's buyer and creation time, regardless of arrival time."""
    order_headers = orders.selectExpr(
        "id AS order_id", "user_id", "created_ms", "create_date"
    )
    return skew_join(details, order_headers, ["order_id"])


def load_archived_order_lines(archive: Archive, *detail_fields: str) -> DataFrame:
    """Load the archive's current order lines joined to their orders. Only ``detail_fields`` are parsed."""
    return order_lines(
        archive.latest(DETAIL, *detail_fields), archive.latest(ORDER, "user_id")
    )


def with_current_buyers(df: DataFrame, users: DataFrame, date_col: str) -> DataFrame:
    """Add each buyer's current gender and level, and their age as of ``date_col``."""
    buyers = users.selectExpr(
        "id AS user_id", "gender AS user_gender", "user_level", "birthday"
    )
    return (
        skew_join(df, buyers, ["user_id"], "left")
        .withColumn("user_age", age_on("birthday", date_col))
        .drop("birthday")
    )


def flag_matched_messages(
    messages: DataFrame, candidates: DataFrame, join_keys: Sequence[str], wait_s: int
) -> DataFrame:
    """Add ``met``: whether a candidate with the same join keys arrived within ``wait_s`` before or after."""
    wait_us = wait_s * SECOND_US
    return flag_matches_in_range(
        messages,
        candidates,
        join_keys,
        "arrived_us",
        start=f"arrived_us - {wait_us}",
        length=2 * wait_us + 1,
        flag="met",
    )


def rebuild_sales(
    details: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    wait_s: int = DEFAULT_WAIT_S,
) -> DataFrame:
    """Rebuild sales from all valid messages with no wait limit, flagging those the streaming join misses."""
    flagged_details = flag_matched_messages(
        details.distinct(),
        orders.selectExpr("id AS order_id", "arrived_us"),
        ["order_id"],
        wait_s,
    )
    line_struct = F.struct(
        "order_id", "sku_id", "sku_name", F.expr("order_price AS sku_price")
    )
    latest_lines = flagged_details.groupBy(F.expr("id AS order_detail_id")).agg(
        F.max_by(line_struct, F.struct("arrived_us", position())).alias("line"),
        F.expr("NOT max(met) AS missed_by_stream"),
        F.expr("min(arrived_us) AS first_arrived_us"),
    )
    order_headers = get_latest_per_id(orders).selectExpr(
        "id AS order_id",
        "order_status",
        "create_time",
        "user_id",
        "CAST(left(create_time, 10) AS DATE) AS dt",
    )
    sales = skew_join(
        latest_lines.selectExpr("* EXCEPT (line)", "line.*"),
        order_headers,
        ["order_id"],
    )
    return with_current_buyers(sales, get_latest_per_id(users), "dt")


def backfill_sales(archive: Archive, path: str) -> DailyTable:
    """Overwrite the ``dt`` partitions that the archive covers in the sales history table at ``path``.

    Other partitions are preserved. A directory containing other data, such as a live sales table, is rejected.
    """
    schema = f"{build_sale_schema('decimal(14, 2)')}, missed_by_stream boolean, first_arrived_us bigint"
    table = DailyTable(archive.spark, path, schema, partition_by="dt", writer="history")
    details = _read_input_messages(archive, DETAIL)
    orders = materialize(_read_input_messages(archive, ORDER))
    table.replace_days(
        rebuild_sales(details, orders, _read_input_messages(archive, USER))
    )
    return table


def recover_sales(history: DataFrame, store: str, time_zone: str = "UTC") -> None:
    """Upsert backfilled lines missing from the live sales table. A later streaming match takes precedence."""
    sales_table = open_sales_table(history.sparkSession, store, writer="backfill")
    missing_sales = history.join(
        sales_table.versions().select("order_detail_id"), "order_detail_id", "left_anti"
    )
    sales_table.upsert(
        with_index_date(missing_sales, "first_arrived_us", time_zone),
        sales_table.last_batch() + 1,
    )


def compute_wait_coverage(
    details: DataFrame, orders: DataFrame, waits_s: Sequence[int] = CANDIDATE_WAITS_S
) -> DataFrame:
    """For each wait limit, count the order lines whose order arrives within it, outside it or never."""
    order_arrivals = orders.selectExpr("id AS order_id", "arrived_us")
    lines = details.select("id", "order_id", "arrived_us").distinct()
    joined = asof_join(
        lines,
        order_arrivals,
        ["order_id"],
        "arrived_us",
        block=BLOCK_US,
        before="last",
        after="next",
    )
    nearest_gap = F.expr(
        "least(arrived_us - last.arrived_us, next.arrived_us - arrived_us)"
    )
    gaps = joined.groupBy("id").agg(F.min(nearest_gap).alias("gap"))
    match_count_entries = ", ".join(
        f"{wait_s}, count_if(gap <= {wait_s * SECOND_US})" for wait_s in waits_s
    )
    totals = gaps.selectExpr(
        "count(*) AS n_details",
        "count_if(gap IS NULL) AS n_no_order",
        f"map({match_count_entries}) AS matched",
    )
    return totals.selectExpr("*", "explode(matched) AS (wait_s, n_matched)").selectExpr(
        "wait_s",
        "n_details",
        "n_matched",
        "n_details - n_matched - n_no_order AS n_too_late",
        "n_no_order",
        "try_divide(n_matched, n_details) AS matched_share",
    )


def reconcile_totals(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare each order's total with the sum of its lines, using a union instead of a full outer join."""
    amounts = union_all(
        [
            orders.selectExpr("id AS order_id", "total_amount", "false AS is_line"),
            details.selectExpr(
                "order_id", "order_price * sku_num AS line_amount", "true AS is_line"
            ),
        ]
    )
    totals = amounts.groupBy("order_id").agg(
        F.expr("NOT min(is_line) AS has_order"),
        F.expr("max(total_amount) AS total_amount"),
        F.expr("count_if(is_line) AS n_lines"),
        F.expr(
            "IF(count(line_amount) = count_if(is_line), sum(line_amount), NULL) AS lines_amount"
        ),
    )
    status = """CASE WHEN NOT has_order THEN 'no_order' WHEN n_lines = 0 THEN 'no_details'
                     WHEN difference IS NULL THEN 'unreadable' WHEN difference = 0 THEN 'match' ELSE 'mismatch' END"""
    return conform_to_schema(
        totals.withColumn(
            "difference", F.expr("total_amount - lines_amount")
        ).withColumn("status", F.expr(status)),
        "order_id string, total_amount double, n_lines bigint, lines_amount double, difference double, status string",
    )


def slot_outer_join(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Full outer join distinct order and detail messages on order ID and arrival slot.

    Including the slot in the join key spreads a hot order ID across tasks.
    """
    join_keys = ["slot_start", "order_id"]
    slot_start = F.timestamp_micros(floor_to("arrived_us", SLOT_US)).alias("slot_start")
    order_headers = orders.select(
        slot_start, F.expr("id AS order_id"), F.expr("msg_id AS order_msg_id")
    )
    lines = details.select(
        slot_start,
        "order_id",
        F.expr("msg_id AS detail_msg_id"),
        F.expr("id AS order_detail_id"),
    )
    joined = order_headers.join(lines, join_keys, "full")
    side = """CASE WHEN order_msg_id IS NULL THEN 'detail_only'
                   WHEN detail_msg_id IS NULL THEN 'order_only' ELSE 'both' END"""
    return joined.selectExpr(
        *join_keys,
        "order_msg_id",
        "detail_msg_id",
        "order_detail_id",
        f"{side} AS side",
    )


def sale_detail_backfill(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    store: str | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Backfill the sales table from the full history, including lines the streaming join missed.

    If ``store`` is given, also upsert those lines into its live sales. ``time_zone`` is the zone its jobs run in.
    """
    history = backfill_sales(
        Archive(spark, data_dir),
        table_path or create_scratch_dir(spark, "sales_history"),
    ).read()
    if store:
        recover_sales(history, store, time_zone)
    return conform_to_schema(
        history, f"{build_sale_schema('double')}, missed_by_stream boolean"
    )


def join_wait_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of order lines the streaming join would match at each candidate wait limit."""
    archive = Archive(spark, data_dir)
    return compute_wait_coverage(archive.good(DETAIL), archive.good(ORDER))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order totals with their lines, including orders without lines and orphaned lines."""
    archive = Archive(spark, data_dir)
    return reconcile_totals(
        archive.latest(DETAIL, "order_price", "sku_num"),
        archive.latest(ORDER, "total_amount"),
    )


def order_detail_slot_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders and lines within each 3-second slot to show what would go unmatched without buffering."""
    archive = Archive(spark, data_dir)
    return slot_outer_join(
        *(
            archive.messages(topic, "arrived_us", *topic.required)
            for topic in (DETAIL, ORDER)
        )
    )
