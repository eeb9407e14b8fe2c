"""Jobs that join the order and order-line streams, where either side may arrive first.

Spark's stream-stream join produces every pair for an order id in one task, although a line needs only
its best match, and it drops rows behind the watermark. These jobs instead read a short time window
around each batch from a journal of both topics and find the best match directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import (
    BLOCK_US,
    DAY_US,
    SECOND_US,
    micros_to_date,
    in_time_ranges,
)
from tillstream.operators.frames import conform_to_schema, string_columns_ddl, union_all
from tillstream.operators.joins import skew_join
from tillstream.operators.temporal import asof_join, find_gap_starts
from tillstream.plans.sales import (
    DEFAULT_WAIT_S,
    SALE_INPUT_FIELDS,
    flag_matched_messages,
    match_lines_to_orders,
    build_sale_schema,
    open_sales_table,
    deduplicate_matches,
    with_buyers_asof,
    with_current_buyers,
)
from tillstream.scratch import create_scratch_dir
from tillstream.sinks.tables import AppendTable, KeyedTable, filter_by_keys
from tillstream.sources.archive import Archive
from tillstream.sources.topics import DETAIL, IDENTITY_SCHEMA, ORDER, USER
from tillstream.streaming.ingest import UserTableJob
from tillstream.streaming.job import Batch, TopicJob
from tillstream.streaming.journal import Journal

_JOIN_TOPICS = (ORDER, DETAIL)


class IntervalJoinJob(TopicJob):
    """Base class for jobs that join orders and lines arriving within ``wait_s`` seconds of each other."""

    reads = {ORDER: ("id",), DETAIL: ("id", "order_id")}
    journal_columns = "id string, order_id string"

    def __init__(self, spark: SparkSession, store: str, wait_s: int = DEFAULT_WAIT_S):
        super().__init__(spark, store)
        self.wait_s = wait_s
        self.wait_us = wait_s * SECOND_US
        self.journal = Journal(self, _JOIN_TOPICS, self.journal_columns)


class MatchingJob(IntervalJoinJob):
    """Base class for jobs that write the sales table, indexing each sale by its match date in ``time_zone``."""

    journal_columns = (
        "id string, order_status string, create_time string, user_id string,"
        " order_id string, sku_id string, sku_name string, order_price decimal(14, 2)"
    )

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        wait_s: int = DEFAULT_WAIT_S,
        time_zone: str = "UTC",
    ):
        super().__init__(spark, store, wait_s)
        self.time_zone = time_zone
        self.users = UserTableJob(spark, store).users
        self.sales = open_sales_table(spark, store, self.name)
        self.tables.append(self.sales)

    def new_matches(self, batch: Batch) -> DataFrame:
        """Return the best matches near the batch. All are valid, so the table's precedence resolves conflicts."""
        self.journal.record(batch)
        messages = self.journal.around(batch, batch.ranges(_JOIN_TOPICS, self.wait_us))
        since_us = batch.ranges(_JOIN_TOPICS)[0].first_us
        if since_us < self.journal.table.newest(batch.id):
            # Late messages may span the entire history, but can only affect their own orders.
            order_ids = (
                _with_order_id(self.journal.fresh(batch)).select("order_id").distinct()
            )
            messages = skew_join(
                _with_order_id(messages), order_ids, ["order_id"], "left_semi"
            )
        details, orders = (self.of_topic(messages, topic) for topic in (DETAIL, ORDER))
        return match_lines_to_orders(
            details, orders, self.wait_s, self.time_zone
        ).filter(f"matched_us >= {since_us}")

    def result(self) -> DataFrame:
        return conform_to_schema(
            self.sales.read(), f"{build_sale_schema('double')}, index_date string"
        )


class SalesJob(MatchingJob):
    """Build the sales table: lines matched to orders within the join window, with buyer attributes as of the match.

    Buyers come from the user topic and from the store's user table, which covers users that predate
    the job. Sales are not blocked on the user topic: if it lags, the stored sales affected by a late
    user message are rewritten.
    """

    name = "sale_detail_job"
    reads = SALE_INPUT_FIELDS

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        wait_s: int = DEFAULT_WAIT_S,
        time_zone: str = "UTC",
    ):
        super().__init__(spark, store, wait_s, time_zone)
        versions_schema = f"{IDENTITY_SCHEMA}, {string_columns_ddl(*self.reads[USER])}"
        self.user_versions = self.state(
            AppendTable, "user_versions", versions_schema, sort_by="id"
        )

    def process(self, batch: Batch) -> None:
        new_users = self.good(batch, USER)
        changed_dfs = []
        latest_us = self.journal.table.newest(batch.id)
        ranges = batch.ranges(self.reads)
        if batch.ranges(_JOIN_TOPICS):
            changed_dfs.append(self.new_matches(batch))
        if USER in batch.arrivals:
            batch.alongside(self.user_versions.append, new_users.distinct())
            if (since_us := batch.ranges([USER])[0].first_us) <= latest_us:
                changed_dfs.append(self._sales_since(since_us, new_users, batch))
        if changed_dfs:
            matches = batch.keep(deduplicate_matches(union_all(changed_dfs)))
            users = union_all([new_users, *self._known_versions(matches, batch)])
            span_us = ranges[0].first_us, max(ranges[-1].last_us, latest_us)
            self.sales.upsert(with_buyers_asof(matches, users, span_us), batch.id)

    def _known_versions(self, matches: DataFrame, batch: Batch) -> list[DataFrame]:
        """Look up any stored user versions for the buyers in ``matches``. Both tables are sorted by id."""
        if not self.user_versions.parts(batch.id) and not self.users.parts():
            return []
        stored_versions = union_all(
            [self.user_versions.read(before=batch.id), self.users.versions()]
        )
        return [
            filter_by_keys(
                stored_versions, matches.selectExpr("user_id AS id"), ordered="id"
            )
        ]

    def _sales_since(
        self, since_us: int, new_users: DataFrame, batch: Batch
    ) -> DataFrame:
        """Look up these users' sales matched at or after ``since_us``. A one-day margin covers any UTC offset."""
        is_later = (F.col("index_date") >= micros_to_date(f"{since_us - DAY_US}L")) & (
            F.col("matched_us") >= since_us
        )
        stored_sales = self.sales.lookup(
            new_users.selectExpr("id AS user_id"), batch.id, is_later
        )
        return stored_sales.drop("user_gender", "user_age", "user_level")


class StoredUsersSalesJob(MatchingJob):
    """Build the sales table with buyers from the user table at processing time, without reading the user topic."""

    name = "stored_users_sales_job"
    reads = {topic: SALE_INPUT_FIELDS[topic] for topic in _JOIN_TOPICS}

    def process(self, batch: Batch) -> None:
        matches = batch.keep(deduplicate_matches(self.new_matches(batch)))
        buyers = self.users.lookup(matches.selectExpr("user_id AS id"))
        self.sales.upsert(with_current_buyers(matches, buyers, "index_date"), batch.id)


def resolve_line_matches(messages: DataFrame, wait_us: int) -> DataFrame:
    """Return each order line with its ``match_kind`` (null if unmatched) and its match or expiry time.

    An order's buffered lines expire together once the gap between its messages exceeds ``wait_us``.
    A line with no recent order is therefore resolved by the next order or the next such timeout.
    """
    gap_starts = find_gap_starts(messages, ["order_id"], "arrived_us", wait_us)
    events = union_all(
        [
            messages.filter("topic = 'order'").selectExpr(
                "order_id", "arrived_us", "true AS is_order"
            ),
            gap_starts.selectExpr(
                "order_id", f"arrived_us + {wait_us} AS arrived_us", "false AS is_order"
            ),
        ]
    )
    lines = messages.filter("topic = 'detail'").distinct()
    joined_df = asof_join(
        lines,
        events,
        ["order_id"],
        "arrived_us",
        block=BLOCK_US,
        before="last",
        after="next",
    )
    has_recent_order = f"last.is_order AND last.arrived_us >= arrived_us - {wait_us}"
    return joined_df.selectExpr(
        *messages.columns,
        f"CASE WHEN {has_recent_order} THEN 'order_first' WHEN next.is_order THEN 'detail_first' END AS match_kind",
        f"IF({has_recent_order}, arrived_us, next.arrived_us) AS settled_us",
    )


def _with_order_id(messages: DataFrame) -> DataFrame:
    return messages.withColumn("order_id", F.expr("IF(topic = 'order', id, order_id)"))


class ExtendingWaitJob(IntervalJoinJob):
    """Match order lines to orders, where each new line resets the timeout of that order's buffered lines."""

    name = "extending_wait_job"

    def __init__(self, spark: SparkSession, store: str, wait_s: int = DEFAULT_WAIT_S):
        super().__init__(spark, store, wait_s)
        schema = "msg_id bigint, row_pos int, id string, order_id string, match_kind string, settled_us bigint"
        self.matches = self.table(
            KeyedTable,
            "line_matches",
            schema,
            key=["msg_id", "row_pos"],
            prefer=["settled_us"],
        )

    def process(self, batch: Batch) -> None:
        """Upsert matches, keeping the earliest per line: new messages can only create a match or make it earlier."""
        self.journal.record(batch)
        lines = resolve_line_matches(self._whole_waits(batch), self.wait_us)
        since_us = batch.ranges(_JOIN_TOPICS)[0].first_us
        self.matches.upsert(
            lines.filter(f"match_kind IS NOT NULL AND settled_us >= {since_us}"),
            batch.id,
        )

    def _whole_waits(self, batch: Batch) -> DataFrame:
        """Read messages for the batch's orders, widening the range until it covers each session of buffered lines."""
        order_ids = (
            _with_order_id(self.journal.fresh(batch)).select("order_id").distinct()
        )
        margin_us = 4 * self.wait_us + 1
        while True:
            candidates = _with_order_id(
                self.journal.around(batch, batch.ranges(_JOIN_TOPICS, margin_us))
            )
            messages = batch.keep(
                skew_join(candidates, order_ids, ["order_id"], "left_semi")
            )
            distances_sql = ", ".join(
                f"{first} - arrived_us, arrived_us - {last}"
                for first, last in batch.ranges(_JOIN_TOPICS)
            )
            margins = messages.selectExpr(
                "order_id",
                "topic",
                f"posexplode(array({distances_sql})) AS (margin, distance)",
            )
            # A session can cross a margin only if no order closes it there and a line is near the outer boundary.
            may_cross = F.expr(
                f"every(topic = 'detail') AND max(distance) >= {margin_us - self.wait_us} AS crosses"
            )
            sessions = (
                margins.filter(f"distance BETWEEN 1 AND {margin_us}")
                .groupBy("order_id", "margin")
                .agg(may_cross)
            )
            if sessions.filter("crosses").isEmpty():
                return messages
            margin_us *= 4

    def result(self) -> DataFrame:
        return self.matches.read().selectExpr(
            "msg_id AS detail_msg_id",
            "id AS order_detail_id",
            "order_id",
            "match_kind",
            "timestamp_micros(settled_us) AS matched_at",
        )


class UnmatchedJob(IntervalJoinJob):
    """Record unmatched orders and order lines with their expiry times.

    A message is recorded immediately, and deleted if its match is delivered later.
    """

    name = "unmatched_job"

    def __init__(self, spark: SparkSession, store: str, wait_s: int = DEFAULT_WAIT_S):
        super().__init__(spark, store, wait_s)
        key_schema = "message struct<topic: string, msg_id: bigint, row_pos: int>"
        schema = f"{key_schema}, arrived_us bigint, id string, order_id string"
        self.unmatched = self.table(
            KeyedTable, "unmatched", schema, key=["message"], sort_by="arrived_us"
        )

    def process(self, batch: Batch) -> None:
        self.journal.record(batch)
        messages = _with_order_id(
            self.journal.around(batch, batch.ranges(_JOIN_TOPICS, 2 * self.wait_us))
        )
        candidates = messages.withColumn(
            "topic", F.expr("IF(topic = 'order', 'detail', 'order')")
        )
        in_window = in_time_ranges(
            "arrived_us", batch.ranges(_JOIN_TOPICS, self.wait_us)
        )
        unmatched_df = flag_matched_messages(
            messages.filter(in_window).distinct(),
            candidates,
            ["topic", "order_id"],
            self.wait_s,
        ).filter("NOT met")
        output_df = unmatched_df.selectExpr(
            "struct(topic, msg_id, row_pos) AS message", "arrived_us", "id", "order_id"
        )
        self.unmatched.replace(
            self.unmatched.read(in_window, batch.id), output_df, batch.id
        )

    def result(self) -> DataFrame:
        """Return expired messages, and pending ones that will expire unless a match arrives."""
        return self.unmatched.read().selectExpr(
            "message.topic AS side",
            "message.msg_id",
            "order_id",
            "IF(message.topic = 'detail', id, NULL) AS order_detail_id",
            f"timestamp_micros(arrived_us + {self.wait_us}) AS expired_at",
        )


def sale_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales table: lines joined to their order within 30 seconds, with the buyer's age, gender and level."""
    return SalesJob.run_over(spark, data_dir)


def sales_from_stored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user table, then build the sales table with buyer attributes from that table only."""
    store = create_scratch_dir(spark, StoredUsersSalesJob.name)
    archive = Archive(spark, data_dir)
    UserTableJob(spark, store).catch_up(archive)
    job = StoredUsersSalesJob(spark, store)
    job.catch_up(archive)
    return job.result()


def sale_detail_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales table by processing date (``index_date``) and order date (``dt``)."""
    job = SalesJob(spark, create_scratch_dir(spark, SalesJob.name))
    job.catch_up(Archive(spark, data_dir))
    return (
        job.sales.read()
        .groupBy(F.expr("CAST(index_date AS STRING) AS index_date"), "dt")
        .agg(
            F.expr("count(*) AS n_sales"),
            F.expr("count(DISTINCT order_id) AS n_orders"),
            F.expr("count_if(user_gender IS NULL) AS n_no_gender"),
            F.expr("CAST(sum(sku_price) AS DOUBLE) AS price_sum"),
        )
    )


def order_detail_buffer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match order lines to orders using per-order buffers whose timeout resets with each new line."""
    return ExtendingWaitJob.run_over(spark, data_dir)


def order_detail_expired_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and order lines with no match within 30 seconds."""
    return UnmatchedJob.run_over(spark, data_dir)
