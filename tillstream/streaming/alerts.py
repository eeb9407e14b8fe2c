"""Streaming jobs that generate coupon abuse alerts from the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import (
    MINUTE_US,
    SECOND_US,
    SLOT_S,
    millis_to_date,
    floor_to,
    in_time_ranges,
)
from tillstream.operators.frames import union_all
from tillstream.operators.joins import skew_join
from tillstream.plans.coupons import (
    CouponRule,
    build_alert_documents,
    find_flagged_windows,
    build_minute_alerts,
    find_shared_devices,
    with_window_evidence,
    with_arrival_millis,
)
from tillstream.sinks.tables import AppendTable, KeyedTable, filter_by_keys
from tillstream.sources.topics import EVENT
from tillstream.streaming.job import Batch, TopicJob
from tillstream.streaming.journal import Journal


class CouponAlertJob(TopicJob):
    """Write at most one coupon alert per device and minute, using arrival-time windows.

    An alert is written as soon as its window violates the rule, without waiting for the window to close.
    Every minute affected by a new event is recomputed, so even a late click retracts the alert.
    """

    name = "coupon_alert_job"
    reads = {EVENT: ("mid", "uid", "evid", "itemid")}

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        window_s: int = 30,
        slide_s: int = SLOT_S,
        min_accounts: int = 3,
    ):
        super().__init__(spark, store)
        self.rule = CouponRule(window_s, slide_s, min_accounts, "arrived_ms")
        self.journal = Journal(
            self, [EVENT], "mid string, uid string, evid string, itemid string"
        )
        schema = (
            "mid string, alert_minute bigint, doc_id string, uids array<string>, item_ids array<string>,"
            " evids array<string>, ts bigint"
        )
        self.alerts = self.table(
            KeyedTable,
            "coupon_alerts",
            schema,
            key=["mid", "alert_minute"],
            sort_by="alert_minute",
        )

    def process(self, batch: Batch) -> None:
        self.journal.record(batch)
        window_us = self.rule.window_s * SECOND_US
        minute_ranges = [
            (start // MINUTE_US, (end + window_us) // MINUTE_US)
            for start, end in batch.ranges([EVENT])
        ]
        scan_ranges = [
            (start * MINUTE_US - window_us, (end + 1) * MINUTE_US)
            for start, end in minute_ranges
        ]

        new_events = self.journal.fresh(batch)
        is_affected = in_time_ranges("alert_minute", minute_ranges)
        devices = new_events.select("mid")
        history = skew_join(
            self.journal.table.read_between(scan_ranges, batch.id),
            devices.distinct(),
            ["mid"],
            "left_semi",
        )
        combined = union_all([new_events, history]).drop("topic", "row_pos")
        events = with_arrival_millis(
            batch.keep(
                filter_by_keys(
                    combined, batch.keep(find_shared_devices(combined, self.rule))
                )
            )
        )
        alerts = build_alert_documents(
            batch.compute(build_minute_alerts(events, self.rule).filter(is_affected)),
            events,
            self.rule,
        )
        self.alerts.replace(
            self.alerts.lookup(devices, batch.id, is_affected), alerts, batch.id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class DeviceTimeAlertJob(TopicJob):
    """Maintain all event-time windows that violate the coupon rule, with no limit on event lateness.

    Events are bucketed by device and time block, each one window long. An event can only affect windows
    that start in its own block or the previous one, so only those are recomputed.
    """

    name = "device_time_alert_job"
    reads = {EVENT: ("mid", "uid", "evid", "itemid", "ts")}

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        window_s: int = 300,
        slide_s: int = 30,
        min_accounts: int = 3,
    ):
        super().__init__(spark, store)
        self.rule = CouponRule(window_s, slide_s, min_accounts, "ts")
        block_ddl = "mid string, block bigint, block_date date"
        event_schema = f"{block_ddl}, msg_id bigint, uid string, evid string, itemid string, ts bigint"
        self.events = self.state(
            AppendTable,
            "events",
            event_schema,
            partition_by="block_date",
            sort_by="block",
        )
        alert_schema = f"{block_ddl}, window_end bigint, uids array<string>, item_ids array<string>, n_events bigint"
        table_options = {
            "key": ["mid", "window_end"],
            "partition_by": "block_date",
            "sort_by": "block",
        }
        self.alerts = self.table(
            KeyedTable, "device_time_alerts", alert_schema, **table_options
        )

    def process(self, batch: Batch) -> None:
        incoming = self._in_block(self.good(batch, EVENT), "ts").select(
            *self.events.schema.names
        )
        existing = batch.keep(
            self.events.lookup(self._blocks_around(incoming, -1, 1), batch.id)
        )
        new_events = batch.keep(
            incoming.distinct().join(existing.select("msg_id"), "msg_id", "left_anti")
        )
        batch.alongside(self.events.append, new_events)

        affected_blocks = self._blocks_around(new_events, -1, 0)
        events = union_all([new_events, existing])
        flagged = self._in_block(
            find_flagged_windows(events, self.rule),
            f"window_end - {self.rule.window_ms}",
        )
        windows = batch.compute(
            skew_join(
                flagged,
                affected_blocks.distinct(),
                affected_blocks.columns,
                "left_semi",
            )
        )
        alerts = with_window_evidence(
            windows, events, self.rule, F.expr("count(*) AS n_events")
        )
        self.alerts.replace(
            self.alerts.lookup(affected_blocks, batch.id), alerts, batch.id
        )

    def result(self) -> DataFrame:
        return self.alerts.read().select(
            "mid", "window_end", "uids", "item_ids", "n_events"
        )

    def _in_block(self, df: DataFrame, time_expr: str) -> DataFrame:
        with_block = df.withColumn("block", floor_to(time_expr, self.rule.window_ms))
        return with_block.withColumn("block_date", millis_to_date("block"))

    def _blocks_around(self, events: DataFrame, first: int, last: int) -> DataFrame:
        shifted = events.selectExpr(
            "mid", "ts", f"explode(sequence({first}L, {last}L)) AS shift"
        )
        return self._in_block(shifted, f"ts + shift * {self.rule.window_ms}").select(
            "mid", "block", "block_date"
        )


def coupon_alert_job(
    spark: SparkSession, data_dir: str, window_s: int = 30
) -> DataFrame:
    """Return one alert per device and minute where three accounts claimed coupons within 30s with no item views."""
    return CouponAlertJob.run_over(spark, data_dir, window_s=window_s)


def coupon_alert_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five-minute event-time windows that violate the coupon rule."""
    return DeviceTimeAlertJob.run_over(spark, data_dir)
