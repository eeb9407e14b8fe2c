"""Coupon abuse detection: flag devices where multiple accounts claim coupons with no item views."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import (
    BLOCK_MS,
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    SLOT_S,
    floor_div,
    floor_to,
)
from tillstream.operators.frames import union_all
from tillstream.operators.joins import skew_join
from tillstream.operators.running import (
    BLOCK_COLUMN,
    RunningAggregate,
    with_running_aggregates,
)
from tillstream.operators.spans import explode_time_buckets, sessions
from tillstream.operators.temporal import flag_matches_in_range, count_trailing_distinct
from tillstream.scratch import materialize
from tillstream.sources.archive import Archive
from tillstream.sources.topics import EVENT, ORDER

# Predicates on the event IDs that the app sends for coupon claims and item views.
IS_COUPON = "evid = 'coupon'"
IS_CLICK = "evid = 'clickItem'"
IS_CLAIM = f"{IS_COUPON} AND uid IS NOT NULL"


@dataclass(frozen=True)
class CouponRule:
    """Sliding window and threshold settings for the rule. ``time`` names an epoch-millisecond column."""

    window_s: int = 30
    slide_s: int = SLOT_S
    min_accounts: int = 3
    time: str = "arrived_ms"

    def __post_init__(self):
        if not 0 < self.slide_s <= self.window_s or self.min_accounts < 1:
            raise ValueError(
                f"{self} needs 0 < slide_s <= window_s and min_accounts >= 1"
            )

    @property
    def window_ms(self) -> int:
        return self.window_s * SECOND_MS

    @property
    def slide_ms(self) -> int:
        return self.slide_s * SECOND_MS


LIVE_RULE = CouponRule()


def with_arrival_millis(events: DataFrame) -> DataFrame:
    """Add ``arrived_ms``, the time column that the live rule uses for windowing."""
    return events.withColumn("arrived_ms", floor_div("arrived_us", 1000))


def find_shared_devices(events: DataFrame, rule: CouponRule) -> DataFrame:
    """Return each ``mid`` that meets the account threshold across all ``events``. Only these can violate the rule."""
    device_accounts = events.filter(IS_CLAIM).select("mid", "uid").distinct()
    return (
        device_accounts.groupBy("mid")
        .count()
        .filter(f"count >= {rule.min_accounts}")
        .select("mid")
    )


def _assign_claims_to_windows(events: DataFrame, rule: CouponRule) -> DataFrame:
    window = F.window(
        F.timestamp_millis(rule.time),
        f"{rule.window_s} seconds",
        f"{rule.slide_s} seconds",
    )
    windowed_claims = events.filter(IS_CLAIM).select(
        "mid", "uid", window.alias("window")
    )
    return windowed_claims.selectExpr(
        "mid",
        "uid",
        f"{rule.window_ms}L AS window_ms",
        "unix_millis(window.end) AS window_end",
    )


def find_multi_account_windows(events: DataFrame, *rules: CouponRule) -> DataFrame:
    """Find device windows that meet the lowest account threshold of ``rules``, whose window lengths must differ.

    Each row has ``window_ms``, ``window_end``, ``n_accounts`` and ``clicked``. Only claims are
    exploded into sliding windows, because clicks are far more frequent.
    """
    candidate_windows = (
        union_all(_assign_claims_to_windows(events, rule) for rule in rules)
        .groupBy("mid", "window_ms", "window_end")
        .agg(F.expr("count(DISTINCT uid) AS n_accounts"))
        .filter(f"n_accounts >= {min(rule.min_accounts for rule in rules)}")
    )
    clicks = union_all(
        events.filter(IS_CLICK).selectExpr(
            "mid", f"{rule.window_ms}L AS window_ms", f"{rule.time} AS at"
        )
        for rule in rules
    )
    return flag_matches_in_range(
        candidate_windows,
        clicks,
        ["mid", "window_ms"],
        "at",
        start="window_end - window_ms",
        length="window_ms",
        flag="clicked",
    )


def find_flagged_windows(events: DataFrame, rule: CouponRule) -> DataFrame:
    """Return ``mid`` and ``window_end`` for every window that violates the rule."""
    return (
        find_multi_account_windows(events, rule)
        .filter("NOT clicked")
        .select("mid", "window_end")
    )


def _join_events_in_range(
    intervals: DataFrame, events: DataFrame, start: str, end: str, rule: CouponRule
) -> DataFrame:
    """Range join each interval to its device's events from ``start`` (inclusive) to ``end`` (exclusive).

    If ``intervals`` is materialized or cached, Spark can broadcast it when small and avoid shuffling events.
    """
    bucketed_intervals = intervals.withColumn(
        "_cell", explode_time_buckets(start, f"{end} - 1", rule.slide_ms)
    )
    bucketed_events = events.drop(*set(intervals.columns) - {"mid"}).withColumn(
        "_cell", floor_to(rule.time, rule.slide_ms)
    )
    return skew_join(bucketed_events, bucketed_intervals, ["mid", "_cell"]).filter(
        f"{rule.time} < {end}"
    )


def with_window_evidence(
    windows: DataFrame, events: DataFrame, rule: CouponRule, *extra_aggs: Column
) -> DataFrame:
    """Add the claiming ``uids``, claimed ``item_ids`` and ``extra_aggs`` computed over each window's events."""
    window_events = _join_events_in_range(
        windows, events, f"window_end - {rule.window_ms}", "window_end", rule
    )
    return window_events.groupBy(*windows.columns).agg(
        F.expr(f"sort_array(collect_set(IF({IS_COUPON}, uid, NULL))) AS uids"),
        F.expr(f"sort_array(collect_set(IF({IS_COUPON}, itemid, NULL))) AS item_ids"),
        *extra_aggs,
    )


def build_minute_alerts(events: DataFrame, rule: CouponRule) -> DataFrame:
    """Return the latest flagged window per device and ``alert_minute``, the minute in which the window ends."""
    windows_by_minute = find_flagged_windows(events, rule).groupBy(
        "mid", floor_div("window_end", MINUTE_MS).alias("alert_minute")
    )
    return windows_by_minute.agg(F.expr("max(window_end) AS window_end"))


def build_alert_documents(
    alerts: DataFrame, events: DataFrame, rule: CouponRule
) -> DataFrame:
    """Convert per-minute ``alerts`` to their storage format, with the window's event IDs in arrival order."""
    event_ids = F.expr(
        "sort_array(collect_set(struct(arrived_us, msg_id, evid))).evid AS evids"
    )
    return with_window_evidence(alerts, events, rule, event_ids).selectExpr(
        "mid",
        "alert_minute",
        "concat(mid, alert_minute) AS doc_id",
        "uids",
        "item_ids",
        "evids",
        "window_end AS ts",
    )


def find_trailing_window_alerts(
    events: DataFrame, window_s: int = 300, min_accounts: int = 3
) -> DataFrame:
    """Return the claims that violate the rule within their trailing ``window_s`` seconds of event time."""
    window_ms = window_s * SECOND_MS
    claims = events.filter(IS_CLAIM)
    account_counts = count_trailing_distinct(
        claims, ["mid"], "ts", "uid", length=window_ms, count="n_accounts"
    )
    candidate_windows = account_counts.filter(f"n_accounts >= {min_accounts}")
    with_click_flag = flag_matches_in_range(
        candidate_windows,
        events.filter(IS_CLICK),
        ["mid"],
        "ts",
        start=f"ts - {window_ms - 1}",
        length=window_ms,
        flag="clicked",
    )
    flagged_claims = skew_join(
        claims, with_click_flag.filter("NOT clicked"), ["mid", "ts"]
    )
    return flagged_claims.select("msg_id", "mid", "uid", "ts", "n_accounts").distinct()


def merge_alert_windows(events: DataFrame, rule: CouponRule) -> DataFrame:
    """Merge each device's overlapping or adjacent flagged windows into episodes and aggregate their claims."""
    windows = find_flagged_windows(events, rule)
    alert_sessions = materialize(
        sessions(windows, ["mid"], "window_end", rule.window_ms, n_windows=F.count("*"))
    )
    intervals = alert_sessions.selectExpr(
        "mid",
        f"span_start - {rule.window_ms} AS start_ms",
        "span_end AS end_ms",
        "n_windows",
    )
    episodes = (
        _join_events_in_range(
            intervals, events.filter(IS_COUPON), "start_ms", "end_ms", rule
        )
        .groupBy(*intervals.columns, "uid")
        .agg(F.expr("count(DISTINCT msg_id) AS n_coupons"))
        .groupBy(*intervals.columns)
        .agg(
            F.expr("sum(n_coupons) AS n_coupons"),
            F.expr("sort_array(collect_list(uid)) AS uids"),
        )
    )
    timestamp_exprs = (
        "timestamp_millis(start_ms) AS episode_start",
        "timestamp_millis(end_ms) AS episode_end",
    )
    return episodes.selectExpr(
        "mid", *timestamp_exprs, "n_windows", "n_coupons", "uids"
    )


def sweep_rule_parameters(
    events: DataFrame,
    window_lengths_s: Sequence[int] = (30, 60, 300),
    thresholds: Sequence[int] = (2, 3, 4, 5),
) -> DataFrame:
    """Count flagged windows and devices per parameter combination. Windows slide by a tenth of their length."""
    param_cols = ["window_s", "min_accounts", "click_voids"]
    flagged_windows = (
        find_multi_account_windows(
            events,
            *(
                CouponRule(length, length // 10, min(thresholds))
                for length in window_lengths_s
            ),
        )
        .withColumn("window_s", F.expr(f"CAST(window_ms div {SECOND_MS} AS INT)"))
        .withColumn("min_accounts", F.explode(F.lit(list(thresholds))))
        .withColumn("click_voids", F.explode(F.lit([False, True])))
        .filter("n_accounts >= min_accounts AND NOT (click_voids AND clicked)")
    )
    values_sql = ", ".join(
        str(values) for values in product(window_lengths_s, thresholds, (False, True))
    )
    param_grid = events.sparkSession.sql(f"VALUES {values_sql}").toDF(*param_cols)
    return (
        union_all([flagged_windows.select(*param_cols, "mid"), param_grid])
        .groupBy(*param_cols)
        .agg(
            F.expr("count(mid) AS n_windows"),
            F.expr("count(DISTINCT mid) AS n_devices"),
        )
    )


def find_orders_after_alerts(
    events: DataFrame, orders: DataFrame, rule: CouponRule, within_ms: int = DAY_MS
) -> DataFrame:
    """Return orders placed at most ``within_ms`` after an alert involving their account.

    Each account's active alert count is a running sum that increments on an alert and decrements on
    its expiry, which avoids joining orders to alerts. ``orders`` is scanned twice.
    """
    alerts = materialize(build_minute_alerts(events, rule))
    alert_claims = _join_events_in_range(
        alerts,
        events.filter(IS_CLAIM),
        f"window_end - {rule.window_ms}",
        "window_end",
        rule,
    )
    account_alerts = alert_claims.groupBy(
        F.expr("uid AS user_id"), F.expr("window_end AS alert_ts")
    ).agg(F.expr("count(DISTINCT mid) AS n"), F.expr("min(mid) AS mid"))
    alert_deltas = account_alerts.selectExpr(
        "user_id",
        "struct(alert_ts, mid) AS alert",
        f"stack(2, alert_ts, n, alert_ts + {within_ms + 1}, -n) AS (created_ms, step)",
    )
    timeline = union_all([orders, alert_deltas]).withColumn(
        BLOCK_COLUMN, floor_to("created_ms", BLOCK_MS)
    )
    running_aggs = {
        "n_alerts": RunningAggregate(F.sum, "step"),
        "latest": RunningAggregate(F.max, "alert"),
    }
    with_alert_state = with_running_aggregates(
        timeline, ["user_id"], ["created_ms"], **running_aggs
    )
    return with_alert_state.filter("id IS NOT NULL AND n_alerts > 0").selectExpr(
        "id AS order_id",
        "user_id",
        "CAST(total_amount AS DOUBLE)",
        "n_alerts",
        "latest.*",
    )


def load_rule_events(archive: Archive) -> DataFrame:
    """Load and materialize the archive's coupon events and item clicks, so they are parsed only once."""
    events = with_arrival_millis(archive.good(EVENT, "uid", "evid")).filter(
        f"{IS_COUPON} OR {IS_CLICK}"
    )
    return materialize(
        events.select("msg_id", "mid", "uid", "evid", "ts", "arrived_ms")
    )


def coupon_alert_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each claim over its trailing five minutes to catch bursts that cross window boundaries."""
    return find_trailing_window_alerts(load_rule_events(Archive(spark, data_dir)))


def coupon_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping alert windows into episodes, so each can be reviewed as a single case."""
    return merge_alert_windows(load_rule_events(Archive(spark, data_dir)), LIVE_RULE)


def coupon_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the coupon rule across window lengths and thresholds for parameter tuning."""
    return sweep_rule_parameters(load_rule_events(Archive(spark, data_dir)))


def alerted_account_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders placed within a day after their account appeared in a coupon alert."""
    archive = Archive(spark, data_dir)
    orders = archive.latest(ORDER, "user_id", "total_amount").select(
        "id", "user_id", "total_amount", "created_ms"
    )
    return find_orders_after_alerts(
        load_rule_events(archive), materialize(orders), LIVE_RULE
    )
