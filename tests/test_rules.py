"""Business rule tests for the core jobs, using small synthetic inputs and hand-computed results."""

from tests.support import (
    append_rows,
    assert_rows_equal,
    at,
    messages,
    epoch_millis_at,
    create_archive,
    create_temp_dir,
)
from tillstream.functions.times import parse_utc_micros
from tillstream.plans.coupons import CouponRule, find_flagged_windows
from tillstream.plans.search import compute_daily_shares
from tillstream.sinks.tables import MAX_POINT_LOOKUP_KEYS
from tillstream.sources.archive import Archive
from tillstream.streaming.alerts import (
    CouponAlertJob,
    DeviceTimeAlertJob,
    coupon_alert_job,
)
from tillstream.streaming.changes import propagate_changes_to_sales, cdc_route_job
from tillstream.streaming.devices import DailyActiveJob, dau_job
from tillstream.streaming.documents import DocumentStoreJob
from tillstream.streaming.ingest import UserTableJob
from tillstream.streaming.orders import HourlyRevenueJob
from tillstream.streaming.sales import (
    ExtendingWaitJob,
    SalesJob,
    order_detail_buffer_join,
    sale_detail_job,
)
from tillstream.streaming.users import UserHistoryJob
from tillstream.streaming.visits import SessionJob
from tillstream.streaming.warehouse import warehouse_local_days


def log(mid, uid, seconds=0, evid="coupon"):
    return {
        "mid": mid,
        "uid": uid,
        "ts": epoch_millis_at(seconds),
        "evid": evid,
        "itemid": "i",
    }


def order(order_id, **fields):
    return {"id": order_id, "create_time": "2024-03-12 12:00:00", **fields}


def line(line_id, order_id):
    return {"id": line_id, "order_id": order_id}


def run_in_batches(job, *batches):
    """Run ``job`` on each batch of input tables in order, yielding its result after each batch."""
    archive_dir = create_archive(job.spark)
    for batch_id, tables in enumerate(batches):
        append_rows(
            archive_dir,
            **{
                name: messages(*records, first_id=1000 * batch_id)
                for name, records in tables.items()
            },
        )
        job.catch_up(Archive(job.spark, archive_dir))
        yield job.result()


def test_dau_keeps_first_arriving_launch_per_device_and_day(spark):
    startups = messages(
        (0, log("least ts", "x", 3)),
        (1, log("least ts", "y", 1)),
        (3, log("least ts", "next slot", -60)),
        (0, log("tie", None)),
        (0, log("tie", "9")),
        (0, log("tie", "10")),
        (43_260, log("midnight", "after", 43_260)),
        (50_000, log("midnight", "late", 43_140)),
    )
    assert_rows_equal(
        dau_job(spark, create_archive(spark, startup_topic=startups)).select(
            "mid", "uid", "log_date", "log_hour"
        ),
        [
            ("least ts", "y", "2024-03-12", "12"),
            ("tie", "10", "2024-03-12", "12"),
            ("midnight", "after", "2024-03-13", "00"),
            ("midnight", "late", "2024-03-12", "23"),
        ],
    )


def test_three_accounts_without_click_raise_one_alert_per_minute(spark):
    uids_by_device = {
        "abuser": "abc",
        "browser": "abc",
        "couple": "aba",
        "guest": ["a", "b", None],
    }
    claims = [
        (second, log(mid, uid))
        for mid, uids in uids_by_device.items()
        for second, uid in enumerate(uids)
    ]
    events = messages(
        *claims,
        (1, log("browser", "a", evid="clickItem")),
        (1, log("abuser", "z", evid="search")),
    )
    minute = epoch_millis_at(0) // 60_000
    evids = ["coupon", "coupon", "search", "coupon"]
    assert_rows_equal(
        coupon_alert_job(spark, create_archive(spark, event_topic=events)),
        [
            (
                "abuser",
                minute,
                f"abuser{minute}",
                ["a", "b", "c"],
                ["i"],
                evids,
                epoch_millis_at(30),
            )
        ],
    )


def test_windows_are_slide_aligned_and_end_exclusive(spark):
    spans = {
        "inside": (0, 29_999),
        "at the end": (0, 30_000),
        "off the grid": (2000, 30_000),
    }
    claims = [
        (mid, f"u{time}", "coupon", time)
        for mid, times in spans.items()
        for time in times
    ]
    events_df = spark.createDataFrame(
        claims, "mid string, uid string, evid string, arrived_ms bigint"
    )
    assert_rows_equal(
        find_flagged_windows(events_df, CouponRule(min_accounts=2)),
        [("inside", 30_000)],
    )


def test_window_length_is_configurable(spark):
    archive_dir = create_archive(
        spark,
        event_topic=messages(
            (0, log("m", "a")), (50, log("m", "b")), (99, log("m", "c"))
        ),
    )
    assert_rows_equal(
        coupon_alert_job(spark, archive_dir, window_s=100).select("uids", "ts"),
        [(["a", "b", "c"], epoch_millis_at(100))],
    )


def test_click_in_next_batch_retracts_open_alert(spark):
    claims = [(0, log("m", uid)) for uid in "abc"]
    click = [(1, log("m", "a", evid="clickItem"))]
    results = run_in_batches(
        CouponAlertJob(spark, create_temp_dir(spark)),
        {"event_topic": claims},
        {"event_topic": click},
    )
    assert [alerts_df.count() for alerts_df in results] == [1, 0]


def test_click_arriving_days_late_retracts_alerts_by_event_time(spark):
    claims = [(0, log("m", uid)) for uid in "abc"]
    click = [(250_000, log("m", "a", 60, "clickItem"))]
    results = run_in_batches(
        DeviceTimeAlertJob(spark, create_temp_dir(spark)),
        {"event_topic": claims},
        {"event_topic": click},
    )
    assert [alerts_df.count() for alerts_df in results] == [10, 2]


def test_order_line_joins_order_within_30_seconds(spark):
    gaps = {
        "too early": -31,
        "early": -30,
        "together": 0,
        "late": 30,
        "too late": 30.001,
    }
    archive_dir = create_archive(
        spark,
        order_topic=messages((0, order("o", user_id="u")), (0, order("no lines"))),
        detail_topic=messages(
            *((gap, line(name, "o")) for name, gap in gaps.items()),
            (0, line("stray", "none")),
        )
        * 2,
        user_topic=messages(
            (10, {"id": "u", "gender": "F"}),
            (30, {"id": "u", "gender": "M", "birthday": "1990-01-01"}),
            (31, {"id": "u", "gender": "X"}),
        ),
    )
    assert_rows_equal(
        sale_detail_job(spark, archive_dir).select(
            "order_detail_id", "user_gender", "user_age"
        ),
        [("early", None, 0), ("together", None, 0), ("late", "M", 34)],
    )


def test_expired_messages_are_evicted_from_working_set_while_topic_is_idle(spark):
    job = SalesJob(spark, create_temp_dir(spark))
    working_sets = []
    original_around = job.journal.around
    job.journal.around = lambda *args: working_sets.append(
        {row.id for row in original_around(*args).collect()}
    ) or original_around(*args)
    list(
        run_in_batches(
            job, *({"order_topic": [(now, order(now))]} for now in (1, 20, 600))
        )
    )
    assert working_sets == [{"1"}, {"1", "20"}, {"600"}]


def test_late_order_line_merges_two_long_buffer_sessions(spark):
    buffered_lines = [
        (time, line(time, "o")) for time in range(-900, 0, 30) if time != -450
    ]
    first_batch = {"order_topic": [(0, order("o"))], "detail_topic": buffered_lines}
    results = run_in_batches(
        ExtendingWaitJob(spark, create_temp_dir(spark)),
        first_batch,
        {"detail_topic": [(-450, line(-450, "o"))]},
    )
    assert [matched_df.count() for matched_df in results] == [14, 30]


def test_batch_over_point_lookup_limit_does_not_overwrite_stored_launches(spark):
    device_ids = range(MAX_POINT_LOOKUP_KEYS + 1)
    batches = (
        {"startup_topic": [(now, log(mid, f"at {now}")) for mid in device_ids]}
        for now in (0, 60)
    )
    _, dau_df = run_in_batches(DailyActiveJob(spark, create_temp_dir(spark)), *batches)
    assert_rows_equal(dau_df.groupBy("uid").count(), [("at 0", len(device_ids))])


def test_local_days_handle_dst_transitions(spark):
    times = [
        "2024-03-10 04:59",
        "2024-03-10 06:59",
        "2024-03-10 07:00",
        "2024-11-03 05:30",
        "2024-11-03 06:30",
    ]
    launches = messages(
        *((0, {"mid": time, "ts": parse_utc_micros(time) // 1000}) for time in times)
    )
    days = warehouse_local_days(
        spark, create_archive(spark, startup_topic=launches)
    ).collect()
    hourly_dau = {
        day.local_date: {hour: n for hour, n in enumerate(day.dau_by_hour) if n}
        for day in days
    }
    assert hourly_dau == {
        "2024-03-09": {23: 1},
        "2024-03-10": {1: 1, 3: 1},
        "2024-11-03": {1: 2},
    }


def test_each_buffered_order_line_extends_buffer_ttl(spark):
    times = {
        "discarded": -121,
        "kept": -90,
        "bridge": -60,
        "last": -30,
        "same time": 0,
        "after": 30,
        "too late": 31,
    }
    details = messages(*((time, line(name, "o")) for name, time in times.items()))
    archive_dir = create_archive(
        spark, order_topic=messages((0, order("o"))), detail_topic=details
    )
    assert_rows_equal(
        order_detail_buffer_join(spark, archive_dir).select(
            "order_detail_id", "match_kind", "matched_at"
        ),
        [(name, "detail_first", at(0)) for name in ("kept", "bridge", "last")]
        + [("same time", "order_first", at(0)), ("after", "order_first", at(30))],
    )


def test_updated_order_is_removed_from_previous_hour(spark):
    original = order("o", total_amount="5")
    updated = order("o", total_amount=7.5, create_time="2024-03-11 09:00:00")
    job = HourlyRevenueJob(spark, create_temp_dir(spark))
    *_, hourly_df = run_in_batches(
        job,
        {"order_topic": [(0, original)]},
        {"order_topic": [(9, updated), (10, {"id": "o"})]},
    )
    assert_rows_equal(hourly_df, [("2024-03-11", "09", 1, 7.5)])
    assert_rows_equal(
        job.quarantine.read().select("msg_id", "reason"), [(1001, "bad_time")]
    )


def test_out_of_order_user_message_is_inserted_into_history(spark):
    job = UserHistoryJob(spark, create_temp_dir(spark))
    first, late, last = (
        (time, {"id": "u", "user_level": level})
        for time, level in ((0, 1), (10, 2), (20, 1))
    )
    *_, history_df = run_in_batches(
        job, {"user_topic": [first, last]}, {"user_topic": [late]}
    )
    assert_rows_equal(
        history_df.select("version_no", "user_level", "valid_from", "valid_to"),
        [(1, "1", at(0), at(10)), (2, "2", at(10), at(20)), (3, "1", at(20), None)],
    )
    assert_rows_equal(job.as_of("2024-03-12 12:00:10").select("user_level"), [("2",)])


def test_late_event_merges_two_sessions(spark):
    initial_events = [(0, log("m", "a", 0)), (3600, log("m", "a", 3600))]
    late_events = [(90_000, log("m", "b", 1800))]
    initial_df, merged_df = run_in_batches(
        SessionJob(spark, create_temp_dir(spark)),
        {"event_topic": initial_events},
        {"event_topic": late_events},
    )
    assert initial_df.count() == 2
    assert_rows_equal(
        merged_df, [("m", epoch_millis_at(0), epoch_millis_at(3600), 3, 0, 3, 2)]
    )


def test_session_can_span_multiple_days(spark):
    events = [(second, log("kiosk", "a", second)) for second in range(0, 300_001, 1500)]
    batches = {"event_topic": events[:-1]}, {"event_topic": events[-1:]}
    *_, sessions_df = run_in_batches(
        SessionJob(spark, create_temp_dir(spark)), *batches
    )
    assert_rows_equal(
        sessions_df,
        [("kiosk", epoch_millis_at(0), epoch_millis_at(300_000), 201, 0, 201, 1)],
    )


def test_document_job_reports_every_batch_and_skips_empty_writes(spark):
    job = DocumentStoreJob(spark, create_temp_dir(spark))
    documents = [
        (0, {"id": "a"}),
        (1, {"id": "a", "order_price": "n/a"}),
        (2, {}),
        (3, {}),
        (4, "[]"),
    ]
    *_, stored_df = run_in_batches(
        job, {"detail_topic": documents}, {"detail_topic": []}
    )
    assert_rows_equal(
        stored_df.select("msg_id", "source_id"), [(0, "a"), (2, None), (3, None)]
    )
    assert_rows_equal(
        job.refusals.read().select("msg_id", "reason"),
        [(1, "bad_price"), (4, "not_object")],
    )
    assert_rows_equal(job.reports.read(), [(0, 3, 2), (1, 0, 0)])
    assert len(job.documents.parts()) == 1


def change(entry_id, table, operation, entry_type="ROWDATA", **columns):
    return (
        entry_id,
        at(0),
        entry_type,
        table,
        operation,
        [(None, [("id", str(entry_id)), *columns.items()])],
    )


def test_only_inserts_and_user_updates_are_routed(spark):
    entries = [
        change(1, "order_info", "INSERT", note=None),
        change(2, "order_detail", "INSERT"),
        change(3, "user_info", "UPDATE"),
        change(4, "order_info", "UPDATE"),
        change(5, "user_info", "DELETE"),
        change(6, "ORDER_INFO", "INSERT"),
        change(7, "order_info", "INSERT", "HEARTBEAT"),
    ]
    assert_rows_equal(
        cdc_route_job(spark, create_archive(spark, cdc_entries=entries)).select(
            "topic", "payload"
        ),
        [
            ("order", '{"id":"1","note":""}'),
            ("detail", '{"id":"2"}'),
            ("user", '{"id":"3"}'),
        ],
    )


def test_routed_users_are_merged_into_user_table(spark):
    users = messages(
        (0, {"id": 1, "gender": "F"}),
        (0, {"id": 2, "gender": "F"}),
        (1, {"id": 3, "gender": "F"}),
    )
    entries = [
        change(user_id, "user_info", "UPDATE", gender="M") for user_id in (2, 3, 4)
    ]
    store_dir = create_temp_dir(spark)
    propagate_changes_to_sales(
        Archive(spark, create_archive(spark, user_topic=users, cdc_entries=entries)),
        store_dir,
    )
    merged_df = UserTableJob(spark, store_dir).result().select("id", "gender")
    assert_rows_equal(merged_df, [("1", "F"), ("2", "M"), ("3", "F"), ("4", "M")])


def test_shares_round_half_up_and_remainders_round_to_integers(spark):
    thirds = [
        ("thirds", "1", "M", 20),
        ("thirds", "1", "m", 30),
        ("thirds", "1", None, 31),
    ]
    sixteenths = [("sixteenths", "1", "M", 19)] + [("sixteenths", "1", "F", 31)] * 15
    sales_df = spark.createDataFrame(
        thirds + sixteenths,
        "dt string, user_level string, user_gender string, user_age int",
    )
    assert_rows_equal(
        compute_daily_shares(sales_df).select(
            "dt", "male", "female", "under_20", "over_30", "from_20_to_30"
        ),
        [
            ("thirds", 33.3, 67.0, 0.0, 33.3, 67.0),
            ("sixteenths", 6.3, 94.0, 6.3, 93.8, 0.0),
        ],
    )
