"""Test the CLI end to end, from loading a store to querying the dashboard."""

import json
from pathlib import Path

import pytest

from tests.support import at, messages, epoch_millis_at, create_archive, create_temp_dir
from tillstream.catalog import jobs, reports
from tillstream.cli import main

pytestmark = pytest.mark.alone


@pytest.fixture(scope="module")
def archive(spark):
    order = {
        "id": "o",
        "user_id": "u",
        "create_time": "2024-03-12 12:00:00",
        "total_amount": "12.50",
    }
    sku_names = ["Phone case", "Smart Phone", "Tent"]
    return create_archive(
        spark,
        startup_topic=messages(
            *(
                (seconds, {"mid": "m", "ts": epoch_millis_at(seconds)})
                for seconds in (-86_400, 3600)
            )
        ),
        order_topic=messages((0, order)),
        detail_topic=messages(
            *(
                (1, {"id": name, "order_id": "o", "sku_name": name})
                for name in sku_names
            )
        ),
        user_topic=messages((0, {"id": "u", "gender": "M", "birthday": "1980-01-01"})),
    )


def test_dashboard_commands_query_stored_job_output(spark, archive, capsys):
    store_dir = create_temp_dir(spark)

    def run_cli(*args):
        main([*args, "--store", store_dir])
        return json.loads(capsys.readouterr().out)

    run_summary = run_cli("run-all", "--archive", archive, "--once")
    assert [job["n_rows"] for job in run_summary] == [0, 2, 1, 3, 1]

    day_args = ("--day", "2024-03-12")
    assert {row["id"]: row["value"] for row in run_cli("totals", *day_args)} == {
        "dau": 1,
        "new_mid": 0,
        "order_amount": 12.5,
    }
    hourly_dau = run_cli("hours", "dau", *day_args)
    assert (
        hourly_dau["today"]["13"],
        hourly_dau["yesterday"]["12"],
        len(hourly_dau["today"]),
    ) == (1, 1, 24)
    search_result = run_cli(
        "search", "smart phone", "--page", "2", "--page-size", "1", *day_args
    )
    assert (
        search_result["total"],
        [sale["sku_name"] for sale in search_result["detail"]],
    ) == (2, ["Phone case"])
    assert search_result["stat"][0]["options"] == [
        {"name": "male", "value": 100},
        {"name": "female", "value": 0},
    ]
    assert run_cli("compact", "dau_job") == []


def test_runs_single_job_on_replayed_topics(spark, archive, capsys):
    topics_dir = create_temp_dir(spark)
    store_dir = create_temp_dir(spark)
    main(
        [
            "replay",
            "user",
            "--archive",
            archive,
            "--topics",
            topics_dir,
            "--pieces",
            "1",
        ]
    )
    main(
        [
            "run",
            "user_dim_job",
            "--topics",
            topics_dir,
            "--store",
            store_dir,
            "--once",
            "--show",
        ]
    )
    assert "1980-01-01" in capsys.readouterr().out
    assert [user.id for user in spark.read.parquet(f"{store_dir}/users").collect()] == [
        "u"
    ]


def test_repair_is_applied_in_next_batch(spark, capsys):
    # The first payload is intentionally truncated.
    archive_dir = create_archive(
        spark,
        user_topic=messages((0, '{"id":')),
        payload_repairs=[(1, "user", 0, '{"id":"u"}')],
    )
    store_dir = create_temp_dir(spark)
    for command in (
        ["run", "user_dim_job", "--once"],
        ["repair"],
        ["run", "user_dim_job", "--once"],
    ):
        main([*command, "--archive", archive_dir, "--store", store_dir])
    assert json.loads(capsys.readouterr().out) == {"user": 1}
    assert [
        user.id for user in jobs()["user_dim_job"](spark, store_dir).result().collect()
    ] == ["u"]


def test_router_runs_on_replayed_cdc_topic(spark):
    archive_dir = create_archive(
        spark,
        cdc_entries=[
            (1, at(0), "ROWDATA", "user_info", "INSERT", [([], [("id", "u")])])
        ],
    )
    topics_dir = create_temp_dir(spark)
    store_dir = create_temp_dir(spark)
    main(
        [
            "replay",
            "change",
            "--archive",
            archive_dir,
            "--topics",
            topics_dir,
            "--pieces",
            "1",
        ]
    )
    main(
        ["run", "cdc_route_job", "--topics", topics_dir, "--store", store_dir, "--once"]
    )
    assert [
        message.payload
        for message in jobs()["cdc_route_job"](spark, store_dir).result().collect()
    ] == ['{"id":"u"}']


def test_report_accepts_parameters_and_writes_parquet(spark, archive):
    output_path = f"{create_temp_dir(spark)}/report"
    main(
        [
            "report",
            "dau_unseen_increment",
            "--archive",
            archive,
            "--set",
            "cutoff=2024-01-01",
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 2


@pytest.mark.parametrize(
    "page, names", [("reports.md", reports()), ("store.md", jobs())]
)
def test_docs_list_all_reports_and_jobs(page, names):
    text = (Path(__file__).parents[1] / "docs" / page).read_text(encoding="utf-8")
    assert [name for name in names if f"`{name}`" not in text] == []


def test_missing_store_exits_with_error(spark):
    with pytest.raises(SystemExit, match="no such folder"):
        main(["totals", "--store", f"{create_temp_dir(spark)}/missing"])


@pytest.mark.parametrize(
    "job, known",
    [("coupon_alert_job", "window_s"), ("sale_detail_job", "wait_s, time_zone")],
)
def test_unknown_parameter_error_lists_valid_parameters(spark, archive, job, known):
    with pytest.raises(SystemExit, match=known):
        main(
            [
                "run",
                job,
                "--archive",
                archive,
                "--store",
                create_temp_dir(spark),
                "--set",
                "length=5",
            ]
        )
