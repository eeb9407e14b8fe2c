"""Run the shop's streaming jobs, reports and dashboard queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tillstream.catalog import jobs, reports
from tillstream.files import HadoopPath
from tillstream.functions.times import SLOT_S
from tillstream.plans.dashboard import METRICS
from tillstream.session import build_session
from tillstream.sources.archive import Archive
from tillstream.sources.brokers import Broker, Feed, FolderBroker, KafkaBroker
from tillstream.sources.replay import replay
from tillstream.sources.topics import CHANGE, TOPICS, Topic
from tillstream.streaming.changes import RouterJob
from tillstream.streaming.dashboard import REFRESH_S, Dashboard, generate_ticks
from tillstream.streaming.job import await_all
from tillstream.streaming.repairs import send_repairs
from tillstream.streaming.tail import tail
from tillstream.streaming.warehouse import Warehouse


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one streaming job from its last checkpoint."""
    job_cls = jobs()[args.job]
    job = job_cls(spark, args.store, **_parse_options(job_cls, args.set))
    if args.show:
        job.show_batches()
    await_all([job.start(_create_feed(spark, args), args.once)])


def run_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the five core jobs and the dashboard counters together from their last checkpoints."""
    warehouse = Warehouse(spark, args.store, args.time_zone, counters=True)
    warehouse.run(_create_feed(spark, args), args.once)
    _print_json(_collect_records(warehouse.report().orderBy("job")))


def route_to_kafka(spark: SparkSession, args: argparse.Namespace) -> None:
    """Route CDC entries to Kafka topics, reading from an archive if given or from Kafka's change topic."""
    router = RouterJob(spark, args.store, _create_broker(spark, args))
    await_all([router.start(_create_feed(spark, args), args.once)])


def repair_messages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send an archive's repaired payloads to a store's jobs, which process them in their next batch."""
    sent_df = send_repairs(
        Archive(spark, _require_folder(spark, args.archive)).payload_repairs(),
        _require_folder(spark, args.store),
    )
    _print_json(dict(sent_df.groupBy("topic").count().collect()))


def run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report over a full archive, and write the result or show its first rows."""
    report = reports()[args.report]
    result_df = report(
        spark, _require_folder(spark, args.archive), **_parse_options(report, args.set)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def show_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a day's active devices, new devices and order amount."""
    _print_json(
        _collect_records(
            _create_dashboard(spark, args).totals(_resolve_day(args)).drop("dt")
        )
    )


def show_hours(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a metric's hourly values for a day and the previous day."""
    hourly_rows = _collect_records(
        _create_dashboard(spark, args)
        .hours(_resolve_day(args), args.metric)
        .orderBy("hr")
    )
    _print_json(
        {
            series: {row["hr"]: row[series] for row in hourly_rows}
            for series in ("yesterday", "today")
        }
    )


def show_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search a day's sales by keyword and print the hit count, buyer demographics and one page of results."""
    dashboard = _create_dashboard(spark, args)
    result = dashboard.search(
        _resolve_day(args), args.keyword, args.page, args.page_size, args.user_level
    )
    _print_json(
        {**_collect_records(result.summary)[0], "detail": _collect_records(result.page)}
    )


def watch_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store and print a snapshot of a day's totals and hourly series every five seconds."""
    dashboard = _create_dashboard(spark, args)
    for _ in generate_ticks(REFRESH_S):
        _print_json(
            _collect_records(
                dashboard.store_snapshot(dashboard.figures(_resolve_day(args)))
            )
        )
        if args.once:
            return


def tail_topics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tail live topics, showing the first parsed rows of each new batch."""
    if CHANGE.name in args.topic:
        raise SystemExit("to watch the change topic, use: run change_ingest_job --show")
    await_all([tail(_create_broker(spark, args), _select_topics(args))])


def replay_topics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay archived topics to a new broker in arrival order, one chunk every three seconds."""
    chunks = replay(
        Archive(spark, _require_folder(spark, args.archive)),
        _select_topics(args),
        _create_broker(spark, args),
        args.pieces,
    )
    for _, chunk_index in zip(generate_ticks(SLOT_S), chunks):
        print(f"sent piece {chunk_index + 1} of {args.pieces}", flush=True)


def compact_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a stopped job's tables and list the obsolete directories that can be deleted."""
    job = jobs()[args.job](spark, _require_folder(spark, args.store))
    job.compact()
    _print_json(sorted(part.path for table in job.tables for part in table.obsolete()))


def _require_folder(spark: SparkSession, path: str) -> str:
    if not HadoopPath(spark, path).exists():
        raise SystemExit(f"no such folder: {path}")
    return path


def _create_dashboard(spark: SparkSession, args: argparse.Namespace) -> Dashboard:
    return Dashboard(spark, _require_folder(spark, args.store))


def _select_topics(args: argparse.Namespace) -> list[Topic]:
    return [topic for topic in (*TOPICS, CHANGE) if topic.name in args.topic]


def _create_broker(spark: SparkSession, args: argparse.Namespace) -> Broker:
    if args.kafka:
        return KafkaBroker(spark, args.kafka, dict(args.kafka_topic), dict(args.option))
    return FolderBroker(spark, args.topics)


def _create_feed(spark: SparkSession, args: argparse.Namespace) -> Feed:
    return (
        Archive(spark, _require_folder(spark, args.archive), dict(args.option))
        if args.archive
        else _create_broker(spark, args)
    )


def _parse_options(
    target: Callable, overrides: Sequence[tuple[str, str]]
) -> dict[str, float | str]:
    """Parse ``--set`` values into keyword arguments for the optional numeric and string parameters of ``target``."""
    types = {"int": int, "float": float, "str": str, "str | None": str}
    optional_params = [
        param
        for param in inspect.signature(target).parameters.values()
        if param.default is not param.empty
    ]
    converters = {
        param.name: types[param.annotation]
        for param in optional_params
        if param.annotation in types
    }
    if unknown := dict(overrides).keys() - converters.keys():
        raise SystemExit(
            f"cannot set {', '.join(sorted(unknown))}; the options are: {', '.join(converters) or 'none'}"
        )
    return {name: converters[name](value) for name, value in overrides}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def day(text: str) -> str:
    """Validate ``--day`` before Spark starts. Argparse includes this function's name in its error message."""
    return date.fromisoformat(text).isoformat()


def _resolve_day(args: argparse.Namespace) -> str:
    return args.day or datetime.now(ZoneInfo(args.time_zone)).date().isoformat()


def _collect_records(df: DataFrame) -> list[dict]:
    """Collect rows to the driver as dicts. The query must bound the result size."""
    return [row.asDict(recursive=True) for row in df.collect()]


def _print_json(value: object) -> None:
    print(json.dumps(value, ensure_ascii=False), flush=True)


def _format_descriptions(members: dict[str, Callable]) -> str:
    return "\n".join(
        f"  {name}\n      {member.__doc__.splitlines()[0]}"
        for name, member in sorted(members.items())
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand stores its handler as ``action``."""
    repeatable = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }
    arg_specs = {
        "job": {"choices": jobs(), "metavar": "JOB"},
        "report": {"choices": reports(), "metavar": "REPORT"},
        "metric": {"choices": METRICS},
        "topic": {"choices": [topic.name for topic in (*TOPICS, CHANGE)], "nargs": "+"},
        "keyword": {"nargs": "?"},
        "--store": {
            "required": True,
            "help": "folder of the jobs' tables and checkpoints",
        },
        "--archive": {"help": "folder of Parquet input tables"},
        "--topics": {"help": "folder that stands in for Kafka"},
        "--kafka": {"metavar": "SERVERS", "help": "Kafka bootstrap servers"},
        "--kafka-topic": {
            **repeatable,
            "help": "a topic's name on the Kafka cluster, such as order=shop.orders",
        },
        "--option": {
            **repeatable,
            "help": "an option of the Kafka or file connector, such as startingOffsets=latest",
        },
        "--show": {
            "action": "store_true",
            "help": "print the first rows that each batch stores",
        },
        "--pieces": {"type": int, "default": 100},
        "--once": {"action": "store_true", "help": "process what is there and stop"},
        "--set": {**repeatable, "help": "a parameter, such as window_s=300"},
        "--output": {"help": "new folder to write Parquet files to"},
        "--day": {"type": day, "help": "yyyy-MM-dd; today by default"},
        "--time-zone": {
            "default": "UTC",
            "help": "the zone of the store's days and hours, such as Asia/Shanghai",
        },
        "--page": {"type": int, "default": 1},
        "--page-size": {"type": int, "default": 10},
        "--user-level": {},
    }
    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        *arg_names: str | tuple[str, ...],
        epilog: str | None = None,
    ) -> None:
        """Add a subcommand. A tuple of argument names forms a required, mutually exclusive group."""
        help_kwargs = {
            "help": handler.__doc__,
            "description": handler.__doc__,
            "epilog": epilog,
        }
        subparser = subparsers.add_parser(
            name, formatter_class=argparse.RawDescriptionHelpFormatter, **help_kwargs
        )
        subparser.set_defaults(action=handler)
        for item in arg_names:
            if isinstance(item, str):
                subparser.add_argument(item, **arg_specs[item])
                continue
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for flag in item:
                exclusive_group.add_argument(flag, **arg_specs[flag])

    broker_args = ("--topics", "--kafka")
    kafka_args = ("--kafka-topic", "--option")
    feed_args = ("--archive", *broker_args)
    query_args = ("--store", "--day", "--time-zone")
    add_command(
        "run",
        run_job,
        "job",
        "--store",
        feed_args,
        *kafka_args,
        "--once",
        "--show",
        "--set",
        epilog=_format_descriptions(jobs()),
    )
    add_command(
        "run-all",
        run_warehouse,
        "--store",
        feed_args,
        *kafka_args,
        "--once",
        "--time-zone",
    )
    add_command(
        "route",
        route_to_kafka,
        "--store",
        "--archive",
        ("--kafka",),
        *kafka_args,
        "--once",
    )
    add_command("repair", repair_messages, "--store", ("--archive",))
    add_command(
        "report",
        run_report,
        "report",
        ("--archive",),
        "--output",
        "--set",
        epilog=_format_descriptions(reports()),
    )
    add_command("totals", show_totals, *query_args)
    add_command("hours", show_hours, "metric", *query_args)
    add_command(
        "search",
        show_search,
        "keyword",
        *query_args,
        "--page",
        "--page-size",
        "--user-level",
    )
    add_command("watch", watch_dashboard, *query_args, "--once")
    add_command("tail", tail_topics, "topic", broker_args, *kafka_args)
    add_command(
        "replay",
        replay_topics,
        "topic",
        ("--archive",),
        broker_args,
        *kafka_args,
        "--pieces",
    )
    add_command("compact", compact_job, "job", "--store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    args.action(
        SparkSession.getActiveSession() or build_session(f"tillstream {args.command}"),
        args,
    )
