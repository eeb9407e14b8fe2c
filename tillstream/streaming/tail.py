"""Tail live topics by showing the first parsed rows of every micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.frames import union_all
from tillstream.operators.ranking import top_per_key
from tillstream.scratch import create_scratch_dir
from tillstream.sinks.tables import AppendTable
from tillstream.sources.archive import Archive
from tillstream.sources.brokers import Broker, FolderBroker
from tillstream.sources.replay import replay
from tillstream.sources.topics import TOPICS, Topic, parse_messages
from tillstream.streaming.job import Batch, build_batch_writer, stopping

_TAIL_SCHEMA = "batch_id bigint, topic string, row_no int, msg_id bigint, arrived_at timestamp_ltz, reason string, fields string"


def print_rows(rows: DataFrame, batch_id: int) -> None:
    """Print a batch's first rows to the console."""
    print(f"Batch {batch_id}")
    rows.drop("batch_id").orderBy("topic", "row_no").show(n=1000, truncate=False)


def _format_for_display(messages: DataFrame, topic: Topic) -> DataFrame:
    fields = ", ".join("log_type" if name == "type" else name for name in topic.members)
    parsed_df = parse_messages(messages.filter(F.col("topic") == topic.name), topic)
    display_df = parsed_df.withColumn("fields", F.expr(f"to_json(struct({fields}))"))
    return display_df.select(
        "topic", "row_no", "msg_id", "arrived_at", "reason", "fields"
    )


def tail(
    broker: Broker,
    topics: Sequence[Topic],
    show_fn: Callable[[DataFrame, int], None] = print_rows,
    n_rows: int = 10,
) -> StreamingQuery:
    """Subscribe to ``topics`` from the latest offsets and pass each batch's first rows per topic to ``show_fn``.

    Each row has its typed ``fields`` as JSON, and a ``reason`` if the message is invalid. Only the
    displayed rows are parsed.
    """

    def preview_batch(rows: DataFrame, batch_id: int) -> None:
        with Batch(rows, batch_id) as batch:
            head_df = batch.compute(
                top_per_key(
                    rows,
                    ["topic"],
                    ["arrived_at", "msg_id", "row_pos"],
                    n_rows,
                    "row_no",
                )
            )
            display_df = union_all(
                _format_for_display(head_df, topic) for topic in topics
            )
            show_fn(display_df.withColumn("batch_id", F.lit(batch_id)), batch_id)

    messages = union_all(
        broker.stream_from_latest(topic).withColumn("topic", F.lit(topic.name))
        for topic in topics
    )
    return build_batch_writer(messages, preview_batch).start(
        checkpointLocation=create_scratch_dir(messages.sparkSession, "tail")
    )


def topic_tail_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tail output from subscribing to all five topics halfway through an archive replay."""
    scratch_dir = create_scratch_dir(spark, "live_topics")
    broker = FolderBroker(spark, f"{scratch_dir}/topics")
    sink = AppendTable(spark, f"{scratch_dir}/shown", _TAIL_SCHEMA)
    replay_steps = replay(Archive(spark, data_dir), TOPICS, broker, pieces=2)
    next(replay_steps)
    with stopping([tail(broker, TOPICS, sink.append)]) as (query,):
        for _ in replay_steps:
            query.processAllAvailable()
    return sink.read()
