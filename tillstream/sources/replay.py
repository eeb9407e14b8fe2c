"""Replay archived topics to a broker in batches, in arrival order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.frames import union_all
from tillstream.scratch import create_scratch_dir
from tillstream.sources.archive import Archive
from tillstream.sources.brokers import MESSAGES_PER_FILE, Broker
from tillstream.sources.topics import Topic


def split_by_arrival(
    messages_df: DataFrame, pieces: int | Sequence[int]
) -> Iterator[DataFrame]:
    """Split messages into batches by arrival time.

    ``pieces`` is either a number of roughly equal batches or a sequence of boundaries in epoch microseconds.
    Messages are read once and staged in one directory per batch. Equal batches need an extra scan of the arrival times.
    """
    spark = messages_df.sparkSession
    arrived_us = F.unix_micros("arrived_at")
    boundaries = pieces
    if isinstance(pieces, int):
        quantiles = [batch_id / pieces for batch_id in range(pieces)]
        _, *boundaries = (
            messages_df.select(
                F.percentile_approx(arrived_us, quantiles, 1000)
            ).first()[0]
            or [0] * pieces
        )
    preceding_boundaries = F.filter(
        F.lit(list(boundaries)).cast("array<bigint>"),
        lambda boundary: boundary <= arrived_us,
    )
    batched_df = messages_df.withColumn("piece", F.size(preceding_boundaries))
    staging_path = f"{create_scratch_dir(spark, 'replay')}/pieces"
    writer = batched_df.hint("rebalance", "piece").write
    writer.option("maxRecordsPerFile", MESSAGES_PER_FILE).parquet(
        staging_path, partitionBy="piece"
    )
    staged_df = spark.read.schema(batched_df.schema).parquet(staging_path)
    for batch_id in range(len(boundaries) + 1):
        yield staged_df.filter(f"piece = {batch_id}").drop("piece")


def replay(
    archive: Archive,
    topics: Sequence[Topic],
    broker: Broker,
    pieces: int | Sequence[int],
) -> Iterator[int]:
    """Publish ``topics`` in the batches defined by ``pieces``, yielding each batch ID once it is published."""
    messages_df = union_all(
        archive.table(topic).withColumn("topic", F.lit(topic.name)) for topic in topics
    )
    for batch_id, batch_df in enumerate(split_by_arrival(messages_df, pieces)):
        broker.publish(batch_df, batch_id)
        yield batch_id
