"""Message history for arrival-time jobs, used to look up the messages that a batch can affect."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.frames import union_all
from tillstream.operators.joins import skew_join
from tillstream.sinks.tables import TimelineTable
from tillstream.sources.topics import IDENTITY_SCHEMA, Topic
from tillstream.streaming.job import Batch, TopicJob


class Journal:
    """An append-only, deduplicated log of the valid messages in ``topics``, organized by arrival time.

    There is no watermark. However late or out of order a message is delivered, the job can find those with
    nearby arrival times. Older messages are not read, so the cost of a batch is independent of history size.
    """

    def __init__(self, job: TopicJob, topics: Sequence[Topic], columns: str):
        self.topics = topics
        schema = f"topic string, {IDENTITY_SCHEMA}, {columns}"
        self.table = job.state(TimelineTable, "journal", schema, sort_by="arrived_us")

    def fresh(self, batch: Batch) -> DataFrame:
        """Return the batch's valid messages for the journal's topics, including redeliveries."""
        topic_names = [topic.name for topic in self.topics]
        return batch.rows.filter(
            F.isnull("reason") & F.col("topic").isin(topic_names)
        ).to(self.table.schema)

    def record(self, batch: Batch) -> None:
        """Deduplicate the batch against the journal and append the new messages in the background."""
        ranges = batch.ranges(self.topics)
        message_key = F.struct("topic", "msg_id", "row_pos")
        incoming_df = self.fresh(batch)
        history_df = self.table.read_between(ranges, batch.id)
        # Semi join first: an anti join cannot broadcast its left side, so a few late rows would shuffle the journal.
        candidates = skew_join(
            history_df, incoming_df.select("msg_id").distinct(), ["msg_id"], "left_semi"
        )
        stored_keys = candidates.select(message_key.alias("stored"))
        new_df = incoming_df.distinct().join(
            stored_keys, message_key == F.col("stored"), "left_anti"
        )
        batch.alongside(
            partial(
                self.table.append_between,
                first=ranges[0].first_us,
                last=ranges[-1].last_us,
            ),
            new_df,
        )

    def around(self, batch: Batch, ranges: Sequence[tuple[int, int]]) -> DataFrame:
        """Union the batch's messages with earlier ones that arrived in ``ranges``. May contain duplicates."""
        return union_all([self.fresh(batch), self.table.read_between(ranges, batch.id)])
