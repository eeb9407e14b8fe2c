"""User attribute history (SCD Type 2) for point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import BLOCK_US, floor_to, parse_utc_micros
from tillstream.operators.frames import string_columns_ddl, union_all
from tillstream.operators.running import (
    BLOCK_COLUMN,
    RunningAggregate,
    with_running_aggregates,
)
from tillstream.sinks.tables import AppendTable, KeyedTable
from tillstream.sources.topics import IDENTITY_SCHEMA, USER, position
from tillstream.streaming.job import Batch, TopicJob

_TRACKED_ATTRIBUTES = ("login_name", "user_level", "birthday", "gender")


def filter_attribute_changes(messages: DataFrame) -> DataFrame:
    """Return each user's first message and every later message that changes a tracked attribute."""
    timeline = messages.distinct().withColumns(
        {
            "attributes": F.struct(*_TRACKED_ATTRIBUTES),
            "place": F.struct("arrived_us", position()),
            BLOCK_COLUMN: floor_to("arrived_us", BLOCK_US),
        }
    )
    previous = RunningAggregate(F.max, "struct(place, attributes)", inclusive=False)
    with_previous = with_running_aggregates(
        timeline, ["id"], ["place"], previous=previous
    )
    return with_previous.filter("NOT previous.attributes <=> attributes").drop(
        "previous", "attributes"
    )


def build_user_versions(changes: DataFrame) -> DataFrame:
    """Add a per-user version number and validity interval to each change. ``changes`` is read twice."""
    return with_running_aggregates(
        changes.withColumn("valid_from", F.timestamp_micros("arrived_us")),
        ["id"],
        ["place"],
        version_no=RunningAggregate(F.sum, "1"),
        valid_to=RunningAggregate(F.min, "valid_from", ahead=True, inclusive=False),
    )


class UserHistoryJob(TopicJob):
    """Maintain an SCD Type 2 table of user versions and their validity intervals.

    Each batch recomputes the history of the users it contains and writes only the changed rows.
    This usually closes the current version and inserts a new one, but also orders late messages correctly.
    """

    name = "user_history_job"
    reads = {USER: USER.members}

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        messages_schema = f"{IDENTITY_SCHEMA}, {string_columns_ddl(*USER.members)}"
        self.messages = self.state(
            AppendTable, "messages", messages_schema, sort_by="id"
        )
        validity_ddl = "valid_from timestamp_ltz, valid_to timestamp_ltz"
        history_schema = f"id string, version_no int, {string_columns_ddl(*_TRACKED_ATTRIBUTES)}, {validity_ddl}"
        self.history = self.table(
            KeyedTable,
            "user_history",
            history_schema,
            key=["id", "version_no"],
            sort_by="id",
        )

    def process(self, batch: Batch) -> None:
        incoming = self.good(batch, USER)
        batch.alongside(self.messages.append, incoming.distinct())
        user_ids = incoming.select("id")
        changes = batch.keep(
            filter_attribute_changes(
                union_all([incoming, self.messages.lookup(user_ids, batch.id)])
            )
        )
        self.history.replace(
            self.history.lookup(user_ids, batch.id),
            build_user_versions(changes),
            batch.id,
        )

    def result(self) -> DataFrame:
        return self.history.read().withColumn("is_current", F.isnull("valid_to"))

    def as_of(self, time: str) -> DataFrame:
        """Return the version of each user that was valid at the given ISO timestamp."""
        as_of_sql = f"timestamp_micros({parse_utc_micros(time)})"
        return self.history.read().filter(
            f"valid_from <= {as_of_sql} AND (valid_to IS NULL OR {as_of_sql} < valid_to)"
        )


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user with its version number and validity interval."""
    return UserHistoryJob.run_over(spark, data_dir)
