"""A document store with bulk upserts that rejects individual documents without failing the batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.json_text import with_json_fields
from tillstream.functions.numbers import amount
from tillstream.operators.ranking import first_per_key
from tillstream.sinks.tables import AppendTable, KeyedTable
from tillstream.sources.brokers import Feed
from tillstream.sources.topics import DETAIL, IDENTITY_SCHEMA, newest_first
from tillstream.streaming.job import Batch, Job


def to_documents(messages: DataFrame) -> DataFrame:
    """Convert order line messages to documents with a ``doc_id`` and, if invalid, a rejection ``reason``.

    A document without an ID uses a hash of its message as ``doc_id``, which keeps writes idempotent.
    """
    parsed = with_json_fields(
        messages, "payload", ["id", "order_price"], "fields"
    ).withColumns(
        {
            "source_id": F.expr("nullif(fields.id, '')"),
            "price": amount("fields.order_price"),
        }
    )
    return parsed.selectExpr(
        "msg_id",
        "row_pos",
        "unix_micros(arrived_at) AS arrived_us",
        "payload",
        "source_id",
        "coalesce(source_id, sha2(concat_ws(':', msg_id, row_pos, payload), 256)) AS doc_id",
        """CASE WHEN fields IS NULL THEN 'not_object'
                WHEN fields.order_price != '' AND price IS NULL THEN 'bad_price' END AS reason""",
    )


class DocumentStoreJob(Job):
    """Upsert order line messages as documents by ID.

    Rejected documents are written to ``refusals`` with a reason, and one row per batch is appended to ``reports``.
    """

    name = "document_store_job"

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        message_ddl = f"{IDENTITY_SCHEMA}, payload string"
        document_schema = f"doc_id string, source_id string, {message_ddl}"
        self.documents = self.table(
            KeyedTable,
            "documents",
            document_schema,
            key=["doc_id"],
            prefer=newest_first(),
            sort_by="doc_id",
        )
        self.refusals = self.table(
            KeyedTable,
            "refused_documents",
            f"{message_ddl}, reason string",
            key=["msg_id", "row_pos"],
        )
        self.reports = self.table(
            AppendTable,
            "document_batches",
            "batch_id bigint, n_stored bigint, n_refused bigint",
        )

    def source(self, feed: Feed) -> DataFrame:
        return to_documents(feed.stream(DETAIL))

    def process(self, batch: Batch) -> None:
        with_rejection_key = batch.rows.withColumn(
            "refusal", F.expr("nvl2(reason, struct(msg_id, row_pos), NULL)")
        )
        deduplicated = batch.keep(
            first_per_key(with_rejection_key, ["doc_id", "refusal"], newest_first())
        )
        n_stored, n_rejected = deduplicated.selectExpr(
            "count_if(reason IS NULL)", "count(reason)"
        ).first()
        if n_rejected:
            batch.alongside(
                self.refusals.upsert, deduplicated.filter("reason IS NOT NULL")
            )
        if n_stored:
            self.documents.upsert(deduplicated.filter("reason IS NULL"), batch.id)
        report_sql = f"SELECT {batch.id} AS batch_id, {n_stored} AS n_stored, {n_rejected} AS n_refused"
        self.reports.append(self.spark.sql(report_sql), batch.id)

    def result(self) -> DataFrame:
        return self.documents.read().select("msg_id", "doc_id", "source_id", "payload")


def document_bulk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order line messages and return the stored documents: the latest per ID, plus all those without an ID."""
    return DocumentStoreJob.run_over(spark, data_dir)
