"""Five-stage pipeline that builds a training mix from raw documents, materializing each stage's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import read_table, spread, stored
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.jaccard_join import drop_near_duplicates
from tillstream.llm.line_dedup import drop_repeated_lines
from tillstream.llm.quality_rules import drop_low_quality
from tillstream.llm.source_mixing import mix_sources


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Only ``text`` is checked; null and empty texts are dropped."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of three or more lines, lines of over 50 words and whole texts, keeping the first occurrence.

    Recomputes ``n_chars`` and drops documents that lose all their words. Null and empty texts pass through, and
    duplicate rows all get the same result.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Texts without words are not clustered."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark in ``sf_dir``. Null and empty texts pass through."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, numbering each row's copies in ``copy``. Null is treated as its own source."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, spread(docs), sf_dir))
    return docs
