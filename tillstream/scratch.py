"""Shared scratch storage for intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from tillstream.files import HadoopPath


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.gettempdir()
    path = f"{root.rstrip('/')}/tillstream-{label}-{uuid.uuid4().hex}"
    HadoopPath(spark, path).create_temporary()
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read them back.

    This truncates the lineage and gives downstream steps column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    with ThreadPoolExecutor(len(dfs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(df.sparkSession)(materialize), df)
            for df in dfs
        ]
        return [future.result() for future in futures]
