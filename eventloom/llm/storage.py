"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_path(spark: SparkSession, name: str) -> str:
    """An unused path under ``spark.checkpoint.dir``; a local session without that setting gets a temporary folder."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="eventloom-"))
    return f"{context.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Writes the rows once as Parquet and reads them from there, so that a lost executor costs no earlier step.

    The shuffle files behind them are deleted as soon as they are written.
    """
    spark, path, clean = frame.sparkSession, new_path(frame.sparkSession, name), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(clean, "false")
    spark.conf.set(clean, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(clean, before)
    return spark.read.schema(frame.schema).parquet(path)
