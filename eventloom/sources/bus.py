"""Bus records: Kafka topics, or files with the same columns.

A record has ``topic, partition, offset, timestamp, key, value``. Files hold
the same columns, so a static replay, a file stream and Kafka all feed the
same transforms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUS_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

RECORD_ID = ["topic", "partition", "offset"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Static read of bus records stored as Parquet."""
    return spark.read.schema(BUS_RECORD_SCHEMA).parquet(path)


def records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of bus records landed as Parquet files in a folder."""
    reader = spark.readStream.schema(BUS_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, *, topics: Sequence[str] | None = None,
                 pattern: str | None = None, starting_offsets: str = "latest",
                 group_id: str | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic list or a topic pattern.

    Starts from the latest offsets unless told otherwise and tolerates offsets
    lost to retention. Needs the Kafka connector on the classpath.
    """
    if (topics is None) == (pattern is None):
        raise ValueError("give either topics or pattern")
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if topics is not None:
        reader = reader.option("subscribe", ",".join(topics))
    else:
        reader = reader.option("subscribePattern", pattern)
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[c.name for c in BUS_RECORD_SCHEMA.fields])


def select_topics(records: DataFrame, *, pattern: str | None = None,
                  topics: Sequence[str] | None = None) -> DataFrame:
    """Keep records whose topic wholly matches the pattern, or is in the list."""
    if topics is not None:
        return records.filter(F.col("topic").isin(list(topics)))
    if pattern is not None:
        return records.filter(F.col("topic").rlike(f"^(?:{pattern})\\z"))
    return records


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); rows repeated at one offset are copies."""
    return records.dropDuplicates(RECORD_ID)
