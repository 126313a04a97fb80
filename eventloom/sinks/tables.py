"""Parquet tables partitioned by UTC date, written without duplicate keys.

``KeyedTable`` appends only rows whose key is not stored yet, so replaying a
batch after a failure adds nothing, and replaces rows by rewriting only the
dates that hold them. It reads back only the date partitions a batch can touch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.functions.times import utc_date
from eventloom.operators.keys import new_keys, null_safe_semi
from eventloom.operators.schema import evolve
from eventloom.session import staged


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``; none when it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def observed_rows(counted: Observation) -> int:
    """The ``rows`` counted by a finished write."""
    try:
        return counted.get.get("rows", 0)
    except Py4JJavaError as error:
        # A plan that turns out to be empty while it runs loses its counter, and reading it fails this check.
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        return 0


class KeyedTable:
    """A Parquet table unique on ``key`` and partitioned by the UTC date of ``time_column`` (None: not partitioned)."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType,
                 time_column: str | None, date_column: str = "event_date"):
        """``schema`` is the widest one: files written before a column was added read it as NULL."""
        self.spark = spark
        self.schema = schema
        self.path = path.rstrip("/")
        self.key = list(key)
        self.columns = schema.names
        self.time_column = time_column
        self.date_column = date_column

    def read(self, dates: Sequence[dt.date] | None = None, with_date: bool = False) -> DataFrame:
        """The stored rows, only the given date partitions when ``dates`` is set.

        With dates, only those partition folders are listed, so a micro-batch
        never lists the whole table.
        """
        schema = self.schema if self.time_column is None else T.StructType(
            [*self.schema.fields, T.StructField(self.date_column, T.DateType())])
        paths = [self.path]
        if dates is not None:
            paths = [f"{self.path}/{self.date_column}={d.isoformat()}" for d in sorted(set(dates))]
        paths = [p for p in paths if path_exists(self.spark, p)]
        if paths:
            df = self.spark.read.option("basePath", self.path).schema(schema).parquet(*paths)
        else:
            df = self.spark.createDataFrame([], schema)
        return df if with_date else df.select(*self.columns)

    def _dated(self, rows: DataFrame) -> DataFrame:
        rows = evolve(rows, self.schema)
        return rows if self.time_column is None else rows.withColumn(self.date_column, utc_date(F.col(self.time_column)))

    def _meeting(self, dated: DataFrame) -> DataFrame:
        """Stored rows in the dates and, per date, in the time range of some rows.

        One small action collects these ranges. Through Parquet statistics on the
        time-sorted files, only the row groups that overlap them are read.
        """
        if self.time_column is None:
            return self.read(with_date=True)
        ranges = (dated.groupBy(self.date_column)
                  .agg(F.min(F.unix_micros(self.time_column)).alias("lo"),
                       F.max(F.unix_micros(self.time_column)).alias("hi")).collect())
        overlap = F.lit(False)
        for r in ranges:
            overlap = overlap | ((F.col(self.date_column) == F.lit(r[self.date_column])) &
                                 F.col(self.time_column).between(F.timestamp_micros(F.lit(r["lo"])), F.timestamp_micros(F.lit(r["hi"]))))
        return self.read([r[self.date_column] for r in ranges], with_date=True).filter(overlap)

    def _write(self, dated: DataFrame, mode: str, by_date: bool = False) -> None:
        if self.time_column is None:
            dated.write.mode(mode).parquet(self.path)
        else:
            placed = dated if by_date else dated.hint("rebalance", self.date_column)
            (placed.sortWithinPartitions(self.date_column, self.time_column)
             .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(self.date_column).parquet(self.path))

    def append_new(self, rows: DataFrame, by_date: bool = False) -> int:
        """Append rows with unseen keys (NULLs equal); returns how many were appended, counted as they are written.

        ``rows`` must hold one row per key and are read twice, so pass stored or
        persisted ones. Columns of the table that they lack are NULL. ``by_date`` says that
        each date's rows lie in few tasks: the first load then writes them where they are.
        """
        dated, appended = self._dated(rows), Observation()
        first_load = not path_exists(self.spark, self.path)
        fresh = dated if first_load else new_keys(dated, self._meeting(dated), self.key)
        self._write(fresh.observe(appended, F.count(F.lit(1)).alias("rows")), "append", by_date and first_load)
        return observed_rows(appended)

    def replace(self, deletes: DataFrame, inserts: DataFrame) -> int:
        """Removes the rows with the keys of ``deletes`` and adds ``inserts``; returns how many it added.

        Rows with new keys are appended first. Then the dates that hold removed rows, and no
        others, are written anew, together with the rows that take a removed row's key. If this is
        interrupted, rows are there twice rather than lost, and merging the same batch again ends
        the change.
        """
        changes = staged(self._dated(deletes).withColumn("added", F.lit(False))
                         .unionByName(self._dated(inserts).withColumn("added", F.lit(True))), "changes")
        gone, new = changes.filter("not added").drop("added"), changes.filter("added").drop("added")
        self._write(new_keys(new, gone, self.key), "append")
        dates = [r[0] for r in gone.select(self.date_column).distinct().collect()]
        if dates:
            kept = staged(new_keys(self.read(dates, with_date=True), gone, self.key)
                          .unionByName(null_safe_semi(new, gone, self.key, "left_semi")), "kept")
            self._write(kept, "overwrite")
            for date in set(dates) - {r[0] for r in kept.select(self.date_column).distinct().collect()}:
                (kept.drop(self.date_column).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static")
                 .parquet(f"{self.path}/{self.date_column}={date.isoformat()}"))
        return new.count()
