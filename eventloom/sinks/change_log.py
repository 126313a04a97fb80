"""A table that a merge can change as a whole: a base plus committed change sets.

A batch that deletes rows in one date partition and inserts rows in another
(a merged tool call moves to the proxy's time) cannot overwrite partitions
atomically. Instead each batch writes its change set, deletes and inserts
together, into ``changes/batch_id=N``. Spark leaves a ``_SUCCESS`` file when the
whole folder is written; readers pass over folders without it, so they never
see half a batch.

The current table is the base with, per key, the last change applied: a row
whose last change is a delete is gone, one whose last change is an insert
takes the inserted values (an insert beats a delete of the same batch).

``compact`` folds the change sets so far into a new base, ``bases/upto=N``, which holds
only the dates that they touched; the others are read from the base before. Older
bases and change sets stay, so running jobs keep their files and batch N merges
into the same rows when it runs again, before or after compaction.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions.times import utc_date
from eventloom.sinks.tables import child_names, path_exists

# ``upto`` of the rows the table started with: no batch is part of them.
START = -1


def _utc_day(micros: int) -> str:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).date().isoformat()


class ChangeLogTable:
    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], columns: Sequence[str],
                 time_column: str, date_column: str, schema: str):
        """``schema`` is the DDL of ``columns``."""
        self.spark = spark
        self.schema = schema
        self.path = path.rstrip("/")
        self.key = list(key)
        self.columns = list(columns)
        self.time_column = time_column
        self.date_column = date_column

    def _folder(self, kind: str, number: int) -> str:
        return f"{self.path}/{kind}={int(number)}"

    def _numbers(self, kind: str) -> list[int]:
        parent, label = f"{self.path}/{kind}".rsplit("/", 1)
        return sorted(int(n.split("=", 1)[1]) for n in child_names(self.spark, parent) if n.startswith(f"{label}="))

    def _complete(self, kind: str, number: int) -> bool:
        return path_exists(self.spark, f"{self._folder(kind, number)}/_SUCCESS")

    def _write(self, rows: DataFrame, kind: str, number: int, mode: str = "overwrite") -> None:
        # Static overwrite replaces the folder as a whole and marks it when done.
        (rows.withColumn(self.date_column, utc_date(F.col(self.time_column)))
         .hint("rebalance", self.date_column)
         .write.mode(mode).option("partitionOverwriteMode", "static")
         .partitionBy(self.date_column).parquet(self._folder(kind, number)))

    def initialize(self, rows: DataFrame) -> None:
        """Write the starting rows once; later calls leave a finished base alone."""
        if not self._complete("bases/upto", START):
            self._write(rows.select(*self.columns), "bases/upto", START)

    def _bases(self, before: int | None = None) -> list[int]:
        done = [n for n in self._numbers("bases/upto")
                if (before is None or n < before) and self._complete("bases/upto", n)]
        if not done:
            raise ValueError(f"{self.path} has no finished base; call initialize first")
        return done

    def _base_number(self, before: int | None = None) -> int:
        return self._bases(before)[-1]

    def _base_rows(self, lo: int | None = None, hi: int | None = None, before: int | None = None) -> DataFrame:
        """Each date from the newest finished base that holds it."""
        newest = {date: n for n in self._bases(before) for date in child_names(self.spark, self._folder("bases/upto", n)) if "=" in date}
        folders = [f"{self._folder('bases/upto', n)}/{date}" for date, n in newest.items()]
        return self._rows(folders or [self._folder("bases/upto", START)], lo, hi).select(*self.columns)

    def _rows(self, folders: Sequence[str], lo: int | None = None, hi: int | None = None,
              extra: str = "") -> DataFrame:
        """Rows of some folders; with time bounds, only their date partitions between them are read."""
        rows = (self.spark.read.option("basePath", self.path)
                .schema(f"{extra}{self.schema}, {self.date_column} date").parquet(*folders))
        if lo is None or hi is None:
            return rows
        return rows.filter(F.col(self.date_column).between(F.lit(_utc_day(lo)).cast("date"),
                                                           F.lit(_utc_day(hi)).cast("date")) &
                           F.col(self.time_column).between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi))))

    def read(self, lo: int | None = None, hi: int | None = None, before: int | None = None) -> DataFrame:
        """Current rows; with bounds (epoch microseconds), only rows whose time lies in ``[lo, hi]``.

        ``before`` leaves out the change sets of that batch and later ones: what
        the batch merges into, also when it runs again.
        """
        upto = self._base_number(before)
        base = self._base_rows(lo, hi, before)
        newer = [self._folder("changes/batch_id", n) for n in self._numbers("changes/batch_id")
                 if n > upto and (before is None or n < before) and self._complete("changes/batch_id", n)]
        if not newer:
            return base
        changes = self._rows(newer, lo, hi, "action string, batch_id int, ")
        # Last change per key: later batch first; within a batch an insert wins.
        w = Window.partitionBy(*self.key).orderBy(F.col("batch_id").desc(),
                                                  F.when(F.col("action") == "insert", 0).otherwise(1))
        last = changes.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
        kept = base.join(last.select(*self.key), self.key, "left_anti")
        return kept.unionByName(last.filter(F.col("action") == "insert").select(*self.columns))

    def commit(self, batch_id: int, deletes: DataFrame, inserts: DataFrame) -> None:
        """Write one batch's change set in a single job.

        Merged against ``read(before=batch_id)``, a retry writes the same rows again.
        """
        rows = (deletes.select(F.lit("delete").alias("action"), *self.columns)
                .unionByName(inserts.select(F.lit("insert").alias("action"), *self.columns)))
        self._write(rows, "changes/batch_id", batch_id)

    def compact(self) -> int:
        """Fold the finished change sets into a new base; returns the last batch that it holds.

        Stops before the first unfinished batch. Readers use the new base once it
        is complete, so an interrupted run changes nothing. Without new change
        sets nothing is written.
        """
        upto = last = self._base_number()
        for n in self._numbers("changes/batch_id"):
            if n > upto:
                if not self._complete("changes/batch_id", n):
                    break
                last = n
        if last > upto:
            folded = [self._folder("changes/batch_id", n) for n in self._numbers("changes/batch_id") if upto < n <= last]
            changes = self._rows(folded)
            dates = [r[0] for r in changes.select(self.date_column).distinct().collect()]
            day = utc_date(F.col(self.time_column))
            # An empty file for every date first: it clears what an interrupted run left, and a date
            # whose rows are all gone is not read from an older base.
            for date in dates:
                (changes.select(*self.columns).limit(0).write.mode("overwrite")
                 .parquet(f"{self._folder('bases/upto', last)}/{self.date_column}={date.isoformat()}"))
            self._write(self.read(before=last + 1).filter(day.isin(dates)), "bases/upto", last, "append")
        return last

    def changes_since_base(self) -> int:
        """How many change sets a read has to apply."""
        upto = self._base_number()
        return sum(n > upto for n in self._numbers("changes/batch_id"))

    def read_base(self) -> DataFrame:
        """The rows of the finished bases alone."""
        return self._base_rows()
