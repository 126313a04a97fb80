"""Key-based de-duplication: first write wins, insert only unseen keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.times import utc_date

ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep one row per key, the first in ``order``; NULL key parts group together.

    ``row_number() = 1`` lets Spark insert a per-partition group limit before
    the shuffle, so each map task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_per_key_by_date(rows: DataFrame, keys: Sequence[str], time_column: str, order: Sequence[str | Column],
                          parts: int = 32) -> DataFrame:
    """``first_per_key`` for keys that hold ``time_column``, with each UTC date in at most ``parts`` tasks.

    Equal keys have one date, so the shuffle that brings them together also sorts the rows
    by date: they can be written to date partitions without another one.
    """
    day, part = utc_date(F.col(time_column)), F.pmod(F.hash(*keys), F.lit(parts))
    spread = rows.withColumn("_day", day).withColumn("_part", part).repartition("_day", "_part")
    return first_per_key(spread, ["_day", "_part", *keys], order).drop("_day", "_part")


def _renamed(right: DataFrame, cols: Sequence[str]) -> DataFrame:
    # Fresh names keep the two sides apart even when they share lineage.
    return right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])


def null_safe_semi(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join of ``left`` with ``right`` on ``cols``, NULLs equal."""
    r = _renamed(right, cols)
    cond = None
    for c in cols:
        part = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = part if cond is None else cond & part
    return left.join(r, cond, how)


def new_keys(incoming: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key, NULLs equal, is not already stored."""
    return null_safe_semi(incoming, stored, keys, "left_anti")


def insert_absent(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stored table after inserting the incoming rows with unseen keys."""
    return stored.unionByName(new_keys(incoming, stored, keys))
