"""Bounded samples that do not depend on how the rows are spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, picked by a hash of ``key``; all rows of a smaller table.

    Rows beyond the sample's share of the hash range never leave their task.
    """
    share = min(1.0, 1.3 * size / max(1, rows.count()))
    picked = F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * share) + 1
    return rows.filter(picked).orderBy(F.xxhash64(key)).limit(size)
