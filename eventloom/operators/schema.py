"""Schema evolution of stored tables: columns are only ever added, and are nullable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def evolve(rows: DataFrame, target: T.StructType) -> DataFrame:
    """Older rows with the columns of the widest schema: missing ones read NULL, never zero."""
    present = set(rows.columns)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in present
                         else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields])
