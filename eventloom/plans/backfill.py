"""Backfilling the tool-call table one day of records at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.config import MERGE_WINDOW_SECONDS
from eventloom.functions.times import utc_date
from eventloom.operators import tool_calls
from eventloom.operators.keys import ARRIVAL_ORDER, first_per_key
from eventloom.operators.merge import merge_batch
from eventloom.plans.ingest import decode_gateway
from eventloom.session import Scratch
from eventloom.sinks.change_log import ChangeLogTable


def tool_calls_by_day(gateway_records: DataFrame, table: ChangeLogTable, staging: str,
                      window_seconds: int = MERGE_WINDOW_SECONDS) -> DataFrame:
    """Merge each UTC day of record time as one batch, in date order, into ``table``.

    The records are parsed and their copies removed once for all days: admitted
    sightings, one per day and table key, are written to ``staging`` partitioned by
    record date, with one small action collecting each day's time bounds. Each day
    then reads only its partition, merges against the table the previous day left
    and commits its change set as batch ``N`` (the day's position), so rerunning a
    day rewrites the same change set. The stored rows a day can meet are put
    together from base and change sets once, for every branch of the merge.
    """
    spark = gateway_records.sparkSession
    rows = (tool_calls.admitted_rows(decode_gateway(gateway_records, "tool_call"))
            .withColumn("record_date", utc_date(F.col("timestamp"))))
    (first_per_key(rows, ["record_date", *tool_calls.CALL_KEY], ARRIVAL_ORDER)
     .select("record_date", *tool_calls.TOOL_CALL_COLUMNS)
     .write.mode("overwrite").partitionBy("record_date").parquet(staging))
    sightings = spark.read.parquet(staging)
    days = (sightings.groupBy("record_date")
            .agg(F.min(F.unix_micros("occurred_at")).alias("lo"), F.max(F.unix_micros("occurred_at")).alias("hi"))
            .orderBy("record_date").collect())
    window = window_seconds * 1_000_000
    for batch_id, day in enumerate(days):
        incoming = (sightings.filter(F.col("record_date") == F.lit(day["record_date"]))
                    .select(*tool_calls.TOOL_CALL_COLUMNS))
        bounds = (int(day["lo"]), int(day["hi"]))
        with Scratch(spark, "merge") as scratch:
            stored = scratch.hold(table.read(bounds[0] - window, bounds[1] + window, before=batch_id))
            changes = merge_batch(incoming, stored, window_seconds, bounds=bounds, hold=scratch.hold)
            table.commit(batch_id, changes.deletes, changes.inserts)
    return table.read()
