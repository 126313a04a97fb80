"""Micro-batch writers for the ingest streams.

Each writer is a ``foreachBatch`` callback: it runs the batch ingest
operators on the micro-batch and writes the target tables so that replaying
a batch after a failure changes nothing. Delivery is at least once; the
tables' keys absorb the repeats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.config import ACTIVITY_TOPIC_PATTERN, MERGE_WINDOW_SECONDS
from eventloom.operators import activity, catalogue, responses, tool_calls
from eventloom.operators.keys import ARRIVAL_ORDER, first_per_key
from eventloom.operators.merge import merge_batch, time_bounds
from eventloom.plans import activity_reports, response_reports
from eventloom.plans.ingest import decode_gateway
from eventloom.session import Scratch
from eventloom.sinks.change_log import ChangeLogTable
from eventloom.sinks.rollups import HourlyRollup, hour_number
from eventloom.sinks.tables import KeyedTable
from eventloom.sinks.targets import events_table, metrics_table


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    # One folder per batch, rewritten whole on retry.
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


class ActivityWriter:
    """Activity records into the events table, rejected ones into a quarantine beside it."""

    def __init__(self, events: KeyedTable, rejects_path: str, pattern: str | None = ACTIVITY_TOPIC_PATTERN):
        self.events = events
        self.rejects_path = rejects_path
        self.pattern = pattern

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(batch.sparkSession, "activity-batch") as scratch:
            rows = scratch.hold(activity.classified(batch, self.pattern))
            _overwrite_batch(activity.rejected(rows), self.rejects_path, batch_id)
            self.events.append_new(first_per_key(rows.filter("reason is null"), activity.EVENT_KEY, ARRIVAL_ORDER))


class ResponseWriter:
    """Response envelopes into the metrics table, dropped ones into a quarantine."""

    def __init__(self, metrics: KeyedTable, rejects_path: str):
        self.metrics = metrics
        self.rejects_path = rejects_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(batch.sparkSession, "response-batch") as scratch:
            rows = scratch.hold(responses.classified(decode_gateway(batch, "response")))
            _overwrite_batch(responses.rejected(rows), self.rejects_path, batch_id)
            self.metrics.append_new(first_per_key(rows.filter("reason is null"), responses.METRICS_KEY, ARRIVAL_ORDER))


class ToolCallWriter:
    """Tool-call sightings merged into the change-log table, the stored table being the only state.

    After ``compact_every`` change sets they are folded into a new base, so a
    batch applies a bounded number of them.
    """

    def __init__(self, table: ChangeLogTable, rejects_path: str, window_seconds: int = MERGE_WINDOW_SECONDS,
                 compact_every: int = 100):
        self.table = table
        self.compact_every = compact_every
        self.rejects_path = rejects_path
        self.window_seconds = window_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.changes_since_base() >= self.compact_every:
            self.table.compact()
        with Scratch(batch.sparkSession, "tool-call-batch") as scratch:
            rows = scratch.hold(tool_calls.classified(decode_gateway(batch, "tool_call")))
            _overwrite_batch(tool_calls.rejected(rows), self.rejects_path, batch_id)
            incoming = scratch.hold(first_per_key(rows.filter("reason is null"), tool_calls.CALL_KEY, ARRIVAL_ORDER)
                                    .select(*tool_calls.TOOL_CALL_COLUMNS))
            bounds = time_bounds(incoming)
            if bounds is None:
                empty = incoming.limit(0)
                self.table.commit(batch_id, empty, empty)
                return
            window = self.window_seconds * 1_000_000
            stored = scratch.hold(self.table.read(bounds[0] - window, bounds[1] + window, before=batch_id))
            changes = merge_batch(incoming, stored, self.window_seconds, bounds=bounds, hold=scratch.hold)
            self.table.commit(batch_id, changes.deletes, changes.inserts)


class CatalogueWriter:
    """Tool snapshot rows inserted once per key (NULLs equal); keeps each batch's inserted count."""

    def __init__(self, table: KeyedTable):
        self.table = table
        self.inserted: dict[int, int] = {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(batch.sparkSession, "catalogue-batch") as scratch:
            rows = scratch.hold(catalogue.snapshot_rows(decode_gateway(batch, "catalogue")))
            self.inserted[int(batch_id)] = self.table.append_new(rows)


class HourlyRollupWriter:
    """Loads a batch into its keyed table, then rewrites only the rollup hours it touched.

    The rollup is recomputed from the keyed table for those hours, so late
    rows land in their own hour, repeats count once and distinct counts stay
    exact.
    """

    def __init__(self, source: KeyedTable, rollup_path: str, rows_of_batch, rollup, time_column: str = "time"):
        self.source = source
        self.stored = HourlyRollup(source.spark, rollup_path)
        self.rows_of_batch = rows_of_batch
        self.rollup = rollup
        self.time_column = time_column

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.rows_of_batch(batch).persist()
        try:
            hours = sorted(int(r[0]) for r in rows.select(hour_number(F.col(self.time_column))).distinct().collect())
            self.source.append_new(rows)
            if not hours:
                return
            epoch = dt.date(1970, 1, 1)
            dates = sorted({epoch + dt.timedelta(days=h // 24) for h in hours})
            current = self.source.read(dates)
            touched = current.filter(hour_number(F.col(self.time_column)).isin(hours))
            self.stored.write(self.rollup(touched))
        finally:
            rows.unpersist()


def activity_rollup_writer(spark: SparkSession, events_path: str, rollup_path: str,
                           pattern: str | None = ACTIVITY_TOPIC_PATTERN) -> HourlyRollupWriter:
    def rows_of_batch(batch: DataFrame) -> DataFrame:
        return activity.events(batch, pattern)
    return HourlyRollupWriter(events_table(spark, events_path), rollup_path, rows_of_batch,
                              activity_reports.activity_rollup)


def response_rollup_writer(spark: SparkSession, metrics_path: str, rollup_path: str) -> HourlyRollupWriter:
    def rows_of_batch(batch: DataFrame) -> DataFrame:
        return responses.metrics(decode_gateway(batch, "response"))
    return HourlyRollupWriter(metrics_table(spark, metrics_path), rollup_path, rows_of_batch,
                              response_reports.response_rollup)
