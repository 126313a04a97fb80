"""Batch ingest: bus records in, target tables out.

The same functions run inside the streaming writers on each micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.config import (
    ACTIVITY_TOPIC_PATTERN,
    CATALOGUE_TYPE,
    GATEWAY_TOPIC,
    MERGE_WINDOW_SECONDS,
    RESPONSE_TYPE,
    TOOL_CALL_TYPE,
)
from eventloom.functions.times import utc_date
from eventloom.operators import activity, catalogue, responses, tool_calls
from eventloom.operators.envelopes import (
    CATALOGUE_ENVELOPE,
    GATEWAY_ENVELOPE,
    RESPONSE_ENVELOPE,
    TOOL_CALL_ENVELOPE,
    decode,
)
from eventloom.operators.keys import insert_absent
from eventloom.operators.merge import ChangeSet, merge_batch
from eventloom.sources.bus import select_topics

# Envelope schema each gateway load parses with.
SCHEMAS = {"all": GATEWAY_ENVELOPE, "response": RESPONSE_ENVELOPE, "tool_call": TOOL_CALL_ENVELOPE,
           "catalogue": CATALOGUE_ENVELOPE}


def decode_gateway(records: DataFrame, kind: str = "all", topics: Sequence[str] | None = None) -> DataFrame:
    """Gateway records parsed once with the schema of one load (``kind``), or of all three."""
    chosen = select_topics(records, topics=topics) if topics else records
    return decode(chosen, SCHEMAS[kind])


def ingest_activity(records: DataFrame, stored: DataFrame | None = None,
                    pattern: str | None = ACTIVITY_TOPIC_PATTERN,
                    topics: Sequence[str] | None = None) -> DataFrame:
    """The events table after loading the activity records; stored keys are never rewritten."""
    rows = activity.events(records, pattern, topics)
    if stored is None:
        return rows
    return insert_absent(stored.select(*activity.EVENT_COLUMNS), rows, activity.EVENT_KEY)


def ingest_responses(decoded_gateway: DataFrame, stored: DataFrame | None = None,
                     response_type: str = RESPONSE_TYPE) -> DataFrame:
    """The metrics table after loading the response envelopes, one row per key."""
    rows = responses.metrics(decoded_gateway, response_type)
    if stored is None:
        return rows
    return insert_absent(stored.select(*responses.METRICS_COLUMNS), rows, responses.METRICS_KEY)


def tool_call_changes(decoded_gateway: DataFrame, stored: DataFrame,
                      window_seconds: int = MERGE_WINDOW_SECONDS,
                      tool_call_type: str = TOOL_CALL_TYPE,
                      date_column: str | None = None) -> ChangeSet:
    """Change set of merging one batch of tool-call records into the stored table.

    Nothing is cached: the result is lazy, and a later run must see its inputs anew.
    """
    incoming = tool_calls.sightings(decoded_gateway, tool_call_type)
    return merge_batch(incoming, stored, window_seconds, date_column=date_column)


def ingest_tool_calls(decoded_gateway: DataFrame, stored: DataFrame,
                      window_seconds: int = MERGE_WINDOW_SECONDS,
                      tool_call_type: str = TOOL_CALL_TYPE) -> DataFrame:
    """The tool-call table after merging one batch of records into it."""
    stored = stored.select(*tool_calls.TOOL_CALL_COLUMNS)
    return tool_call_changes(decoded_gateway, stored, window_seconds, tool_call_type).apply(stored)


def change_rows(changes: ChangeSet) -> DataFrame:
    """The change set as rows: action, table key, observer and UTC date."""
    def side(df: DataFrame, action: str) -> DataFrame:
        return df.select(F.lit(action).alias("action"), "occurred_at", "tenant_id", "event_id",
                         "observed_by", utc_date(F.col("occurred_at")).alias("occurred_date"))
    return side(changes.deletes, "delete").unionByName(side(changes.inserts, "insert"))


def catalogue_snapshots(decoded_gateway: DataFrame, catalogue_type: str = CATALOGUE_TYPE,
                        response_type: str = RESPONSE_TYPE) -> DataFrame:
    return catalogue.snapshot_rows(decoded_gateway, catalogue_type, response_type)


def ingest_catalogue(decoded_gateway: DataFrame, stored: DataFrame,
                     catalogue_type: str = CATALOGUE_TYPE, response_type: str = RESPONSE_TYPE) -> DataFrame:
    """The tool snapshot table after loading the reports."""
    return catalogue.load(catalogue_snapshots(decoded_gateway, catalogue_type, response_type), stored)


def catalogue_new_rows(decoded_gateway: DataFrame, stored: DataFrame,
                       catalogue_type: str = CATALOGUE_TYPE, response_type: str = RESPONSE_TYPE) -> DataFrame:
    """Rows one catalogue load inserts; their count is the inserted count it reports."""
    return catalogue.new_rows(catalogue_snapshots(decoded_gateway, catalogue_type, response_type), stored)


__all__ = [
    "GATEWAY_TOPIC",
    "catalogue_new_rows",
    "catalogue_snapshots",
    "change_rows",
    "decode_gateway",
    "ingest_activity",
    "ingest_catalogue",
    "ingest_responses",
    "ingest_tool_calls",
    "tool_call_changes",
]
