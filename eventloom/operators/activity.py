"""Activity and compliance events: admission, projection and quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.config import ACTIVITY_TOPIC_PATTERN
from eventloom.config import SPEC_VERSION
from eventloom.functions.json import is_json
from eventloom.operators.envelopes import ACTIVITY_ENVELOPE, decode, envelope_time, string_member
from eventloom.operators.keys import ARRIVAL_ORDER, first_per_key
from eventloom.sources.bus import RECORD_ID, select_topics

EVENT_KEY = ["time", "tenant_id", "event_id"]

EVENT_COLUMNS = ["time", "event_id", "tenant_id", "source", "type", "subject", "space_id",
                 "user_id", "request_id", "severity", "frameworks", "data", "raw"]


def decode_activity(records: DataFrame, pattern: str | None = ACTIVITY_TOPIC_PATTERN,
                    topics: Sequence[str] | None = None) -> DataFrame:
    """Activity records on the selected topics, each parsed once."""
    chosen = select_topics(records, pattern=None if topics is not None else pattern, topics=topics)
    return decode(chosen, ACTIVITY_ENVELOPE)


def reject_reason() -> Column:
    """First reason a decoded activity record cannot be loaded, else NULL."""
    env = F.col("env")
    data = env["data"]
    event_id = string_member(env["id"])
    return (F.when(~F.col("is_object"), "not_json")
             .when(~F.coalesce(string_member(env["specversion"]) == F.lit(SPEC_VERSION), F.lit(False)), "bad_version")
             .when(event_id.isNull() | (event_id == ""), "no_id")
             .when(data.isNotNull() & ~is_json(data), "bad_data"))


def with_reason(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("reason", reject_reason())


def project(admitted: DataFrame, keep_record: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """The 13 columns of the events table, one row per admitted record.

    ``time`` falls back to the record time; a missing tenant becomes ``''``.
    """
    env = F.col("env")
    return admitted.select(
        F.coalesce(envelope_time(), F.col("timestamp")).alias("time"),
        string_member(env["id"]).alias("event_id"),
        F.coalesce(string_member(env["tenantid"]), F.lit("")).alias("tenant_id"),
        string_member(env["source"]).alias("source"),
        string_member(env["type"]).alias("type"),
        string_member(env["subject"]).alias("subject"),
        string_member(env["spaceid"]).alias("space_id"),
        string_member(env["userid"]).alias("user_id"),
        string_member(env["requestid"]).alias("request_id"),
        string_member(env["severity"]).alias("severity"),
        env["frameworks"].alias("frameworks"),
        env["data"].alias("data"),
        F.col("raw"),
        *[F.col(c) for c in ARRIVAL_ORDER],
        *([F.col("topic")] if keep_record else []), *keep,
    )


def classified(records: DataFrame, pattern: str | None = ACTIVITY_TOPIC_PATTERN,
               topics: Sequence[str] | None = None) -> DataFrame:
    """Every record on the selected topics, projected, with the ``reason`` it cannot be loaded (NULL: it can)."""
    return project(with_reason(decode_activity(records, pattern, topics)), True, ["reason"])


def rejected(rows: DataFrame) -> DataFrame:
    """The quarantine rows among decoded or classified records."""
    return (rows.filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "reason", "raw")
            .dropDuplicates(RECORD_ID))


def loadable_rows(records: DataFrame, pattern: str | None = ACTIVITY_TOPIC_PATTERN,
                  topics: Sequence[str] | None = None, keep_record: bool = False) -> DataFrame:
    """Projected rows of every admitted record, before de-duplication by key.

    Keeps the record's ``timestamp, partition, offset`` for arrival order, and
    its topic too with ``keep_record``.
    """
    admitted = with_reason(decode_activity(records, pattern, topics)).filter(F.col("reason").isNull())
    return project(admitted, keep_record)


def events(records: DataFrame, pattern: str | None = ACTIVITY_TOPIC_PATTERN,
           topics: Sequence[str] | None = None) -> DataFrame:
    """One events row per key, the earliest record by arrival winning."""
    rows = loadable_rows(records, pattern, topics)
    return first_per_key(rows, EVENT_KEY, list(ARRIVAL_ORDER)).select(*EVENT_COLUMNS)


def rejects(records: DataFrame, pattern: str | None = ACTIVITY_TOPIC_PATTERN,
            topics: Sequence[str] | None = None) -> DataFrame:
    """Quarantine: activity records on the selected topics that cannot be loaded."""
    return rejected(with_reason(decode_activity(records, pattern, topics)))
