"""Audits of the raw bus: producers, junk, redeliveries, lateness and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.config import (
    ACTIVITY_TOPIC_PATTERN,
    CATALOGUE_TYPE,
    REQUEST_TYPE,
    RESPONSE_TYPE,
    TOOL_CALL_TYPE,
    WATERMARK_SECONDS,
)
from eventloom.functions.times import seconds_between, utc_date
from eventloom.operators import activity, responses, tool_calls
from eventloom.operators.envelopes import RESPONSE_ENVELOPE, TOOL_CALL_ENVELOPE, decode, is_current_version
from eventloom.sources.bus import RECORD_ID, select_topics

# The three members every envelope audit reads.
HEADER = T.StructType([T.StructField("specversion", T.StringType()), T.StructField("type", T.StringType()),
                       T.StructField("id", T.StringType())])

# The version as a variant, so that the number 1.0 is not taken for the text '1.0'.
ROUTED_HEADER = T.StructType([T.StructField("specversion", T.VariantType()), T.StructField("type", T.StringType())])

# A payload that is an object reads as a map, any other payload as NULL.
PAYLOAD_MEMBERS = T.StructType([*ROUTED_HEADER, T.StructField("data", T.MapType(T.StringType(), T.StringType()))])


def _headers(records: DataFrame, keep=()) -> DataFrame:
    """Each record's header members, parse status and raw text (copies at one offset not removed)."""
    return decode(records, HEADER, keep=list(keep))


def envelope_census(*record_tables: DataFrame) -> DataFrame:
    """Records per topic, event type, spec version and parse status."""
    records = record_tables[0]
    for other in record_tables[1:]:
        records = records.unionByName(other)
    ok = F.col("is_object")
    h = (_headers(records)
         .select(*RECORD_ID, "timestamp",
                 F.when(ok, F.col("env.type")).alias("event_type"),
                 F.when(ok, F.col("env.specversion")).alias("spec_version"),
                 ok.alias("parsed"), F.when(ok, F.col("env.id")).alias("_id"))
         .dropDuplicates(RECORD_ID))
    return (h.groupBy("topic", "event_type", "spec_version", "parsed")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct("_id").alias("envelopes"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def gateway_unroutable(gateway_records: DataFrame,
                       routed_types: Sequence[str] = (RESPONSE_TYPE, TOOL_CALL_TYPE, CATALOGUE_TYPE),
                       request_type: str = REQUEST_TYPE) -> DataFrame:
    """Gateway records none of the three gateway loads reads, with why."""
    h = decode(gateway_records, ROUTED_HEADER)
    ok = F.col("is_object")
    etype = F.col("env.type")
    reason = (F.when(~ok, "not_json")
               .when(~is_current_version(), "bad_version")
               .when(F.coalesce(etype == request_type, F.lit(False)), "request")
               .when(~F.coalesce(etype.isin(*routed_types), F.lit(False)), "other_type"))
    return (h.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "reason",
                    F.when(ok, etype).alias("event_type"), "raw")
            .dropDuplicates(RECORD_ID))


def redelivery_report(*record_tables: DataFrame) -> DataFrame:
    """Envelopes delivered more than once per topic, how far apart and whether copies differ."""
    records = record_tables[0]
    for other in record_tables[1:]:
        records = records.unionByName(other)
    # Copies are told apart by a SHA-256 of their bytes, so only digests are shuffled.
    h = (_headers(records, keep=["value"])
         .filter(F.col("is_object") & F.col("env.id").isNotNull() & (F.col("env.id") != ""))
         .select(*RECORD_ID, "timestamp", F.col("env.id").alias("envelope_id"),
                 F.sha2(F.col("value"), 256).alias("_digest"))
         .dropDuplicates(RECORD_ID))
    return (h.groupBy("topic", "envelope_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.countDistinct("_digest").alias("variants"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .filter(F.col("deliveries") > 1)
            .withColumn("spread_s", seconds_between(F.col("last_seen"), F.col("first_seen"))))


def lateness_rows(activity_records: DataFrame, gateway_records: DataFrame,
                  pattern: str | None = ACTIVITY_TOPIC_PATTERN) -> DataFrame:
    """Every loaded record of the three ingest streams, once each, with its lateness in seconds."""
    def narrow(rows: DataFrame, stream: str, time_column: str) -> DataFrame:
        return (rows.select(*RECORD_ID, "timestamp", F.col(time_column).alias("event_time"))
                .dropDuplicates(RECORD_ID).withColumn("stream", F.lit(stream)))
    act = narrow(activity.loadable_rows(activity_records, pattern, keep_record=True), "activity", "time")
    resp = narrow(responses.loadable_rows(decode(gateway_records, RESPONSE_ENVELOPE), keep_record=True),
                  "response", "time")
    calls = narrow(tool_calls.admitted_rows(decode(gateway_records, TOOL_CALL_ENVELOPE), keep_record=True),
                   "tool_call", "occurred_at")
    rows = act.unionByName(resp).unionByName(calls)
    return rows.select("stream", utc_date(F.col("event_time")).alias("event_date"),
                       seconds_between(F.col("timestamp"), F.col("event_time")).alias("lateness_s"))


def late_rows_report(lateness: DataFrame, watermark_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Rows reaching the bus later than the watermark delay; they are loaded, not dropped."""
    return (lateness.groupBy("stream", "event_date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("lateness_s") > watermark_seconds).alias("late"),
                 F.max("lateness_s").alias("max_lateness_s")))


def ingest_lag_percentiles(lateness: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile lateness per stream and day (exact counts)."""
    q = F.percentile_approx("lateness_s", [0.5, 0.99], accuracy)
    return (lateness.groupBy("stream", "event_date")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("stream", "event_date", "rows", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p99_s")))


def payload_drift_audit(activity_records: DataFrame, gateway_records: DataFrame, declared_fields: DataFrame,
                        pattern: str | None = ACTIVITY_TOPIC_PATTERN,
                        kinds: dict[str, str] | None = None) -> DataFrame:
    """Payload members producers send that the read schemas do not declare.

    ``kinds`` maps gateway event types to event kinds.
    """
    kinds = kinds or {RESPONSE_TYPE: "response", TOOL_CALL_TYPE: "tool_call", CATALOGUE_TYPE: "tool_catalogue"}
    act = decode(select_topics(activity_records, pattern=pattern), PAYLOAD_MEMBERS).withColumn("event_kind", F.lit("activity"))
    kind = None
    for t, k in kinds.items():
        kind = (F.when(F.col("env.type") == t, F.lit(k)) if kind is None
                else kind.when(F.col("env.type") == t, F.lit(k)))
    gw = decode(gateway_records, PAYLOAD_MEMBERS).withColumn("event_kind", kind)
    both = act.unionByName(gw).filter(F.col("is_object") & is_current_version() &
                                      F.col("event_kind").isNotNull())
    top = F.array_distinct(F.json_object_keys("raw"))
    nested = F.when(F.col("event_kind") != "activity",
                    F.transform(F.array_distinct(F.map_keys("env.data")), lambda k: F.concat(F.lit("data."), k)))
    paths = F.array_union(top, F.coalesce(nested, F.array().cast("array<string>")))
    # Copies at one offset are dropped on one narrow row per record, before
    # exploding, so the per-path count is a plain partial aggregate.
    records = (both.select("event_kind", *RECORD_ID, "timestamp", paths.alias("paths"))
               .dropDuplicates(RECORD_ID))
    exploded = records.select("event_kind", "timestamp", F.explode("paths").alias("field_path"))
    declared = declared_fields.select("event_kind", "field_path").distinct()
    undeclared = exploded.join(declared, ["event_kind", "field_path"], "left_anti")
    return (undeclared.groupBy("event_kind", "field_path")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
