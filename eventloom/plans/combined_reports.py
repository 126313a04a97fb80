"""Reports that set the event streams side by side: flows, users, requests and what each load kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.config import REQUEST_TYPE
from eventloom.functions.times import seconds_between, utc_date
from eventloom.operators import activity, responses, tool_calls
from eventloom.operators.envelopes import decode, route, string_member
from eventloom.plans.ingest import decode_gateway
from eventloom.sources.bus import RECORD_ID

REQUEST_ENVELOPE = T.StructType([
    T.StructField("specversion", T.VariantType()), T.StructField("type", T.StringType()),
    T.StructField("data", T.StructType([T.StructField("tenant_id", T.StringType()),
                                        T.StructField("request_event_id", T.VariantType())]))])


def flow_timeline(metrics: DataFrame, calls: DataFrame) -> DataFrame:
    """Each flow's responses and tool calls in time order, with the seconds since the entry before.

    At one time responses come first, then the smaller event id.
    """
    steps = metrics.select("tenant_id", "flow_id", F.lit("response").alias("kind"), F.col("time").alias("at"),
                           F.col("response_event_id").alias("event_id"), "step_id", F.col("model").alias("name"),
                           F.col("status").alias("result"), F.col("end_to_end_ms").alias("elapsed_ms"))
    uses = calls.select("tenant_id", "flow_id", F.lit("tool_call").alias("kind"), F.col("occurred_at").alias("at"),
                        "event_id", "step_id", F.col("tool_name").alias("name"), F.col("outcome").alias("result"),
                        F.col("duration_ms").alias("elapsed_ms"))
    in_order = Window.partitionBy("tenant_id", "flow_id").orderBy("at", "kind", "event_id")
    return (steps.unionByName(uses).filter(F.col("flow_id").isNotNull())
            .select("tenant_id", "flow_id", F.row_number().over(in_order).cast("bigint").alias("position"),
                    "kind", "at", "event_id", "step_id", "name", "result", "elapsed_ms",
                    seconds_between(F.col("at"), F.lag("at").over(in_order)).alias("gap_s")))


def user_audit_trail(events: DataFrame, metrics: DataFrame, calls: DataFrame) -> DataFrame:
    """Everything done under each claimed user id, next to the token owner that was authenticated."""
    def entries(rows: DataFrame, kind: str, at: str, event_id: str, action: str, result: str, owner: Column) -> DataFrame:
        return (rows.filter(F.col("user_id") != "")
                .select("tenant_id", "user_id", F.col(at).alias("at"), F.lit(kind).alias("kind"),
                        F.col(event_id).alias("event_id"), F.col(action).alias("action"),
                        F.col(result).alias("result"), owner.alias("owner_sub")))
    owner = F.col("owner_sub")
    return (entries(events, "activity", "time", "event_id", "type", "severity", F.lit(None).cast("string"))
            .unionByName(entries(metrics, "response", "time", "response_event_id", "model", "status", owner))
            .unionByName(entries(calls, "tool_call", "occurred_at", "event_id", "tool_name", "outcome", owner)))


def unanswered_requests(gateway_records: DataFrame, request_type: str = REQUEST_TYPE) -> DataFrame:
    """Model requests without a row in the metrics table, and whether a response to them was rejected."""
    asked = string_member(F.col("env.data.request_event_id"))
    requests = (route(decode(gateway_records, REQUEST_ENVELOPE), [request_type])
                .select(*RECORD_ID, "timestamp", F.col("env.data.tenant_id").alias("tenant_id"),
                        asked.alias("request_event_id"))
                .filter(F.col("request_event_id") != "").dropDuplicates(RECORD_ID)
                .groupBy("tenant_id", "request_event_id")
                .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"),
                     F.max("timestamp").alias("last_seen")))
    decoded = decode_gateway(gateway_records, "response")
    answered = responses.metrics(decoded).select("tenant_id", "request_event_id")
    rejected = (responses.routed(decoded).filter(F.col("reason").isNotNull())
                .select(F.col("env.data.request_event_id").alias("request_event_id"))
                .distinct().withColumn("response_rejected", F.lit(True)))
    return (requests.join(answered, ["tenant_id", "request_event_id"], "left_anti")
            .join(rejected, "request_event_id", "left")
            .select("tenant_id", "request_event_id", "records", "first_seen", "last_seen",
                    F.coalesce("response_rejected", F.lit(False)).alias("response_rejected")))


def _fates(judged: DataFrame, loadable: DataFrame, key: list[str], load: str) -> DataFrame:
    # A key's earliest record is the one loaded; the minimum is combined before the shuffle.
    arrived = utc_date(F.col("timestamp")).alias("record_date")
    seen = (judged.select(*RECORD_ID, "timestamp", F.col("reason").isNotNull().alias("refused"))
            .dropDuplicates(RECORD_ID).groupBy(arrived)
            .agg(F.count(F.lit(1)).alias("records"), F.count_if("refused").alias("rejected"))
            .withColumn("loaded", F.lit(0).cast("bigint")))
    kept = (loadable.groupBy(*key).agg(F.min("timestamp").alias("timestamp")).groupBy(arrived)
            .agg(F.count(F.lit(1)).alias("loaded"))
            .withColumn("records", F.lit(0).cast("bigint")).withColumn("rejected", F.lit(0).cast("bigint")))
    return seen.unionByName(kept).withColumn("load", F.lit(load))


def load_reconciliation(activity_records: DataFrame, gateway_records: DataFrame) -> DataFrame:
    """Per load and day of arrival: records seen, rejected, repeating a loaded key, and loaded."""
    answers, calls = decode_gateway(gateway_records, "response"), decode_gateway(gateway_records, "tool_call")
    parts = [
        _fates(activity.with_reason(activity.decode_activity(activity_records)),
               activity.loadable_rows(activity_records), activity.EVENT_KEY, "activity"),
        _fates(responses.routed(answers), responses.loadable_rows(answers), responses.METRICS_KEY, "response"),
        _fates(tool_calls.routed(calls), tool_calls.admitted_rows(calls), tool_calls.CALL_KEY, "tool_call"),
    ]
    totals = (reduce(DataFrame.unionByName, parts).groupBy("load", "record_date")
              .agg(*[F.sum(c).alias(c) for c in ("records", "rejected", "loaded")]))
    return totals.select("load", "record_date", "records", "rejected",
                         (F.col("records") - F.col("rejected") - F.col("loaded")).alias("repeated"), "loaded")
