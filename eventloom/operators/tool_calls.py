"""Tool-call sightings: admission, projection, normalisation and quarantine.

A sighting is one observer's report of a call: the MCP proxy's or the
gateway's. Merging the two reports of one call is in ``operators.merge``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.config import OBSERVERS, OUTCOMES, TOOL_CALL_TYPE, UNATTRIBUTED_TENANT
from eventloom.functions.json import json_text_if_object
from eventloom.functions.text import empty_to_null, int_or_null, uuid_or_null
from eventloom.functions.times import rfc3339_timestamp
from eventloom.operators.envelopes import envelope_time, route
from eventloom.operators.keys import ARRIVAL_ORDER, first_per_key
from eventloom.sources.bus import RECORD_ID

CALL_KEY = ["occurred_at", "tenant_id", "event_id"]

TOOL_CALL_COLUMNS = [
    "occurred_at", "tenant_id", "event_id", "gateway_event_id", "token_id", "owner_sub",
    "user_id", "agent_id", "source_app", "flow_id", "step_id", "tool_call_id", "tool_name",
    "server_id", "observed_by", "outcome", "duration_ms", "round_trip_ms", "result_bytes",
    "result_tokens_est", "reduced_bytes", "findings", "scan_skipped",
]

# Identity columns where the producers send '' for "absent".
EMPTY_AS_NULL = ["owner_sub", "user_id", "agent_id", "source_app", "flow_id", "step_id",
                 "tool_call_id", "server_id"]


def _d(name: str) -> Column:
    return F.col("env.data")[name]


def reject_reason() -> Column:
    """First reason a routed tool-call envelope is not admitted, else NULL."""
    env = F.col("env")
    observer = _d("observed_by")
    tenant_missing = _d("tenant_id").isNull() | (_d("tenant_id") == "")
    return (F.when(env["id"].isNull() | (env["id"] == ""), "no_id")
             .when(tenant_missing & ~F.coalesce(observer == "proxy", F.lit(False)), "no_tenant")
             .when(_d("tool_name").isNull() | (_d("tool_name") == ""), "no_tool_name")
             .when(~F.coalesce(observer.isin(*OBSERVERS), F.lit(False)), "bad_observer")
             .when(~F.coalesce(_d("outcome").isin(*OUTCOMES), F.lit(False)), "bad_outcome"))


def routed(decoded_gateway: DataFrame, tool_call_type: str = TOOL_CALL_TYPE) -> DataFrame:
    return route(decoded_gateway, [tool_call_type]).withColumn("reason", reject_reason())


def project(admitted: DataFrame, keep_record: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """The 23 columns of the tool-call table, normalised, plus arrival order."""
    env = F.col("env")
    tenant = _d("tenant_id")
    event_id = env["id"]
    observer = _d("observed_by")
    return admitted.select(
        F.coalesce(rfc3339_timestamp(_d("occurred_at")), envelope_time(), F.col("timestamp")).alias("occurred_at"),
        F.when(tenant.isNull() | (tenant == ""), F.lit(UNATTRIBUTED_TENANT)).otherwise(tenant).alias("tenant_id"),
        event_id.alias("event_id"),
        F.when(observer == "gateway", event_id).alias("gateway_event_id"),
        uuid_or_null(_d("token_id")).alias("token_id"),
        *[empty_to_null(_d(c)).alias(c) for c in EMPTY_AS_NULL[:6]],
        empty_to_null(_d("tool_call_id")).alias("tool_call_id"),
        _d("tool_name").alias("tool_name"),
        empty_to_null(_d("server_id")).alias("server_id"),
        observer.alias("observed_by"),
        _d("outcome").alias("outcome"),
        int_or_null(_d("duration_ms")).alias("duration_ms"),
        int_or_null(_d("round_trip_ms")).alias("round_trip_ms"),
        _d("result_bytes").alias("result_bytes"),
        int_or_null(_d("result_tokens_est")).alias("result_tokens_est"),
        _d("reduced_bytes").alias("reduced_bytes"),
        json_text_if_object(_d("findings")).alias("findings"),
        _d("scan_skipped").alias("scan_skipped"),
        *[F.col(c) for c in ARRIVAL_ORDER],
        *([F.col("topic")] if keep_record else []), *keep,
    )


def classified(decoded_gateway: DataFrame, tool_call_type: str = TOOL_CALL_TYPE) -> DataFrame:
    """Every tool-call envelope as a sighting, with the ``reason`` it is not admitted (NULL: it is)."""
    return project(routed(decoded_gateway, tool_call_type), True, ["reason"])


def admitted_rows(decoded_gateway: DataFrame, tool_call_type: str = TOOL_CALL_TYPE,
                  keep_record: bool = False) -> DataFrame:
    """Every admitted sighting record, before de-duplication, with arrival order (and topic)."""
    return project(routed(decoded_gateway, tool_call_type).filter(F.col("reason").isNull()), keep_record)


def sightings(decoded_gateway: DataFrame, tool_call_type: str = TOOL_CALL_TYPE) -> DataFrame:
    """Admitted sightings, one per table key, the earliest record winning."""
    rows = admitted_rows(decoded_gateway, tool_call_type)
    return first_per_key(rows, CALL_KEY, list(ARRIVAL_ORDER)).select(*TOOL_CALL_COLUMNS)


def rejects(decoded_gateway: DataFrame, tool_call_type: str = TOOL_CALL_TYPE) -> DataFrame:
    """Quarantine: tool-call envelopes not admitted, with the first reason."""
    return rejected(classified(decoded_gateway, tool_call_type))


def rejected(rows: DataFrame) -> DataFrame:
    """The quarantine rows among classified sightings."""
    return (rows.filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", "event_id", "observed_by", "outcome")
            .dropDuplicates(RECORD_ID))
