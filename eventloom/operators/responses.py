"""LLM gateway responses: admission, flattening to metrics rows, quarantine."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.config import COST_TOLERANCE_USD, RESPONSE_TYPE
from eventloom.functions.text import empty_to_null, int_or_null, uuid_or_null
from eventloom.operators.envelopes import RESPONSE_ENVELOPE, decode, envelope_time, route
from eventloom.operators.keys import ARRIVAL_ORDER, first_per_key
from eventloom.sources.bus import RECORD_ID

METRICS_KEY = ["time", "tenant_id", "response_event_id"]

DECOMPOSITION_USD = [
    "projected_direct_payload_waste_usd", "projected_reduction_relevance_usd",
    "projected_reduction_slm_usd", "projected_reduction_combined_usd",
    "induced_output_waste_estimated_usd", "genuine_post_model_waste_usd",
]

# Waste columns bounded by the row's cost.
WASTE_USD = ["projected_direct_payload_waste_usd", "induced_output_waste_estimated_usd",
             "genuine_post_model_waste_usd"]

SCORE_NAMES = ["composite", "cost", "latency", "efficacy", "assurance", "reliability"]

CACHE_COLUMNS = ["cache_creation_tokens", "cache_read_tokens", "cache_creation_cost_usd",
                 "cache_read_cost_usd", "cache_aware_total_cost_usd"]

AGENT_COLUMNS = ["agent_id", "agent_name", "user_id", "conversation_id", "flow_id",
                 "principal_id", "client_ip", "identity_source", "step_id", "parent_step_id",
                 "flow_step_seq", "agent_declared", "agent_inferred", "agent_drift", "drift_source"]

WORKFLOW_DRIFT_COLUMNS = ["workflow_declared", "workflow_declared_op", "workflow_inferred",
                          "workflow_drift", "otel_map_version"]


def _data(path: str) -> Column:
    col = F.col("env.data")
    for part in path.split("."):
        col = col[part]
    return col


def _metric_columns() -> list[Column]:
    ta = "token_accounting."
    cols = [
        F.coalesce(envelope_time(), F.col("timestamp")).alias("time"),
        _data("tenant_id").alias("tenant_id"),
        _data("account_id").alias("account_id"),
        uuid_or_null(_data("auth_token_id")).alias("token_id"),
        empty_to_null(_data("token_owner_sub")).alias("owner_sub"),
        *[_data(c).alias(c) for c in ["vendor", "model", "workflow", "source_app"]],
        *[_data(c).alias(c) for c in WORKFLOW_DRIFT_COLUMNS],
        *[_data(c).alias(c) for c in ["experiment_id", "experiment_variant",
                                      "status", "http_status", "finish_reason"]],
        *[_data(f"scores.{s}").alias(f"score_{s}") for s in SCORE_NAMES],
        int_or_null(_data("event_timestamps.end_to_end_ms")).alias("end_to_end_ms"),
        *[_data(ta + c).alias(c) for c in ["prompt_tokens", "completion_tokens", "total_tokens",
                                           "total_cost_usd", "model_pricing_version"]],
        *[_data(ta + c).alias(c) for c in CACHE_COLUMNS],
        _data(ta + "reduction_mode").alias("reduction_mode"),
        *[_data(ta + c).alias(c) for c in DECOMPOSITION_USD],
        _data(ta + "context_efficiency_ratio").alias("context_efficiency_ratio"),
        _data("assurance.inbound_count").alias("assurance_inbound_count"),
        _data("assurance.outbound_count").alias("assurance_outbound_count"),
        *[_data(f"assurance.{c}").alias(c) for c in ["nist_secure_resilient", "nist_privacy_enhanced",
                                                     "nist_valid_reliable", "nist_safe"]],
        _data("response_event_id").alias("response_event_id"),
        _data("request_event_id").alias("request_event_id"),
        *[_data(f"agent_context.{c}").alias(c) for c in AGENT_COLUMNS],
        empty_to_null(_data("assurance.tag_findings")).alias("tags"),
        F.col("raw"),
    ]
    return cols


METRICS_COLUMNS = [
    "time", "tenant_id", "account_id", "token_id", "owner_sub", "vendor", "model", "workflow",
    "source_app", *WORKFLOW_DRIFT_COLUMNS, "experiment_id", "experiment_variant", "status",
    "http_status", "finish_reason", *[f"score_{s}" for s in SCORE_NAMES], "end_to_end_ms",
    "prompt_tokens", "completion_tokens", "total_tokens", "total_cost_usd", "model_pricing_version",
    *CACHE_COLUMNS, "reduction_mode", *DECOMPOSITION_USD, "context_efficiency_ratio",
    "assurance_inbound_count", "assurance_outbound_count", "nist_secure_resilient",
    "nist_privacy_enhanced", "nist_valid_reliable", "nist_safe", "response_event_id",
    "request_event_id", *AGENT_COLUMNS, "tags", "raw",
]


def replayed(stored: DataFrame) -> DataFrame:
    """Reads the raw text of stored metrics rows again by today's column rules, rejecting none.

    Returns the structs ``stored`` (the row as it is) and ``replayed``. Without a valid time in the
    envelope the stored time stands; where ``raw`` is no JSON object every other replayed column is NULL.
    """
    nowhere = [F.lit(None).cast(t).alias(c) for c, t in (("topic", "string"), ("partition", "int"), ("offset", "bigint"))]
    records = stored.select(*nowhere, F.col("time").alias("timestamp"), F.col("raw").cast("binary").alias("value"),
                            F.struct("*").alias("stored"))
    return (decode(records, RESPONSE_ENVELOPE, keep=["stored"])
            .withColumn("env", F.when(F.col("is_object"), F.col("env")))
            .select("stored", F.struct(*_metric_columns()).alias("replayed")))


def waste_and_cost() -> tuple[Column, Column]:
    """Waste sum and total cost, absent values as 0."""
    def amount(name: str) -> Column:
        return F.coalesce(_data(f"token_accounting.{name}"), F.lit(0.0))
    return sum((amount(c) for c in WASTE_USD), F.lit(0.0)), amount("total_cost_usd")


def reject_reason() -> Column:
    """First reason a routed response cannot be loaded, else NULL."""
    waste, cost = waste_and_cost()
    return (F.when(_data("tenant_id").isNull(), "no_tenant")
             .when(_data("response_event_id").isNull(), "no_response_id")
             .when(waste > cost + F.lit(COST_TOLERANCE_USD), "cost_bound"))


def routed(decoded_gateway: DataFrame, response_type: str = RESPONSE_TYPE) -> DataFrame:
    return route(decoded_gateway, [response_type]).withColumn("reason", reject_reason())


def loadable_rows(decoded_gateway: DataFrame, response_type: str = RESPONSE_TYPE,
                  keep_record: bool = False) -> DataFrame:
    """Metrics rows of every admitted response record, with arrival order (and topic) columns."""
    admitted = routed(decoded_gateway, response_type).filter(F.col("reason").isNull())
    extra = [*ARRIVAL_ORDER, *(["topic"] if keep_record else [])]
    return admitted.select(*_metric_columns(), *[F.col(c) for c in extra])


def metrics(decoded_gateway: DataFrame, response_type: str = RESPONSE_TYPE) -> DataFrame:
    """One metrics row per key, the earliest record winning."""
    rows = loadable_rows(decoded_gateway, response_type)
    return first_per_key(rows, METRICS_KEY, list(ARRIVAL_ORDER)).select(*METRICS_COLUMNS)


def classified(decoded_gateway: DataFrame, response_type: str = RESPONSE_TYPE) -> DataFrame:
    """Every response envelope as a metrics row, with the ``reason`` it cannot be loaded (NULL: it can)."""
    excess = F.when(F.col("reason") == "cost_bound", operator.sub(*waste_and_cost()))
    return routed(decoded_gateway, response_type).select(*_metric_columns(), *ARRIVAL_ORDER, "topic", "reason", excess.alias("excess"))


def rejected(rows: DataFrame) -> DataFrame:
    """The quarantine rows among classified responses."""
    return (rows.filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", "tenant_id", "response_event_id", "excess", "raw")
            .dropDuplicates(RECORD_ID))


def rejects(decoded_gateway: DataFrame, response_type: str = RESPONSE_TYPE) -> DataFrame:
    """Quarantine: response envelopes the metrics load drops, with the first reason."""
    return rejected(classified(decoded_gateway, response_type))


def cost_bound_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flattened metrics rows into (within the cost bound, violating)."""
    waste = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in WASTE_USD), F.lit(0.0))
    ok = waste <= F.coalesce(F.col("total_cost_usd"), F.lit(0.0)) + F.lit(COST_TOLERANCE_USD)
    return rows.filter(ok), rows.filter(~ok)
