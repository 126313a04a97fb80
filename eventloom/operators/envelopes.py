"""Decoding and routing of CloudEvents envelopes carried in bus records.

The schemas are fixed and hand-written: unknown members are ignored, absent
members read NULL and a member of the wrong type reads NULL while its siblings
survive. Time members are read as text and parsed by ``rfc3339_timestamp``,
so a malformed time falls back to the next candidate instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.config import SPEC_VERSION
from eventloom.functions.json import STRICT_JSON, is_json_object, nothing_follows
from eventloom.functions.times import rfc3339_timestamp

CORRUPT = "_corrupt_record"

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
V = T.VariantType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Activity members that must be JSON strings are read as variants, so a member
# of another type can be told apart and read as NULL (see ``string_member``).
ACTIVITY_ENVELOPE = _struct(
    ("specversion", V), ("id", V), ("source", V), ("type", V), ("time", S),
    ("datacontenttype", S), ("subject", V), ("tenantid", V), ("spaceid", V),
    ("userid", V), ("requestid", V), ("severity", V), ("frameworks", T.ArrayType(S)),
    ("data", S),
)

EVENT_TIMESTAMPS = _struct(("request_received_at", S), ("response_complete_at", S), ("end_to_end_ms", L))

TOKEN_ACCOUNTING = _struct(
    ("prompt_tokens", I), ("completion_tokens", I), ("total_tokens", I),
    ("input_cost_usd", D), ("output_cost_usd", D), ("total_cost_usd", D),
    ("model_pricing_version", S),
    ("cache_creation_tokens", I), ("cache_read_tokens", I),
    ("cache_creation_cost_usd", D), ("cache_read_cost_usd", D), ("cache_aware_total_cost_usd", D),
    ("reduction_mode", S),
    ("projected_direct_payload_waste_usd", D), ("projected_reduction_relevance_usd", D),
    ("projected_reduction_slm_usd", D), ("projected_reduction_combined_usd", D),
    ("induced_output_waste_estimated_usd", D), ("genuine_post_model_waste_usd", D),
    ("context_efficiency_ratio", D),
)

ASSURANCE = _struct(
    ("inbound_count", I), ("outbound_count", I),
    ("nist_secure_resilient", I), ("nist_privacy_enhanced", I),
    ("nist_valid_reliable", I), ("nist_safe", I),
    ("tag_findings", S),
)

SCORES = _struct(("composite", I), ("cost", I), ("latency", I), ("efficacy", I),
                 ("assurance", I), ("reliability", I))

AGENT_CONTEXT = _struct(
    ("agent_id", S), ("agent_name", S), ("user_id", S), ("conversation_id", S),
    ("flow_id", S), ("principal_id", S), ("client_ip", S), ("identity_source", S),
    ("step_id", S), ("parent_step_id", S), ("flow_step_seq", I),
    ("agent_declared", S), ("agent_inferred", S), ("agent_drift", B), ("drift_source", S),
)

RESPONSE_DATA_FIELDS = (
    ("response_event_id", S), ("request_event_id", S), ("tenant_id", S), ("account_id", S),
    ("auth_token_id", S), ("token_owner_sub", S),
    ("status", S), ("http_status", I), ("finish_reason", S),
    ("vendor", S), ("model", S), ("workflow", S), ("source_app", S),
    ("workflow_declared", S), ("workflow_declared_op", S), ("workflow_inferred", S),
    ("workflow_drift", B), ("otel_map_version", S),
    ("experiment_id", S), ("experiment_variant", S),
    ("event_timestamps", EVENT_TIMESTAMPS), ("token_accounting", TOKEN_ACCOUNTING),
    ("assurance", ASSURANCE), ("scores", SCORES), ("agent_context", AGENT_CONTEXT),
)

TOOL_CALL_DATA_FIELDS = (
    ("tenant_id", S), ("token_id", S), ("owner_sub", S), ("user_id", S), ("agent_id", S),
    ("source_app", S), ("flow_id", S), ("step_id", S), ("tool_call_id", S), ("tool_name", S),
    ("server_id", S), ("observed_by", S), ("outcome", S),
    ("duration_ms", L), ("round_trip_ms", L), ("result_bytes", L), ("result_tokens_est", L),
    ("reduced_bytes", L), ("scan_skipped", B), ("occurred_at", S), ("findings", S),
)

CATALOGUE_DATA_FIELDS = (
    ("snapshot_at", S), ("server_id", S), ("observed_by", S), ("tenant_id", S),
    ("tools", T.ArrayType(S)), ("tools_offered", T.ArrayType(S)),
)


def _envelope(*data_fields: tuple[str, T.DataType]) -> T.StructType:
    seen: dict[str, T.DataType] = {}
    for name, dtype in data_fields:
        seen.setdefault(name, dtype)
    return _struct(("specversion", V), ("type", S), ("source", S), ("id", S), ("time", S),
                   ("datacontenttype", S), ("data", _struct(*seen.items())))


# Each gateway load parses only the members it reads.
RESPONSE_ENVELOPE = _envelope(*RESPONSE_DATA_FIELDS)
TOOL_CALL_ENVELOPE = _envelope(*TOOL_CALL_DATA_FIELDS)
CATALOGUE_ENVELOPE = _envelope(*CATALOGUE_DATA_FIELDS)
# All three kinds at once; member names never clash in type across kinds.
GATEWAY_ENVELOPE = _envelope(*RESPONSE_DATA_FIELDS, *TOOL_CALL_DATA_FIELDS, *CATALOGUE_DATA_FIELDS)


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT, S, True)])


def decode(records: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each record's value once with ``schema``.

    Returns ``topic, partition, offset, timestamp`` plus ``raw`` (the value as
    text, invalid UTF-8 replaced), ``env`` (the parsed envelope) and
    ``is_object`` (the value is UTF-8 text holding a JSON object). Extra record
    columns named in ``keep`` are carried along.

    The parse is produced by a one-element ``explode``: filters on ``env``
    cannot be pushed below a generator, so the JSON is parsed once per record
    instead of once per filter and projection that reads it. Copies of a record
    at one offset are not removed here; key de-duplication downstream absorbs
    them, and record-level reports remove them on their narrow projections.
    """
    text = F.col("value").cast("string")
    parsed = F.from_json(text, _with_corrupt(schema), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **STRICT_JSON})
    return (records
            .select("topic", "partition", "offset", "timestamp", *keep,
                    F.make_valid_utf8(F.col("value")).alias("raw"),
                    F.is_valid_utf8(F.col("value")).alias("_valid"),
                    F.explode(F.array(parsed)).alias("env"))
            .withColumn("is_object", _object_test())
            .drop("_valid"))


def _object_test() -> Column:
    # A clean parse proves that the text begins with an object; the corrupt column is
    # also set when one member has the wrong type, so only then is all of it checked again.
    env = F.col("env")
    return (F.col("_valid") & env.isNotNull() &
            F.when(env[CORRUPT].isNull(), nothing_follows(F.col("raw")))
             .otherwise(is_json_object(F.col("raw"))))


def string_member(member: Column) -> Column:
    """A member parsed as a variant, as text when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(member) == F.lit("STRING"), F.variant_get(member, "$", "string"))


def is_current_version(env: Column | None = None) -> Column:
    env = F.col("env") if env is None else env
    return F.coalesce(string_member(env["specversion"]) == F.lit(SPEC_VERSION), F.lit(False))


def route(decoded: DataFrame, types: Sequence[str]) -> DataFrame:
    """Keep JSON objects of the current spec version whose type is one of ``types``."""
    return decoded.filter(F.col("is_object") & is_current_version() &
                          F.col("env.type").isin(list(types)))


def envelope_time(env: Column | None = None) -> Column:
    env = F.col("env") if env is None else env
    return rfc3339_timestamp(env["time"])
