"""Named Parquet tables under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.sources.bus import BUS_RECORD_SCHEMA

STORED_TOOL_CALLS_DDL = (
    "occurred_at timestamp, tenant_id string, event_id string, gateway_event_id string, "
    "token_id string, owner_sub string, user_id string, agent_id string, source_app string, "
    "flow_id string, step_id string, tool_call_id string, tool_name string, server_id string, "
    "observed_by string, outcome string, duration_ms int, round_trip_ms int, result_bytes bigint, "
    "result_tokens_est int, reduced_bytes bigint, findings string, scan_skipped boolean"
)

STORED_CATALOGUE_DDL = (
    "snapshot_at timestamp, server_id string, tool_name string, schema_bytes int, "
    "observed_by string, tenant_id string"
)


class Tables:
    """Reads ``<root>/<name>.parquet`` with fixed schemas for the engine's inputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    @property
    def gateway_records(self) -> DataFrame:
        return self.read("gateway_records", BUS_RECORD_SCHEMA)

    @property
    def activity_records(self) -> DataFrame:
        return self.read("activity_records", BUS_RECORD_SCHEMA)

    @property
    def stored_tool_calls(self) -> DataFrame:
        return self.read("stored_tool_calls", STORED_TOOL_CALLS_DDL)

    @property
    def stored_catalogue(self) -> DataFrame:
        return self.read("stored_catalogue", STORED_CATALOGUE_DDL)

    @property
    def stored_metrics(self) -> DataFrame:
        return self.read("stored_metrics")

    @property
    def declared_fields(self) -> DataFrame:
        return self.read("declared_fields")
