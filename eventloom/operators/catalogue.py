"""Hourly snapshots of the tools on offer.

Two event kinds report toolsets: the proxy's catalogue event (one per server
per hour, its tool list in ``tools``) and the gateway's response, whose
``tools_offered`` is the toolset of the request. Each becomes one row per
tool, floored to the UTC hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.config import CATALOGUE_TYPE, RESPONSE_TYPE
from eventloom.functions.text import blank_to_null
from eventloom.functions.times import rfc3339_timestamp, utc_hour
from eventloom.operators.envelopes import envelope_time, route
from eventloom.operators.keys import ARRIVAL_ORDER, first_per_key, insert_absent, new_keys

CATALOGUE_KEY = ["snapshot_at", "server_id", "tool_name", "observed_by", "tenant_id"]
CATALOGUE_COLUMNS = ["snapshot_at", "server_id", "tool_name", "schema_bytes", "observed_by", "tenant_id"]


def _toolset_reports(catalogue_type: str, response_type: str) -> Column:
    """What each event kind says about a toolset, as one struct; NULL for other kinds."""
    data, sent = F.col("env.data"), F.coalesce(envelope_time(), F.col("timestamp"))
    nothing = F.lit(None).cast("string")
    proxy_report = F.struct(
        F.coalesce(rfc3339_timestamp(data["snapshot_at"]), sent).alias("reported_at"),
        blank_to_null(data["server_id"]).alias("server_id"), data["observed_by"].alias("observed_by"),
        data["tools"].alias("listed"))
    request_toolset = F.struct(
        sent.alias("reported_at"), nothing.alias("server_id"), F.lit("gateway").alias("observed_by"),
        data["tools_offered"].alias("listed"))
    kind = F.col("env.type")
    return F.when(kind == catalogue_type, proxy_report).when(kind == response_type, request_toolset)


def listed_tools(decoded_gateway: DataFrame, catalogue_type: str = CATALOGUE_TYPE,
                 response_type: str = RESPONSE_TYPE) -> DataFrame:
    """One row per named tool of every usable report.

    A proxy vouches for a server's tools and a gateway for a tenant's, so a
    report without that id is left out. A list's elements are parsed one by one:
    one that is no object with a name, or that repeats a member, costs no other.
    Of a repeated member the last value counts.
    """
    owner = F.when(F.col("report.observed_by") == "proxy", F.col("report.server_id")).when(
        F.col("report.observed_by") == "gateway", F.col("tenant_id"))
    reports = (route(decoded_gateway, [catalogue_type, response_type])
               .select(*ARRIVAL_ORDER, blank_to_null(F.col("env.data.tenant_id")).alias("tenant_id"),
                       _toolset_reports(catalogue_type, response_type).alias("report"))
               .filter(owner.isNotNull() & F.col("report.reported_at").isNotNull()))
    return (reports.select("*", F.posexplode("report.listed").alias("position", "element"))
            .withColumn("tool", F.from_json("element", "name string, schema_bytes bigint"))
            .select(*ARRIVAL_ORDER, "position", "tenant_id", "report.reported_at", "report.server_id",
                    "report.observed_by", F.col("tool.name").alias("tool_name"), F.col("tool.schema_bytes").alias("size"))
            .filter(F.trim("tool_name") != ""))


def normalise(tools: DataFrame) -> DataFrame:
    """Floor to the UTC hour, keep the server on proxy rows only, range-check the size."""
    return tools.select(
        utc_hour(F.col("reported_at")).alias("snapshot_at"),
        F.when(F.col("observed_by") == "proxy", F.col("server_id")).alias("server_id"),
        "tool_name",
        F.when(F.col("size").between(0, 2147483647), F.col("size").cast("int")).alias("schema_bytes"),
        "observed_by",
        "tenant_id",
        *ARRIVAL_ORDER, "position",
    )


def snapshot_rows(decoded_gateway: DataFrame, catalogue_type: str = CATALOGUE_TYPE,
                  response_type: str = RESPONSE_TYPE) -> DataFrame:
    """One row per key from the reports, the earliest record (then list position) winning."""
    rows = normalise(listed_tools(decoded_gateway, catalogue_type, response_type))
    return first_per_key(rows, CATALOGUE_KEY, [*ARRIVAL_ORDER, "position"]).select(*CATALOGUE_COLUMNS)


def new_rows(snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """Snapshot rows whose key, NULLs equal, is not stored yet: what a load inserts."""
    return new_keys(snapshots, stored.select(*CATALOGUE_KEY), CATALOGUE_KEY)


def load(snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """The catalogue table after the load."""
    return insert_absent(stored.select(*CATALOGUE_COLUMNS), snapshots, CATALOGUE_KEY)
