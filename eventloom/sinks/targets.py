"""The tables that the loads fill: their keys, columns and partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventloom.operators import activity, responses, tool_calls
from eventloom.operators.catalogue import CATALOGUE_KEY
from eventloom.operators.tool_calls import CALL_KEY, TOOL_CALL_COLUMNS
from eventloom.plans.ingest import decode_gateway
from eventloom.sinks.change_log import ChangeLogTable
from eventloom.sinks.tables import KeyedTable
from eventloom.sources.bus import BUS_RECORD_SCHEMA, RECORD_ID
from eventloom.sources.tables import STORED_CATALOGUE_DDL, STORED_TOOL_CALLS_DDL


def _schema(spark: SparkSession, load: Callable[[DataFrame], DataFrame]) -> T.StructType:
    """What a load makes of bus records, found without running it; always the widest schema of its table."""
    return load(spark.createDataFrame([], BUS_RECORD_SCHEMA)).schema


def events_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, activity.EVENT_KEY, _schema(spark, activity.events), "time")


def metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = _schema(spark, lambda records: responses.metrics(decode_gateway(records, "response")))
    return KeyedTable(spark, path, responses.METRICS_KEY, schema, "time")


def calls_table(spark: SparkSession, path: str) -> KeyedTable:
    """Tool calls as batch loads keep them: a merge writes the dates anew that hold replaced rows."""
    return KeyedTable(spark, path, CALL_KEY, T.StructType.fromDDL(STORED_TOOL_CALLS_DDL), "occurred_at", "occurred_date")


def tool_call_table(spark: SparkSession, path: str) -> ChangeLogTable:
    """Tool calls as streams keep them: every micro-batch adds a small change set."""
    return ChangeLogTable(spark, path, CALL_KEY, TOOL_CALL_COLUMNS, "occurred_at", "occurred_date", schema=STORED_TOOL_CALLS_DDL)


def catalogue_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, CATALOGUE_KEY, T.StructType.fromDDL(STORED_CATALOGUE_DDL), "snapshot_at", "snapshot_date")


def rejects_table(spark: SparkSession, path: str, kind: str) -> KeyedTable:
    """Quarantined records of the ``activity``, ``response`` or ``tool_call`` load, once each."""
    rejects = {"activity": activity.rejects,
               "response": lambda records: responses.rejects(decode_gateway(records, "response")),
               "tool_call": lambda records: tool_calls.rejects(decode_gateway(records, "tool_call"))}[kind]
    return KeyedTable(spark, path, RECORD_ID, _schema(spark, rejects), None)
