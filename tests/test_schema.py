"""Older rows read with the widest schema: added columns are NULL, not zero."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from eventloom.operators.schema import evolve
from eventloom.sinks.tables import KeyedTable
from eventloom.sinks.targets import metrics_table
from eventloom.sources.tables import Tables


def test_added_columns_read_null(spark):
    old = spark.createDataFrame([("t1", 0.5)], "tenant_id string, total_cost_usd double")
    target = T.StructType.fromDDL("tenant_id string, total_cost_usd double, reduction_mode string, cache_read_tokens int")
    assert [tuple(r) for r in evolve(old, target).collect()] == [("t1", 0.5, None, None)]


def test_table_written_before_a_column_was_added(spark, tmp_path):
    narrow, wide = (T.StructType.fromDDL(x) for x in ("at timestamp, id string", "at timestamp, id string, cost double"))
    at = dt.datetime(2026, 5, 1, 12)
    KeyedTable(spark, str(tmp_path), ["at", "id"], narrow, "at").append_new(spark.createDataFrame([(at, "a")], narrow))
    table = KeyedTable(spark, str(tmp_path), ["at", "id"], wide, "at")
    assert table.append_new(spark.createDataFrame([(at, "a", 1.0), (at, "b", 2.0)], wide)) == 1
    assert sorted((r["id"], r["cost"]) for r in table.read().collect()) == [("a", None), ("b", 2.0)]


def test_metrics_of_older_releases_are_taken_over(spark, sf0001, tmp_path):
    stored = Tables(spark, sf0001).stored_metrics
    table = metrics_table(spark, str(tmp_path / "metrics"))
    assert table.append_new(stored) == stored.count()
    assert len(table.columns) == 69 and table.read().filter("cache_read_tokens is not null").count() == 0
