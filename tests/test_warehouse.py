"""Batch loads that write tables: what they insert, replace and leave alone."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import types as T

from builders import catalogue_event, record, records_df
from eventloom.jobs.context import Loads
from eventloom.operators.keys import first_per_key_by_date
from eventloom.plans.ingest import catalogue_snapshots, decode_gateway
from eventloom.sinks.tables import KeyedTable

DDL = "at timestamp, id string, n int"
DAY = [dt.datetime(2026, 5, d, 12) for d in range(1, 5)]


def files(folder: Path) -> dict[str, int]:
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["at", "id"], T.StructType.fromDDL(DDL), "at", "day")
    table.append_new(spark.createDataFrame([(DAY[0], "a", 1), (DAY[1], "b", 1), (DAY[2], "c", 1)], DDL))
    return table


def test_replacing_rows_writes_only_their_dates(spark, table):
    before = files(Path(table.path))
    deletes = spark.createDataFrame([(DAY[0], "a", 1), (DAY[2], "c", 1)], DDL)
    inserts = spark.createDataFrame([(DAY[2], "c", 2), (DAY[3], "a", 2)], DDL)
    assert table.replace(deletes, inserts) == 2
    assert sorted((r["at"].day, r["id"], r["n"]) for r in table.read().collect()) == [(2, "b", 1), (3, "c", 2), (4, "a", 2)]
    unchanged = {k: v for k, v in before.items() if k.startswith("day=2026-05-02")}
    assert unchanged and unchanged.items() <= files(Path(table.path)).items()
    assert table.replace(deletes.limit(0), inserts.limit(0)) == 0


def test_records_are_parsed_once_for_a_merged_table(spark, sf0001):
    plan = Loads(spark, sf0001).tool_calls()._jdf.queryExecution().executedPlan().toString()
    assert "gateway_records" not in plan


def test_a_tool_with_a_repeated_key_costs_no_other(spark):
    # Made up for this test: the second tool names its size twice.
    text = '[{"name": "a", "schema_bytes": 1}, {"name": "b", "schema_bytes": 2, "schema_bytes": 3}, 7, "x", null, {"name": "c"}]'
    event = json.dumps(catalogue_event(tools="TOOLS")).replace('"TOOLS"', text)
    got = catalogue_snapshots(decode_gateway(records_df(spark, [record(event)]), "catalogue")).collect()
    assert sorted((r.tool_name, r.schema_bytes) for r in got) == [("a", 1), ("b", 3), ("c", None)]


def test_first_load_moves_rows_once(spark):
    start = dt.datetime(2026, 5, 4, 22, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(start + dt.timedelta(hours=n % 5), f"e{n % 10}", n) for n in range(40)],
                                 "time timestamp, event_id string, offset bigint")
    unique = first_per_key_by_date(rows, ["time", "event_id"], "time", ["offset"])
    assert sorted(r["offset"] for r in unique.collect()) == list(range(10))
    assert unique._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1
