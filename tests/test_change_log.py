"""The change-log table: replays, unfinished batches and compaction leave its rows alone."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from eventloom.jobs.context import Loads
from eventloom.sinks.change_log import ChangeLogTable
from eventloom.sinks.targets import tool_call_table
from eventloom.streaming.writers import ToolCallWriter

DDL = "at timestamp, id string, n int"
DAY = [dt.datetime(2026, 5, d, 12) for d in range(1, 5)]


@pytest.fixture
def table(spark, tmp_path):
    table = ChangeLogTable(spark, str(tmp_path / "t"), ["at", "id"], ["at", "id", "n"], "at", "day", DDL)
    table.initialize(spark.createDataFrame([(DAY[0], "a", 1), (DAY[1], "b", 1)], DDL))
    return table


def change(spark, table, batch, deletes, inserts):
    table.commit(batch, spark.createDataFrame(deletes, DDL), spark.createDataFrame(inserts, DDL))


def rows(df):
    return sorted((r["at"].day, r["id"], r["n"]) for r in df.collect())


def test_compaction_changes_no_row(spark, table):
    change(spark, table, 0, [(DAY[0], "a", 1)], [(DAY[2], "a", 2)])
    change(spark, table, 1, [], [])
    expected = [(2, "b", 1), (3, "a", 2)]
    assert rows(table.read()) == expected
    assert table.compact() == 1
    assert table.changes_since_base() == 0
    assert rows(table.read()) == rows(table.read_base()) == expected
    assert table.compact() == 1
    assert rows(table.read(before=0)) == [(1, "a", 1), (2, "b", 1)]
    change(spark, table, 2, [(DAY[1], "b", 1)], [])
    assert rows(table.read()) == [(3, "a", 2)]


def test_compaction_leaves_unchanged_dates_alone(spark, table):
    change(spark, table, 0, [(DAY[0], "a", 1)], [(DAY[2], "a", 2)])
    table.compact()
    written = sorted(p.name for p in Path(table._folder("bases/upto", 0)).glob("day=*"))
    assert written == ["day=2026-05-01", "day=2026-05-03"]
    assert rows(table.read_base()) == [(2, "b", 1), (3, "a", 2)]


def test_unfinished_folders_are_passed_over(spark, table):
    change(spark, table, 0, [], [(DAY[2], "c", 1)])
    change(spark, table, 1, [], [(DAY[3], "d", 1)])
    Path(table._folder("changes/batch_id", 1), "_SUCCESS").unlink()
    assert rows(table.read()) == [(1, "a", 1), (2, "b", 1), (3, "c", 1)]
    assert table.compact() == 0
    Path(table._folder("bases/upto", 0), "_SUCCESS").unlink()
    assert rows(table.read_base()) == [(1, "a", 1), (2, "b", 1)]
    assert rows(table.read()) == [(1, "a", 1), (2, "b", 1), (3, "c", 1)]


def test_replayed_tool_call_batch_changes_nothing(spark, sf0001, tmp_path):
    tables = Loads(spark, sf0001).tables
    table = tool_call_table(spark, str(tmp_path / "calls"))
    table.initialize(tables.stored_tool_calls)
    writer = ToolCallWriter(table, str(tmp_path / "rejects"), compact_every=1)
    writer(tables.gateway_records, 0)
    before = sorted(map(str, table.read().collect()))
    writer(tables.gateway_records, 0)
    assert sorted(map(str, table.read().collect())) == before
    writer(tables.gateway_records, 1)
    assert sorted(map(str, table.read().collect())) == before


def test_new_folder_starts_empty(spark, sf0001, tmp_path):
    table = tool_call_table(spark, str(tmp_path / "calls"))
    table.initialize(spark.createDataFrame([], table.schema))
    assert table.read().count() == 0
    ToolCallWriter(table, str(tmp_path / "rejects"))(Loads(spark, sf0001).tables.gateway_records, 0)
    assert table.read().count() > 0
