"""Streams end with the same tables as the batch loads, across stops, restarts and replays."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from builders import empty_stored_tool_calls, envelope, proxy_p1, record, records_df
from eventloom.config import RESPONSE_TYPE
from eventloom.sinks.targets import catalogue_table, metrics_table, tool_call_table
from eventloom.streaming.writers import (
    CatalogueWriter,
    ResponseWriter,
    ToolCallWriter,
)

PARTS = 4


@pytest.fixture(scope="module")
def workdir():
    path = tempfile.mkdtemp(prefix="eventloom-streams-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def split(table_file: str, out_dir: str, parts: int = PARTS) -> list[str]:
    """Cut a record table into ``parts`` files in timestamp order, as a landing folder would receive them."""
    t = pq.read_table(table_file).sort_by("timestamp")
    step = -(-t.num_rows // parts)
    os.makedirs(out_dir, exist_ok=True)
    files = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        files.append(path)
    return files


@pytest.mark.parametrize("target", ["metrics", "tool_calls", "catalogue"])
def test_batches_are_held_in_files_not_in_memory(spark, tmp_path, monkeypatch, target):
    # Made-up envelopes: a task reads a cached partition whole, however large it is.
    def refuse(*_):
        raise AssertionError("a batch is cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    make = {"metrics": metrics_table, "tool_calls": tool_call_table, "catalogue": catalogue_table}[target]
    table, rejects = make(spark, f"{tmp_path}/{target}"), f"{tmp_path}/rejects"
    if target == "tool_calls":
        table.initialize(empty_stored_tool_calls(spark))
    writer = {"metrics": lambda: ResponseWriter(table, rejects), "tool_calls": lambda: ToolCallWriter(table, rejects),
              "catalogue": lambda: CatalogueWriter(table)}[target]()
    response = envelope(RESPONSE_TYPE, {"tenant_id": "t1", "response_event_id": "r1",
                                        "tools_offered": [{"name": "draw", "schema_bytes": 10}]})
    writer(records_df(spark, [record(response), record(proxy_p1())]), 0)
    assert table.read().count() == 1
