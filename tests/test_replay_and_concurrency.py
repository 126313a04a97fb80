"""Replaying stored responses, requests in flight and the gateway's tool names, on rows made up for the tests."""

from __future__ import annotations

import json

from builders import gateway_g1, proxy_p1, record, records_df, response, ts
from eventloom.jobs import batch
from eventloom.operators import tool_calls
from eventloom.plans.ingest import decode_gateway
from eventloom.plans.response_reports import peak_concurrency, replay_differences, replay_summary
from eventloom.plans.tool_call_reports import tool_name_map

STORED = "time timestamp, tenant_id string, response_event_id string, model string, http_status int, tags string, vendor string, raw string"


def replay(spark, rows):
    found = replay_differences(spark.createDataFrame(rows, STORED))
    summary = {r["column_name"]: (r["same"], r["filled"], r["lost"], r["changed"]) for r in replay_summary(found, len(rows)).collect()}
    return found.collect(), summary


def test_replay_tells_filled_lost_changed_and_same_values(spark):
    at = ts("2026-05-04T10:00:00Z")
    sent = response(vendor="v1", workflow="w", assurance={"tag_findings": {"b": 1, "a": [1, 2]}})
    untimed = response(vendor="v1")
    del untimed["time"]
    rows = [
        (at, "t1", "resp-1", "m1", 200, '{ "a": [1,2], "b": 1 }', None, json.dumps(sent)),
        (ts("2026-05-04T11:30:00Z"), "t1", "resp-1", "other", None, None, "v1", json.dumps(untimed)),
        (at, "t1", "r3", "m1", None, None, None, json.dumps([sent])),
        (at, None, "r4", None, None, None, None, None),
    ]
    found, summary = replay(spark, rows)
    assert len(summary) == 68 and "raw" not in summary
    assert summary["time"] == (4, 0, 0, 0)
    assert summary["model"] == (2, 0, 1, 1)
    assert summary["http_status"] == (3, 1, 0, 0)
    assert summary["tags"] == (4, 0, 0, 0)
    assert summary["vendor"] == (3, 1, 0, 0)
    assert summary["workflow"] == (3, 1, 0, 0)  # the table lacks this column
    assert summary["response_event_id"] == (2, 0, 2, 0)
    assert {(r["stored_value"], r["replayed_value"]) for r in found if r["column_name"] == "model"} == {("other", "m1"), ("m1", None)}


def test_replay_of_an_empty_table_lists_every_column(spark):
    found, summary = replay(spark, [])
    assert not found and len(summary) == 68 and set(summary.values()) == {(0, 0, 0, 0)}


def test_replayed_values_equal_the_json_members(spark, small_tables):
    stored = spark.read.parquet(f"{small_tables}/stored_metrics.parquet").collect()
    summary = {r["column_name"]: r for r in batch.metrics_replay_diff(spark, small_tables).collect()}
    for column, path in {"model": ["model"], "agent_id": ["agent_context", "agent_id"], "http_status": ["http_status"],
                         "cache_read_tokens": ["token_accounting", "cache_read_tokens"]}.items():
        kinds = dict.fromkeys(("same", "filled", "lost", "changed"), 0)
        for row in stored:
            new = json.loads(row["raw"])["data"]
            for name in path:
                new = (new or {}).get(name)
            old = row.asDict().get(column)
            kinds["same" if old == new else "filled" if old is None else "lost" if new is None else "changed"] += 1
        assert {k: summary[column][k] for k in kinds} == kinds, column


def test_requests_in_flight_across_hours_and_at_one_instant(spark):
    rows = [
        ("v", "m", ts("2026-05-04T10:00:10Z"), 10_000),         # ends as the next begins
        ("v", "m", ts("2026-05-04T10:00:20Z"), 10_000),
        ("v", "m", ts("2026-05-04T12:00:00Z"), 2 * 3_600_000),  # all of the hours 10 and 11
        ("v", "m", ts("2026-05-04T11:59:30Z"), 5_000),
        (None, "m", ts("2026-05-04T10:00:00.001Z"), 2),         # one millisecond on each side of the hour
        ("v", None, ts("2026-05-04T10:00:00Z"), 0),
        ("v", None, ts("2026-05-04T10:00:00Z"), None),
    ]
    metrics = spark.createDataFrame(rows, "vendor string, model string, time timestamp, end_to_end_ms int")
    got = {(r["vendor"], r["hour"].hour): (r["requests"], r["peak"], r["peak_at"]) for r in
           peak_concurrency(metrics).collect()}

    def at(text):
        return ts(text).replace(tzinfo=None)
    assert got == {
        ("v", 10): (3, 2, at("2026-05-04T10:00:00Z")),
        ("v", 11): (2, 2, at("2026-05-04T11:59:25Z")),
        (None, 9): (1, 1, at("2026-05-04T09:59:59.999Z")),
        (None, 10): (1, 1, at("2026-05-04T10:00:00Z")),
    }


def test_tool_names_come_from_calls_with_one_event_on_each_side(spark):
    rows = [
        record(proxy_p1()), record(gateway_g1()), record(gateway_g1()),
        record(proxy_p1(eid="p2", call_id="c2", server_id="")), record(gateway_g1(eid="g2", call_id="c2")),
        record(proxy_p1(eid="p3", call_id="c3", tool="erase")), record(proxy_p1(eid="p4", call_id="c3", tool="erase")),
        record(gateway_g1(eid="g3", call_id="c3")),
        record(proxy_p1(eid="p5", call_id=None)), record(gateway_g1(eid="g5", call_id=None)),
    ]
    sightings = tool_calls.admitted_rows(decode_gateway(records_df(spark, rows), "tool_call"))
    got = {tuple(r) for r in tool_name_map(sightings).collect()}
    assert got == {("mcp__napkin__draw", "napkin", "draw", 1, 0.5), ("mcp__napkin__draw", None, "draw", 1, 0.5)}
