"""Builders of bus records for tests. Every id, tenant and payload here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json

from eventloom.config import CATALOGUE_TYPE, GATEWAY_TOPIC, RESPONSE_TYPE, TOOL_CALL_TYPE
from eventloom.sources.bus import BUS_RECORD_SCHEMA
from eventloom.sources.tables import STORED_CATALOGUE_DDL, STORED_TOOL_CALLS_DDL

UTC = dt.timezone.utc
_offsets = itertools.count(1)

PROXY_UUID = "3EE19E31-0000-4E04-B371-010000001B58"


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from ISO text."""
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def record(value, at: str = "2026-05-04T10:00:10Z", topic: str = GATEWAY_TOPIC, partition: int = 0,
           offset: int | None = None):
    if isinstance(value, dict):
        value = json.dumps(value)
    if isinstance(value, str):
        value = value.encode("utf-8")
    return (topic, partition, next(_offsets) if offset is None else offset, ts(at), None, bytearray(value))


def records_df(spark, rows):
    return spark.createDataFrame(rows, BUS_RECORD_SCHEMA)


def envelope(etype: str, data: dict | None, eid: str = "e1", time: str | None = "2026-05-04T10:00:00Z",
             **extra) -> dict:
    env = {"specversion": "1.0", "type": etype, "id": eid, "source": "/test", "data": data}
    if time is not None:
        env["time"] = time
    env.update(extra)
    return env


def tool_call(eid: str, observed_by: str = "proxy", call_id: str | None = "c1", tenant: str | None = "t1",
              tool: str = "draw", outcome: str = "ok", occurred_at: str | None = "2026-05-04T10:00:00Z",
              time: str | None = "2026-05-04T10:00:00Z", **data) -> dict:
    body = {"tenant_id": tenant, "tool_call_id": call_id, "tool_name": tool, "observed_by": observed_by,
            "outcome": outcome}
    if occurred_at is not None:
        body["occurred_at"] = occurred_at
    body.update(data)
    return envelope(TOOL_CALL_TYPE, body, eid=eid, time=time)


def proxy_p1(**over) -> dict:
    args = dict(eid="p1", observed_by="proxy", tool="draw", occurred_at="2026-05-04T10:00:00Z",
                duration_ms=120, result_tokens_est=512, findings={"email": 2}, scan_skipped=False,
                server_id="napkin", token_id=PROXY_UUID)
    args.update(over)
    return tool_call(**args)


def gateway_g1(**over) -> dict:
    args = dict(eid="g1", observed_by="gateway", tool="mcp__napkin__draw", occurred_at="2026-05-04T10:00:05Z",
                round_trip_ms=3400, result_tokens_est=600, findings={"email": 5}, scan_skipped=True,
                agent_id="agent-7")
    args.update(over)
    return tool_call(**args)


def response(eid: str = "r1", tenant: str | None = "t1", response_id: str | None = "resp-1", **data) -> dict:
    body = {"tenant_id": tenant, "response_event_id": response_id, "model": "m1", "status": "success",
            "http_status": 200}
    body.update(data)
    return envelope(RESPONSE_TYPE, body, eid=eid)


def catalogue_event(eid: str = "k1", server: str | None = "srv", observed_by: str = "proxy", tools=None,
                    snapshot_at: str | None = "2026-05-04T10:20:00Z", tenant: str | None = None,
                    time: str | None = "2026-05-04T10:20:00Z") -> dict:
    body = {"server_id": server, "observed_by": observed_by, "tools": tools}
    if snapshot_at is not None:
        body["snapshot_at"] = snapshot_at
    if tenant is not None:
        body["tenant_id"] = tenant
    return envelope(CATALOGUE_TYPE, body, eid=eid, time=time)


def empty_stored_tool_calls(spark):
    return spark.createDataFrame([], STORED_TOOL_CALLS_DDL)


def empty_stored_catalogue(spark):
    return spark.createDataFrame([], STORED_CATALOGUE_DDL)
