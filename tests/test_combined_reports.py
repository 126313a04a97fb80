"""Reports over several event streams, compared with plain Python over the loaded tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventloom.jobs import batch
from eventloom.operators.responses import DECOMPOSITION_USD


def test_flow_timeline_and_user_trail_list_every_entry_once(spark, small_tables):
    calls = batch.ingest_tool_calls(spark, small_tables).collect()
    metrics = batch.ingest_responses(spark, small_tables).drop("raw").collect()
    events = batch.ingest_activity(spark, small_tables).drop("raw", "data").collect()

    flows = defaultdict(list)
    for r in metrics:
        flows[r["tenant_id"], r["flow_id"]].append((r["time"], "response", r["response_event_id"]))
    for r in calls:
        flows[r["tenant_id"], r["flow_id"]].append((r["occurred_at"], "tool_call", r["event_id"]))
    expected = []
    for (tenant, flow), steps in flows.items():
        steps.sort()
        for i, (at, kind, event) in enumerate(steps):
            gap = (at - steps[i - 1][0]).total_seconds() if i else None
            expected.append((tenant, flow, i + 1, kind, at, event, gap))
    got = [(r["tenant_id"], r["flow_id"], r["position"], r["kind"], r["at"], r["event_id"], r["gap_s"])
           for r in batch.flow_timeline(spark, small_tables).collect()]
    assert sorted(got, key=str) == sorted((e for e in expected if e[1] is not None), key=str)

    users = Counter((r["tenant_id"], r["user_id"], "activity") for r in events if r["user_id"])
    users += Counter((r["tenant_id"], r["user_id"], "response") for r in metrics if r["user_id"])
    users += Counter((r["tenant_id"], r["user_id"], "tool_call") for r in calls if r["user_id"])
    trail = batch.user_audit_trail(spark, small_tables).collect()
    assert Counter((r["tenant_id"], r["user_id"], r["kind"]) for r in trail) == users


def test_every_record_is_accounted_for(spark, small_tables):
    days = batch.load_reconciliation(spark, small_tables).collect()
    assert all(d["records"] == d["rejected"] + d["repeated"] + d["loaded"] for d in days)
    assert all(min(d["rejected"], d["repeated"], d["loaded"]) >= 0 for d in days)

    def total(load, column):
        return sum(d[column] for d in days if d["load"] == load)
    assert total("activity", "loaded") == batch.ingest_activity(spark, small_tables).count()
    assert total("response", "loaded") == batch.ingest_responses(spark, small_tables).count()
    assert total("activity", "rejected") == batch.activity_rejects(spark, small_tables).count()
    assert total("response", "rejected") == batch.response_rejects(spark, small_tables).count()
    assert total("tool_call", "rejected") == batch.tool_call_rejects(spark, small_tables).count()


def test_unanswered_requests_have_no_metrics_row(spark, small_tables):
    answered = {(r[0], r[1]) for r in
                batch.ingest_responses(spark, small_tables).select("tenant_id", "request_event_id").collect()}
    sent = (batch.gateway_unroutable(spark, small_tables).filter("reason = 'request'")
            .select(F.get_json_object("raw", "$.data.tenant_id"), F.get_json_object("raw", "$.data.request_event_id"))
            .collect())
    expected = Counter((r[0], r[1]) for r in sent if r[1] and (r[0], r[1]) not in answered)
    got = batch.unanswered_requests(spark, small_tables).collect()
    assert {(r["tenant_id"], r["request_event_id"]): r["records"] for r in got} == expected
    assert len(got) == len(expected)


def test_backfill_fills_only_missing_values(spark, small_tables):
    filled = batch.metrics_raw_backfill(spark, small_tables)
    sent = F.get_json_object("raw", "$.data.token_accounting.total_cost_usd").cast("double")
    rows = filled.withColumn("sent", sent).collect()
    stored = {(r["time"], r["tenant_id"], r["response_event_id"]): r
              for r in spark.read.parquet(f"{small_tables}/stored_metrics.parquet").collect()}
    assert len(rows) == len(stored)
    for r in rows:
        old = stored[r["time"], r["tenant_id"], r["response_event_id"]]
        assert r["total_cost_usd"] == (r["sent"] if old["total_cost_usd"] is None else old["total_cost_usd"])
        assert all(old[c] is None or r[c] == old[c] for c in DECOMPOSITION_USD)
    assert "cache_aware_total_cost_usd" in filled.columns
