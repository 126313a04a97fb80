"""Queries without reference SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

from eventloom.jobs import batch
from eventloom.jobs.context import Loads


def test_flow_step_depth_matches_walking_parents(spark, small_tables):
    metrics = Loads(spark, small_tables).metrics().select(
        "tenant_id", "flow_id", "step_id", "parent_step_id", "time", "response_event_id").collect()
    first = {}
    for r in metrics:
        if r["flow_id"] is None or r["step_id"] is None:
            continue
        k = (r["tenant_id"], r["flow_id"], r["step_id"])
        order = (r["time"], r["response_event_id"] is not None, r["response_event_id"] or "")
        if k not in first or order < first[k][0]:
            first[k] = (order, r["parent_step_id"])
    parent = {k: v[1] for k, v in first.items()}

    def resolve(k):
        seen, path = set(), []
        cur = k
        while True:
            p = parent[cur]
            target = (cur[0], cur[1], p)
            if p is None or p == "" or target not in parent:
                return len(path), cur[2]
            if cur in seen:
                return None, None
            seen.add(cur)
            path.append(cur)
            cur = target

    expected = {k: (parent[k],) + resolve(k) for k in parent}
    got = {(r["tenant_id"], r["flow_id"], r["step_id"]): (r["parent_step_id"], r["depth"], r["root_step_id"])
           for r in batch.flow_step_depth(spark, small_tables).collect()}
    assert got == expected


def _exact_rank_ok(values, reported, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_latency_percentiles_within_rank_error(spark, small_tables):
    rows = Loads(spark, small_tables).metrics().filter("end_to_end_ms IS NOT NULL").selectExpr(
        "tenant_id", "model", "CAST(date_from_unix_date(CAST(floor(unix_micros(time) / 86400000000) AS INT)) AS STRING) AS d",
        "end_to_end_ms").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r["tenant_id"], r["model"], r["d"])].append(r["end_to_end_ms"])
    out = batch.response_latency_percentiles(spark, small_tables).collect()
    assert len(out) == len(groups)
    for r in out:
        values = groups[(r["tenant_id"], r["model"], str(r["event_date"]))]
        assert r["n"] == len(values)
        for q, col in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            assert _exact_rank_ok(values, r[col], q), (r, col)


def test_duration_percentiles_within_rank_error(spark, small_tables):
    rows = Loads(spark, small_tables).tool_calls().filter("duration_ms IS NOT NULL").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r["server_id"], r["tool_name"])].append(r["duration_ms"])
    out = batch.tool_duration_percentiles(spark, small_tables).collect()
    assert len(out) == len(groups)
    for r in out:
        values = groups[(r["server_id"], r["tool_name"])]
        assert r["n"] == len(values)
        assert _exact_rank_ok(values, r["p50_ms"], 0.5) and _exact_rank_ok(values, r["p95_ms"], 0.95)


def test_distinct_users_within_five_percent(spark, small_tables):
    events = Loads(spark, small_tables).events().selectExpr(
        "tenant_id", "CAST(date_from_unix_date(CAST(floor(unix_micros(time) / 86400000000) AS INT)) AS STRING) AS d",
        "user_id").collect()
    users, counts = defaultdict(set), defaultdict(int)
    for r in events:
        counts[(r["tenant_id"], r["d"])] += 1
        if r["user_id"] is not None:
            users[(r["tenant_id"], r["d"])].add(r["user_id"])
    out = batch.activity_distinct_users_approx(spark, small_tables).collect()
    assert len(out) == len(counts)
    for r in out:
        k = (r["tenant_id"], str(r["event_date"]))
        exact = len(users[k])
        assert r["events"] == counts[k]
        assert abs(r["users"] - exact) <= 0.05 * exact


def test_lag_percentiles_count_every_loaded_record(spark, small_tables):
    late = {(r["stream"], r["event_date"]): r["records"] for r in batch.late_rows_report(spark, small_tables).collect()}
    lag = {(r["stream"], r["event_date"]): r["rows"] for r in batch.ingest_lag_percentiles(spark, small_tables).collect()}
    assert lag == late
