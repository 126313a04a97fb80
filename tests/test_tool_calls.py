"""Tool-call admission, normalisation and the merge of proxy and gateway sightings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import (
    empty_stored_tool_calls,
    gateway_g1,
    proxy_p1,
    record,
    records_df,
    tool_call,
    ts,
)
from eventloom.operators import tool_calls
from eventloom.plans.ingest import decode_gateway, ingest_tool_calls


def load(spark, stored, *batches):
    """Apply each batch of records in turn, starting from ``stored``; return rows as dicts."""
    table = stored
    for batch in batches:
        table = ingest_tool_calls(decode_gateway(records_df(spark, batch)), table)
        table = spark.createDataFrame(table.collect(), table.schema)
    return [r.asDict() for r in table.collect()]


def sightings(spark, rows):
    return [r.asDict() for r in tool_calls.sightings(decode_gateway(records_df(spark, rows))).collect()]


def test_valid_proxy_event_gives_one_row_with_findings(spark):
    rows = sightings(spark, [record(proxy_p1())])
    assert len(rows) == 1
    row = rows[0]
    assert len(row) == 23
    assert row["findings"] == '{"email":2}'
    assert row["gateway_event_id"] is None
    assert row["token_id"] == "3ee19e31-0000-4e04-b371-010000001b58"


def test_inadmissible_sightings_are_dropped(spark):
    rows = [
        record({**proxy_p1(eid="x1"), "type": "dev.gateway.other.v1"}),
        record(gateway_g1(eid="x2", tenant=None)),
        record(proxy_p1(eid="x3", tool="")),
        record(proxy_p1(eid="x4", observed_by="both")),
        record(proxy_p1(eid="x5", outcome="success")),
        record(proxy_p1(eid="")),
    ]
    assert sightings(spark, rows) == []
    reasons = {r["event_id"]: r["reason"] for r in
               tool_calls.rejects(decode_gateway(records_df(spark, rows))).collect()}
    assert reasons == {"x2": "no_tenant", "x3": "no_tool_name", "x4": "bad_observer", "x5": "bad_outcome",
                       "": "no_id"}


def test_tenantless_proxy_call_is_unattributed(spark):
    rows = sightings(spark, [record(proxy_p1(eid="a", tenant=None)), record(proxy_p1(eid="b", tenant=""))])
    assert {r["tenant_id"] for r in rows} == {"(unattributed)"}


def test_time_falls_back_to_envelope_then_record_time(spark):
    rows = sightings(spark, [
        record(proxy_p1(eid="a", occurred_at=None, time="2026-05-04T09:00:00.123456789+02:00")),
        record(proxy_p1(eid="b", occurred_at="not-a-time", time=None), at="2026-05-04T11:11:11Z"),
    ])
    got = {r["event_id"]: r["occurred_at"] for r in rows}
    assert got["a"].replace(tzinfo=None) == dt.datetime(2026, 5, 4, 7, 0, 0, 123456)
    assert got["b"].replace(tzinfo=None) == dt.datetime(2026, 5, 4, 11, 11, 11)


def test_unknown_fields_are_ignored_and_missing_ones_are_null(spark):
    rows = sightings(spark, [record(gateway_g1(no_result_basis="empty", findings=None))])
    assert len(rows) == 1 and rows[0]["server_id"] is None and rows[0]["findings"] is None
    assert rows[0]["gateway_event_id"] == "g1"


def _merged_expectations(row):
    assert row["event_id"] == "p1"
    assert row["gateway_event_id"] == "g1"
    assert row["observed_by"] == "both"
    assert row["occurred_at"].replace(tzinfo=None) == dt.datetime(2026, 5, 4, 10, 0, 0)
    assert row["tool_name"] == "draw"
    assert (row["duration_ms"], row["round_trip_ms"], row["result_tokens_est"]) == (120, 3400, 512)
    assert row["findings"] == '{"email":2}'
    assert row["scan_skipped"] is False
    assert row["agent_id"] == "agent-7"


def test_pair_merges_in_any_arrival_order(spark):
    stored = empty_stored_tool_calls(spark)
    for batches in ([[record(gateway_g1())], [record(proxy_p1())]],
                    [[record(proxy_p1())], [record(gateway_g1())]],
                    [[record(proxy_p1()), record(gateway_g1())]]):
        rows = load(spark, stored, *batches)
        assert len(rows) == 1, batches
        _merged_expectations(rows[0])


def test_redelivery_changes_nothing(spark):
    stored = empty_stored_tool_calls(spark)
    once = load(spark, stored, [record(proxy_p1()), record(gateway_g1())])
    again = load(spark, stored, [record(proxy_p1()), record(gateway_g1())], [record(gateway_g1())],
                 [record(proxy_p1()), record(gateway_g1())])
    assert again == once


def test_proxy_outcome_beats_gateway_no_result(spark):
    stored = empty_stored_tool_calls(spark)
    rows = load(spark, stored, [record(gateway_g1(outcome="no_result"))], [record(proxy_p1(outcome="ok"))])
    assert [r["outcome"] for r in rows] == ["ok"]
    alone = load(spark, stored, [record(gateway_g1(outcome="no_result"))])
    assert [r["outcome"] for r in alone] == ["no_result"]


def test_bad_token_ids_become_null(spark):
    rows = sightings(spark, [record(proxy_p1(eid="a", token_id="tok-123")), record(proxy_p1(eid="b", token_id=""))])
    assert [r["token_id"] for r in rows] == [None, None]


def test_calls_without_id_are_stored_as_they_came(spark):
    stored = empty_stored_tool_calls(spark)
    first = [record(proxy_p1(eid="a", call_id=None)), record(proxy_p1(eid="b", call_id="")),
             record(gateway_g1(eid="c", call_id=None))]
    rows = load(spark, stored, first, [first[0]])
    assert sorted(r["event_id"] for r in rows) == ["a", "b", "c"]


def test_reused_call_id_leaves_rows_unmerged(spark):
    stored = empty_stored_tool_calls(spark)
    rows = load(spark, stored, [record(proxy_p1(eid="p1", call_id="call_0"))],
                [record(proxy_p1(eid="p2", call_id="call_0")), record(gateway_g1(eid="g1", call_id="call_0"))])
    assert sorted((r["event_id"], r["observed_by"]) for r in rows) == [("g1", "gateway"), ("p1", "proxy"),
                                                                        ("p2", "proxy")]


def test_stored_partner_two_days_older_stays_apart(spark):
    stored = empty_stored_tool_calls(spark)
    rows = load(spark, stored, [record(gateway_g1(occurred_at="2026-05-02T10:00:00Z"))], [record(proxy_p1())])
    assert sorted(r["observed_by"] for r in rows) == ["gateway", "proxy"]


def test_window_bounds_are_inclusive(spark):
    stored = empty_stored_tool_calls(spark)
    on_bound = load(spark, stored, [record(gateway_g1(occurred_at="2026-05-03T10:00:00Z"))], [record(proxy_p1())])
    assert [r["observed_by"] for r in on_bound] == ["both"]
    past = load(spark, stored, [record(gateway_g1(occurred_at="2026-05-03T09:59:59.999999Z"))],
                [record(proxy_p1())])
    assert sorted(r["observed_by"] for r in past) == ["gateway", "proxy"]


def test_same_batch_sightings_merge_at_any_distance(spark):
    stored = empty_stored_tool_calls(spark)
    rows = load(spark, stored, [record(gateway_g1(occurred_at="2026-05-01T10:00:00Z")), record(proxy_p1())])
    assert [r["observed_by"] for r in rows] == ["both"]


def test_tenants_never_merge(spark):
    stored = empty_stored_tool_calls(spark)
    rows = load(spark, stored, [record(proxy_p1(tenant="t1")), record(gateway_g1(tenant="t2"))])
    assert sorted((r["tenant_id"], r["observed_by"]) for r in rows) == [("t1", "proxy"), ("t2", "gateway")]


def test_findings_that_are_not_objects_become_null(spark):
    rows = sightings(spark, [record(proxy_p1(eid="a", findings=[1, 2])), record(proxy_p1(eid="b", findings=""))])
    assert [r["findings"] for r in rows] == [None, None]


def test_merge_across_midnight_moves_the_row_to_the_proxy_date(spark):
    stored = empty_stored_tool_calls(spark)
    rows = load(spark, stored, [record(gateway_g1(occurred_at="2026-05-05T00:00:03Z"))],
                [record(proxy_p1(occurred_at="2026-05-04T23:59:58Z"))])
    assert len(rows) == 1 and rows[0]["occurred_at"].date() == dt.date(2026, 5, 4)


def test_out_of_range_integers_become_null(spark):
    rows = sightings(spark, [record(proxy_p1(duration_ms=2**31, round_trip_ms=-5, result_tokens_est=2**40))])
    assert (rows[0]["duration_ms"], rows[0]["round_trip_ms"], rows[0]["result_tokens_est"]) == (None, -5, None)


def test_hot_reused_id_stays_exact(spark):
    # Many sightings of one reused call id: every one is kept, none merges.
    stored = empty_stored_tool_calls(spark)
    batch = [record(proxy_p1(eid=f"p{i}", call_id="call_0", occurred_at=f"2026-05-04T10:{i % 60:02d}:00Z"))
             for i in range(200)]
    rows = load(spark, stored, batch)
    assert len(rows) == 200 and {r["observed_by"] for r in rows} == {"proxy"}


def test_utc_date_of_time(spark):
    df = spark.createDataFrame([(ts("2026-05-04T23:30:00Z"),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        from eventloom.functions.times import utc_date, utc_hour
        row = df.select(utc_date(F.col("t")).alias("d"), utc_hour(F.col("t")).alias("h")).first()
        assert row["d"] == dt.date(2026, 5, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["h"] is not None
