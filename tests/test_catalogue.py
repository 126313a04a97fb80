"""Hourly tool snapshots: explosion, admission, normalisation and insert-once."""

from __future__ import annotations

import datetime as dt

from builders import catalogue_event, empty_stored_catalogue, record, records_df, response
from eventloom.plans.ingest import catalogue_new_rows, catalogue_snapshots, decode_gateway, ingest_catalogue


def snapshots(spark, rows):
    return [r.asDict() for r in catalogue_snapshots(decode_gateway(records_df(spark, rows), "catalogue")).collect()]


def tools(*names, size=10):
    return [{"name": n, "schema_bytes": size} for n in names]


def test_proxy_event_gives_one_row_per_tool(spark):
    rows = snapshots(spark, [record(catalogue_event(tools=tools("a", "b")))])
    assert sorted(r["tool_name"] for r in rows) == ["a", "b"]
    assert {r["tenant_id"] for r in rows} == {None} and {r["server_id"] for r in rows} == {"srv"}


def test_response_offers_give_gateway_rows_without_server(spark):
    env = response(server_id="srv-x", tools_offered=tools("mcp__x__a", "mcp__x__b"))
    rows = snapshots(spark, [record(env)])
    assert sorted((r["tool_name"], r["observed_by"], r["server_id"], r["tenant_id"]) for r in rows) == [
        ("mcp__x__a", "gateway", None, "t1"), ("mcp__x__b", "gateway", None, "t1")]


def test_empty_and_bad_reports_give_no_rows(spark):
    rows = [
        record(catalogue_event(eid="k1", tools=None)),
        record(catalogue_event(eid="k2", tools=[])),
        record("not json at all"),
        record({**catalogue_event(eid="k3", tools=tools("a")), "specversion": "0.3"}),
        record(catalogue_event(eid="k4", server=None, tools=tools("a"))),
        record(catalogue_event(eid="k5", server="   ", tools=tools("a"))),
        record(catalogue_event(eid="k6", observed_by="both", tools=tools("a"))),
        record(catalogue_event(eid="k7", tools={"name": "a"})),
        record(catalogue_event(eid="k8", observed_by="gateway", tools=tools("a"))),
        record(catalogue_event(eid="k9", tools=[{"name": "  "}, None])),
    ]
    assert snapshots(spark, rows) == []


def test_non_numeric_size_survives_as_null(spark):
    rows = snapshots(spark, [record(catalogue_event(tools=[{"name": "a", "schema_bytes": "big"}]))])
    assert [(r["tool_name"], r["schema_bytes"]) for r in rows] == [("a", None)]


def test_snapshot_time_falls_back(spark):
    rows = snapshots(spark, [
        record(catalogue_event(eid="k1", snapshot_at=None, time="2026-05-04T11:30:00Z", tools=tools("a"))),
        record(catalogue_event(eid="k2", server="s2", snapshot_at="yesterday", time=None, tools=tools("a")),
               at="2026-05-04T12:45:00Z"),
    ])
    got = {r["server_id"]: r["snapshot_at"].replace(tzinfo=None) for r in rows}
    assert got == {"srv": dt.datetime(2026, 5, 4, 11), "s2": dt.datetime(2026, 5, 4, 12)}


def test_proxy_tenant_is_kept(spark):
    rows = snapshots(spark, [record(catalogue_event(tenant="t9", tools=tools("a")))])
    assert rows[0]["tenant_id"] == "t9"


def test_null_keys_are_inserted_once(spark):
    stored = empty_stored_catalogue(spark)
    batch = [record(catalogue_event(tools=tools("a", "b")))]
    first = catalogue_new_rows(decode_gateway(records_df(spark, batch), "catalogue"), stored)
    assert first.count() == 2
    table = ingest_catalogue(decode_gateway(records_df(spark, batch), "catalogue"), stored)
    table = spark.createDataFrame(table.collect(), table.schema)
    again = catalogue_new_rows(decode_gateway(records_df(spark, [record(catalogue_event(tools=tools("a", "b")))]),
                                              "catalogue"), table)
    assert again.count() == 0


def test_reports_in_one_hour_collapse(spark):
    rows = snapshots(spark, [
        record(catalogue_event(eid="k1", snapshot_at="2026-05-04T10:05:00Z", tools=tools("a"))),
        record(catalogue_event(eid="k2", snapshot_at="2026-05-04T10:35:00Z", tools=tools("a"))),
        record(catalogue_event(eid="k3", snapshot_at="2026-05-04T10:59:59Z", tools=tools("a"))),
        record(catalogue_event(eid="k4", snapshot_at="2026-05-04T11:00:00Z", tools=tools("a"))),
    ])
    assert len(rows) == 2


def test_hour_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = catalogue_snapshots(decode_gateway(records_df(spark, [
            record(catalogue_event(snapshot_at="2026-05-04T10:20:00Z", tools=tools("a")))]), "catalogue"))
        micros = df.selectExpr("unix_micros(snapshot_at) AS m").first()["m"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2026, 5, 4, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_same_tool_from_both_observers_gives_two_rows(spark):
    rows = snapshots(spark, [record(catalogue_event(tools=tools("a"))),
                             record(response(tools_offered=tools("a")))])
    assert sorted(r["observed_by"] for r in rows) == ["gateway", "proxy"]


def test_sizes_outside_int_range_become_null(spark):
    rows = snapshots(spark, [record(catalogue_event(tools=[
        {"name": "neg", "schema_bytes": -1}, {"name": "huge", "schema_bytes": 99999999999},
        {"name": "max", "schema_bytes": 2147483647}]))])
    assert {r["tool_name"]: r["schema_bytes"] for r in rows} == {"neg": None, "huge": None, "max": 2147483647}


def test_first_report_of_a_key_wins(spark):
    rows = snapshots(spark, [
        record(catalogue_event(eid="k1", tools=tools("a", size=100)), at="2026-05-04T10:21:00Z"),
        record(catalogue_event(eid="k2", tools=tools("a", size=999)), at="2026-05-04T10:22:00Z"),
    ])
    assert [r["schema_bytes"] for r in rows] == [100]
