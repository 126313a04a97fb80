"""Response admission, flattening, cost bound and cache audit."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import record, records_df, response
from eventloom.operators import responses
from eventloom.plans.ingest import decode_gateway
from eventloom.plans.response_reports import cache_cost_audit


def metrics(spark, rows):
    return responses.metrics(decode_gateway(records_df(spark, rows), "response"))


def test_waste_exactly_on_the_bound_passes(spark):
    env = response(token_accounting={"total_cost_usd": 0.007004, "genuine_post_model_waste_usd": 0.007004,
                                     "reduction_mode": "combined"})
    assert metrics(spark, [record(env)]).count() == 1


def test_waste_above_cost_is_quarantined(spark):
    env = response(token_accounting={"total_cost_usd": 0.001, "projected_direct_payload_waste_usd": 0.002})
    df = records_df(spark, [record(env)])
    assert metrics(spark, [record(env)]).count() == 0
    rej = responses.rejects(decode_gateway(df, "response")).collect()
    assert [r["reason"] for r in rej] == ["cost_bound"] and abs(rej[0]["excess"] - 0.001) < 1e-12


def test_missing_ids_are_quarantined_and_empty_ones_pass(spark):
    rows = [record(response(eid="a", tenant=None)), record(response(eid="b", response_id=None)),
            record(response(eid="c", tenant="", response_id=""))]
    assert metrics(spark, rows).count() == 1
    reasons = sorted(r["reason"] for r in responses.rejects(decode_gateway(records_df(spark, rows), "response")).collect())
    assert reasons == ["no_response_id", "no_tenant"]


def test_cache_total_within_tolerance_is_not_listed(spark):
    ok = response(eid="a", response_id="x1", token_accounting={
        "total_cost_usd": 0.148908, "cache_read_cost_usd": 0.013674, "cache_aware_total_cost_usd": 0.162582})
    bad = response(eid="b", response_id="x2", token_accounting={
        "total_cost_usd": 0.1, "cache_read_cost_usd": 0.01, "cache_aware_total_cost_usd": 0.2})
    listed = cache_cost_audit(metrics(spark, [record(ok), record(bad)])).collect()
    assert [r["response_event_id"] for r in listed] == ["x2"]


def test_token_ids_are_uuids_in_lower_case(spark):
    rows = [record(response(eid="a", response_id="1", auth_token_id="3EE19E31-0000-4E04-B371-010000001B58")),
            record(response(eid="b", response_id="2", auth_token_id="3ee19e310000-4e04b371010000001b58")),
            record(response(eid="c", response_id="3", token_owner_sub=""))]
    got = {r["response_event_id"]: (r["token_id"], r["owner_sub"]) for r in metrics(spark, rows).collect()}
    assert got == {"1": ("3ee19e31-0000-4e04-b371-010000001b58", None), "2": (None, None), "3": (None, None)}


def test_absent_fields_read_null_not_zero(spark):
    row = metrics(spark, [record(response())]).first()
    assert row["cache_aware_total_cost_usd"] is None and row["reduction_mode"] is None
    assert len(row) == 69


def test_cost_bound_split_and_raw_backfill(spark):
    from eventloom.operators.responses import cost_bound_split
    from eventloom.plans.response_reports import raw_backfill
    ok = response(eid="a", response_id="1", token_accounting={"total_cost_usd": 0.01})
    bad = response(eid="b", response_id="2", token_accounting={"total_cost_usd": 0.01,
                                                                "induced_output_waste_estimated_usd": 0.5})
    flat = responses.routed(decode_gateway(records_df(spark, [record(ok), record(bad)]), "response"))
    flat = flat.select(*responses._metric_columns())
    within, violating = cost_bound_split(flat)
    assert [r["response_event_id"] for r in within.collect()] == ["1"]
    assert [r["response_event_id"] for r in violating.collect()] == ["2"]
    blanked = within.withColumn("total_cost_usd", F.lit(None).cast("double"))
    filled = raw_backfill(blanked.drop("cache_read_tokens")).first()
    assert filled["total_cost_usd"] == 0.01
