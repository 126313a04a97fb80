"""Properties of the tool-call merge over generated sightings (ids and times are made up)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import empty_stored_tool_calls, record, records_df, tool_call
from eventloom.plans.ingest import decode_gateway, ingest_tool_calls

BASE = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def iso(minutes: int) -> str:
    return (BASE + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%SZ")


def apply(spark, batches):
    table = empty_stored_tool_calls(spark)
    for batch in batches:
        if batch:
            table = ingest_tool_calls(decode_gateway(records_df(spark, batch), "tool_call"), table)
            table = spark.createDataFrame(table.collect(), table.schema)
    return sorted(tuple(r) for r in table.collect())


pairs = st.lists(st.tuples(st.integers(0, 600), st.integers(0, 1200), st.booleans(), st.booleans()),
                 min_size=1, max_size=4)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(calls=pairs, split=st.integers(0, 8))
def test_unambiguous_pairs_merge_the_same_in_any_order(spark, calls, split):
    # Each call has at most one proxy and one gateway sighting, less than a day apart.
    sightings = []
    for i, (p_min, g_min, with_p, with_g) in enumerate(calls):
        if with_p or not with_g:
            sightings.append(record(tool_call(f"p{i}", "proxy", f"c{i}", occurred_at=iso(p_min), duration_ms=i)))
        if with_g:
            sightings.append(record(tool_call(f"g{i}", "gateway", f"c{i}", tool=f"mcp__s__t{i}",
                                              occurred_at=iso(g_min), round_trip_ms=i)))
    together = apply(spark, [sightings])
    cut = split % (len(sightings) + 1)
    assert apply(spark, [sightings[:cut], sightings[cut:]]) == together
    assert apply(spark, [sightings[cut:], sightings[:cut]]) == together


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(calls=pairs, reused=st.booleans())
def test_redelivery_changes_nothing(spark, calls, reused):
    sightings = []
    for i, (p_min, g_min, with_p, with_g) in enumerate(calls):
        call = "call_0" if reused else f"c{i}"
        sightings.append(record(tool_call(f"p{i}", "proxy", call, occurred_at=iso(p_min))))
        if with_g:
            sightings.append(record(tool_call(f"g{i}", "gateway", call, occurred_at=iso(g_min))))
    once = apply(spark, [sightings])
    assert apply(spark, [sightings, sightings]) == once
