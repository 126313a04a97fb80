"""Activity admission, projection and quarantine."""

from __future__ import annotations

import datetime as dt

from builders import record, records_df
from eventloom.operators import activity

TOPIC = "app.activity.documents"


def event(eid="a1", **over):
    env = {"specversion": "1.0", "id": eid, "source": "/docs", "type": "doc.created",
           "time": "2026-05-04T10:00:00Z", "tenantid": "t1", "userid": "u1", "severity": "info",
           "frameworks": ["SOC2"], "data": {"title": "x"}}
    env.update(over)
    return env


def load(spark, rows):
    return activity.events(records_df(spark, rows))


def test_only_activity_and_compliance_topics_are_read(spark):
    rows = [record(event("a"), topic=TOPIC), record(event("b"), topic="app.compliance.audit"),
            record(event("c"), topic="app.activityfeed"), record(event("d"), topic="legacy.activity.x")]
    assert sorted(r["event_id"] for r in load(spark, rows).collect()) == ["a", "b"]


def test_defaults_and_kept_values(spark):
    rows = [record(event("a", time=None, tenantid=None, frameworks=["PCI-DSS, v4.0", None], severity="HIGH"),
                   topic=TOPIC, at="2026-05-04T12:00:00Z")]
    r = load(spark, rows).first()
    assert r["time"].replace(tzinfo=None) == dt.datetime(2026, 5, 4, 12)
    assert r["tenant_id"] == "" and r["severity"] == "HIGH"
    assert r["frameworks"] == ["PCI-DSS, v4.0", None]


def test_rejects_carry_the_first_reason(spark):
    rows = [record("{broken", topic=TOPIC), record(event("v", specversion="0.3"), topic=TOPIC),
            record(event(""), topic=TOPIC), record(event("p", data="plain text payload"), topic=TOPIC),
            record(event("ok", data='{"a": 1}'), topic=TOPIC), record(event("arr", data=[1, 2]), topic=TOPIC)]
    reasons = sorted(r["reason"] for r in activity.rejects(records_df(spark, rows)).collect())
    assert reasons == ["bad_data", "bad_version", "no_id", "not_json"]
    assert sorted(r["event_id"] for r in load(spark, rows).collect()) == ["arr", "ok"]


def test_resend_without_time_is_a_second_row(spark):
    rows = [record(event("a"), topic=TOPIC, at="2026-05-04T10:00:01Z"),
            record(event("a", time=None), topic=TOPIC, at="2026-05-04T10:05:00Z"),
            record(event("a"), topic=TOPIC, at="2026-05-04T10:06:00Z")]
    assert load(spark, rows).count() == 2


def test_frameworks_that_are_not_arrays_read_null(spark):
    r = load(spark, [record(event("a", frameworks="SOC2"), topic=TOPIC)]).first()
    assert r["frameworks"] is None and r["event_id"] == "a"


def test_members_of_the_wrong_type_read_null(spark):
    rows = [record(event("a", source=5, severity={"level": "high"}, userid=["u1"]), topic=TOPIC),
            record(event(7), topic=TOPIC), record(event("v", specversion=1.0), topic=TOPIC)]
    got = load(spark, rows).collect()
    assert [(r["event_id"], r["source"], r["severity"], r["user_id"]) for r in got] == [("a", None, None, None)]
    reasons = sorted(r["reason"] for r in activity.rejects(records_df(spark, rows)).collect())
    assert reasons == ["bad_version", "no_id"]
