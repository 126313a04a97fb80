"""Envelope decoding: what counts as a JSON object, and RFC 3339 times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import record, records_df
from eventloom.functions.json import whole_number_members
from eventloom.functions.times import rfc3339_timestamp
from eventloom.operators import activity
from eventloom.operators.envelopes import ACTIVITY_ENVELOPE, TOOL_CALL_ENVELOPE, decode


def test_object_test_separates_junk_from_objects(spark):
    # Values made up for the test: junk bytes, a cut-short object, an array, a
    # bare string, and objects with a wrong-typed member.
    values = {
        b"\x00\x01binary\xef\x8a": False,
        b'{"specversion":"1.0","type":"dev.gate': False,
        b'[{"specversion":"1.0"}]': False,
        b'"just text"': False,
        b'{"specversion":"1.0","data":{"duration_ms":"slow"}}': True,
        b'{"specversion":"1.0","data":{"duration_ms":123456789012345678901234567890}}': True,
        b"{}": True,
        b'{"a":1} trailing': False,
        b'{"a":1}{"b":2}': False,
        b'{"a":1},{"b":2}': False,
        b'{"a":1}] {': False,
        b"{'a':1}": False,
        b'{"a":NaN}': False,
        b'{"data":{"duration_ms":"slow"}} trailing': False,
        b' {"a":1}\n': True,
    }
    rows = [record(v, offset=i) for i, v in enumerate(values)]
    got = {r["offset"]: r["is_object"] for r in decode(records_df(spark, rows), TOOL_CALL_ENVELOPE).collect()}
    assert got == {i: expected for i, expected in enumerate(values.values())}


def test_version_and_payload_rules_of_activity(spark):
    # Values made up for the test: versions and payloads of several JSON types.
    head = '{"id":"e","type":"t","specversion":'
    values = {
        head + '1.0}': "bad_version",
        head + '"1.0","data":{"a":1,"a":2}}': None,
        head + '"1.0","data":[1]}': None,
        head + '"1.0","data":"{\\"a\\":1}"}': None,
        head + '"1.0","data":"{\\"a\\":1} x"}': "bad_data",
        head + '"1.0","data":"{\'a\':1}"}': "bad_data",
        head + '"1.0","data":""}': "bad_data",
    }
    rows = [record(v.encode(), offset=i) for i, v in enumerate(values)]
    judged = activity.with_reason(decode(records_df(spark, rows), ACTIVITY_ENVELOPE)).collect()
    assert {r["offset"]: r["reason"] for r in judged} == dict(enumerate(values.values()))


def test_only_unquoted_whole_numbers_count(spark):
    df = spark.createDataFrame([('{"a":3,"b":"3","c":1.5,"d":null,"e":{"x":1},"f":-2}',), ("[1]",), (None,)], "s string")
    got = [r[0] for r in df.select(whole_number_members(F.col("s"))).collect()]
    assert got == [{"a": 3, "f": -2}, None, None]


def test_rfc3339_times(spark):
    cases = {
        "2026-05-04T10:00:00Z": dt.datetime(2026, 5, 4, 10),
        "2026-05-04T12:00:00.123456789+02:00": dt.datetime(2026, 5, 4, 10, 0, 0, 123456),
        "2026-05-04t10:00:00z": dt.datetime(2026, 5, 4, 10),
        "05/04/2026 10:00": None,
        "2026-05-04": None,
        "not-a-time": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", rfc3339_timestamp(F.col("s")).alias("t")).collect()}
    for text, expected in cases.items():
        value = got[text]
        assert (value.replace(tzinfo=None) if value else None) == expected, text
