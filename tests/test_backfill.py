"""Day-by-day backfill: each record day is one merge batch against the table the day before left."""

from __future__ import annotations

import shutil
import tempfile

import pytest

from builders import empty_stored_catalogue, empty_stored_tool_calls, proxy_p1, record, records_df
from eventloom.plans import backfill
from eventloom.sinks.targets import tool_call_table


@pytest.fixture()
def tables(spark):
    root = tempfile.mkdtemp(prefix="eventloom-backfill-")
    yield root
    shutil.rmtree(root, ignore_errors=True)


def write_tables(spark, root, rows):
    records_df(spark, rows).write.parquet(f"{root}/gateway_records.parquet")
    empty_stored_tool_calls(spark).write.parquet(f"{root}/stored_tool_calls.parquet")
    empty_stored_catalogue(spark).write.parquet(f"{root}/stored_catalogue.parquet")


def observers(df):
    return sorted((r["event_id"], r["observed_by"]) for r in df.collect())


def test_copies_of_a_day_are_removed_before_its_merge(spark, tables):
    day, later = "2026-05-04T10:00:01Z", "2026-05-05T10:00:01Z"
    rows = [record(proxy_p1(), at=at, offset=n) for n, at in enumerate([day, day, later])]
    table = tool_call_table(spark, f"{tables}/calls")
    table.initialize(empty_stored_tool_calls(spark))
    merged = backfill.tool_calls_by_day(records_df(spark, rows), table, f"{tables}/sightings")
    assert observers(merged) == [("p1", "proxy")]
    per_day = spark.read.parquet(f"{tables}/sightings").groupBy("record_date").count().collect()
    assert sorted(r["count"] for r in per_day) == [1, 1]
