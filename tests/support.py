"""Helpers for comparing Spark results with reference results."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

INPUT_TABLES = ["gateway_records", "activity_records", "stored_tool_calls", "stored_catalogue", "declared_fields"]

# Columns holding JSON text; they compare as parsed JSON.
JSON_COLUMNS = {"data", "tags", "findings"}


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return ("json", json.dumps(json.loads(value), sort_keys=True))
        except ValueError:
            return ("text", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, "") for v in value)
    if isinstance(value, bytes | bytearray):
        return bytes(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return float(value)
    try:
        import decimal
        if isinstance(value, decimal.Decimal):
            return float(value)
    except ImportError:
        pass
    return value


def normalise(columns: list[str], rows) -> list[tuple]:
    return [tuple(_norm(r[i], c) for i, c in enumerate(columns)) for r in rows]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual_cols, actual, expected_cols, expected, label=""):
    """Multiset equality, floats within 1e-9 relative, columns matched by name."""
    assert sorted(actual_cols) == sorted(expected_cols), f"{label}: columns {actual_cols} != {expected_cols}"
    order = [expected_cols.index(c) for c in actual_cols]
    expected = [tuple(r[i] for i in order) for r in expected]
    a = sorted(normalise(actual_cols, actual), key=_sort_key)
    e = sorted(normalise(actual_cols, expected), key=_sort_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows != {len(e)} expected"
    for ra, re_ in zip(a, e):
        if not all(_close(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"{label}: row differs\n  got      {ra}\n  expected {re_}\n  columns {actual_cols}")
