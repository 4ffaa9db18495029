"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("submissions", "keywords", "post_messages", "price_messages", "price_bars")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalized(rows, digits=6):
    return sorted((_norm(tuple(r), digits) for r in rows), key=_key)


def assert_same_rows(df, con, sql, digits=6):
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = normalized(res.fetchall(), digits)
    got = normalized(df.collect(), digits)
    assert df.columns == cols, (df.columns, cols)
    if got != expected:
        extra = [r for r in got if r not in expected][:3]
        missing = [r for r in expected if r not in got][:3]
        raise AssertionError(f"{len(got)} rows vs {len(expected)}; extra {extra}; missing {missing}")
