"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["deaths", "vaccinations", "housing", "candles", "ticks", "fills"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    """Order of rows; numbers count to nine digits, so that rounding errors don't change it."""
    return tuple((x is None, str(type(x)), f"{x:.9g}" if isinstance(x, float) else str(x)) for x in row)


def _equal(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b


def canonical(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return canonical([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return canonical(con.execute(sql).fetchall())


def assert_same(got, want, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert _equal(a, b), f"{label}: row {i} differs:\n  got  {a}\n  want {b}"
