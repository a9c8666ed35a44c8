"""Comparison helpers: a Spark result against a plain SQL statement run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("opening_positions", "trades", "quotes", "holdings")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert(None).tz_localize(None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = sorted(rows_of(actual), key=_sort_key), sorted(rows_of(expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    for ra, re_ in zip(a, e):
        for x, y, col in zip(ra, re_, actual.columns):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (col, ra, re_)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (col, ra, re_)
            else:
                assert x == y, (col, ra, re_)


def compare_with_sql(df, data_dir: str, sql: str):
    actual = df.toPandas()
    expected = duck(data_dir).execute(sql).df()
    expected = expected[list(actual.columns)] if set(expected.columns) == set(actual.columns) else expected
    assert_same_rows(actual, expected)
    return len(actual)
