"""Shared helpers of the tests: the tables folder, DuckDB views over it, row comparison."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = ("weblog_envelopes", "activity_archive", "weblog_files", "product_activity_prior")


def tables_dir(scale: str) -> str:
    """The folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalized_rows(df: pd.DataFrame) -> list[tuple]:
    """Rows as comparable tuples: timestamps as UTC microseconds, integral floats as ints."""
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime"):
            col = df[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = col.astype("datetime64[us]").astype("int64")
    df = df.astype(object).where(pd.notna(df), None)
    rows = [
        tuple(int(x) if isinstance(x, float) and x == int(x) else x for x in r) for r in df.itertuples(index=False)
    ]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(result, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The Spark result holds exactly the rows (as a multiset) and columns of the SQL."""
    got = result.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    a, b = normalized_rows(got), normalized_rows(want)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in result: {list(sa - sb)[:3]}; missing: {list(sb - sa)[:3]}"
        )
