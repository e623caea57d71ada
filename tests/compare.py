"""Comparing a Spark result with the same result stated in SQL (DuckDB)."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _norm_date(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)[:10]


def rows_of(pdf: pd.DataFrame, columns: list[str], date_columns: frozenset = frozenset()) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_date(v) if c in date_columns else _norm(v) for c, v in zip(columns, rec)))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, v) if not isinstance(v, float) else (1, round(v, 6)) for v in row)


def assert_same_rows(spark_df, sql: str, base_dir: str, float_tol: float = 1e-6) -> int:
    """Asserts the Spark DataFrame and the SQL give the same multiset of
    rows over the same columns; returns the row count."""
    columns = spark_df.columns
    dates = frozenset(f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date")
    got = rows_of(spark_df.toPandas(), columns, dates)
    want_pdf = duckdb_result(sql, base_dir)
    assert list(want_pdf.columns) == columns, (list(want_pdf.columns), columns)
    want = rows_of(want_pdf, columns, dates)
    got.sort(key=_key)
    want.sort(key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (g, w)
            else:
                assert a == b, (g, w)
    return len(got)
