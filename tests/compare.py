"""Compare a Spark DataFrame with a DuckDB query over the same source tables, as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df, exclude=()):
    cols = [c for c in df.columns if c not in exclude]
    return sorted((tuple(_norm(x) for x in r) for r in df.select(*cols).collect()), key=repr), cols


def rows_of_duck(con, sql, exclude=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in exclude]
    rows = rel.fetchall()
    idx = [rel.columns.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=repr), cols


def assert_same(df, con, sql, exclude=()):
    got, gcols = rows_of_spark(df, exclude)
    want, wcols = rows_of_duck(con, sql, exclude)
    assert gcols == wcols, f"columns differ: {gcols} vs {wcols}"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for a, b in zip(got, want):
        same = len(a) == len(b) and all(
            math.isclose(x, y, rel_tol=1e-7) if isinstance(x, float) and isinstance(y, float) else x == y
            for x, y in zip(a, b)
        )
        assert same, f"first differing row:\n spark  {a}\n duckdb {b}"
