"""Compare a Spark DataFrame with the result of reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["reviews", "products", "review_lines", "product_lines", "rating_lines", "stop_words"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return v.tz_convert("UTC").value // 1000
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is None:
                ts = ts.tz_localize("UTC")
            return ts.value // 1000 if hasattr(v, "hour") else str(v)[:10]
        except Exception:
            return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(records, cols, digits):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], digits) for c in cols))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "t", str(x)) for x in t))


def spark_rows(df, digits=6):
    cols = df.columns
    recs = [r.asDict(recursive=True) for r in df.collect()]
    return cols, rows_of(recs, cols, digits)


def duck_rows(con, sql, digits=6):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    recs = [dict(zip(cols, row)) for row in res.fetchall()]
    return cols, rows_of(recs, cols, digits)


def assert_same(df, con, sql, digits=6):
    scols, srows = spark_rows(df, digits)
    dcols, drows = duck_rows(con, sql, digits)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: {len(srows)} vs {len(drows)}"
    for i, (a, b) in enumerate(zip(srows, drows)):
        assert a == b, f"row {i} differs:\n spark={a}\n sql  ={b}"
