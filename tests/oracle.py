"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["event_log", "export_lines", "scored_users", "model_runs", "event_deliveries"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if math.isnan(x) and math.isnan(y):
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
            if not rows_close(list(x), list(y), rel, abs_tol):
                return False
        else:
            if _norm(x, 9) != _norm(y, 9):
                return False
    return True


def assert_matches(spark_df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns, same row count and, after sorting, the same rows."""
    got = spark_df.collect()
    cols = spark_df.columns
    res = con.execute(sql)
    exp_cols = [d[0] for d in res.description]
    exp = res.fetchall()
    assert cols == exp_cols, f"columns differ: {cols} vs {exp_cols}"
    assert len(got) == len(exp), f"row count {len(got)} vs {len(exp)}"
    g = sorted((tuple(_norm(v, 6) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v, 6) for v in r) for r in exp), key=_key)
    g_full = sorted((tuple(r) for r in got), key=lambda r: _key(tuple(_norm(v, 6) for v in r)))
    e_full = sorted((tuple(r) for r in exp), key=lambda r: _key(tuple(_norm(v, 6) for v in r)))
    for i, (x, y) in enumerate(zip(g_full, e_full)):
        assert rows_close(list(x), list(y), rel, abs_tol), f"row {i} differs:\n spark {x}\n duck  {y}"
    assert len(g) == len(e)
