"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("statement_lines", "statement_files", "accounts", "category_rules", "category_labels")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    """Non-float values (the match key) and float values (compared with a
    tolerance) of a normalized row."""
    key = tuple("<f>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return key, floats


def _grouped(rows):
    out = {}
    for r in rows:
        k, f = _split(tuple(_norm(x) for x in r))
        out.setdefault(k, []).append(f)
    return {k: sorted(v) for k, v in out.items()}


def _close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def compare(df, con, sql):
    """Empty string when equal, else a short description of the difference."""
    s_cols, s_rows = df.columns, df.collect()
    d_cols, d_rows = rows_of_duck(con, sql)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if len(s_rows) != len(d_rows):
        return f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    s, d = _grouped(s_rows), _grouped(d_rows)
    if s.keys() != d.keys():
        only_s = [k for k in s if k not in d][:3]
        only_d = [k for k in d if k not in s][:3]
        return f"rows differ; spark only {only_s}; duckdb only {only_d}"
    for k in s:
        if len(s[k]) != len(d[k]) or not all(_close(a, b) for a, b in zip(s[k], d[k])):
            return f"values differ for {k}: {s[k][:2]} vs {d[k][:2]}"
    return ""
