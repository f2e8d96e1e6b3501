"""Comparison helpers: Spark rows against DuckDB rows, as exact multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["click_log", "text_lines", "socket_lines", "choice_lists"]


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(got, expected, label=""):
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
        )


def assert_matches_sql(df, con, sql, label=""):
    columns = df.columns
    assert_same_rows(rows_of(df, columns), duck_rows(con, sql, columns), label)
