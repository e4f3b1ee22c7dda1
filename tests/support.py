"""Helpers shared by the tests: row normalisation and DuckDB over Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLES = ["daily_quotes", "rates_wide", "raw_landing", "rate_requests", "extract_ledger",
          "api_responses", "range_requests", "quote_deletions"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def sorted_rows(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def duckdb_rows(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def plan_after_run(df):
    """The physical plan as it was carried out, after adaptive changes."""
    execution = df._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    return execution.executedPlan().toString()
