"""Comparison of a Spark result with a DuckDB result over the same feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

FEED_NAMES = (
    "accounts", "contacts", "account_snapshots", "product_events", "subscriptions", "billing_charges",
    "tickets", "crm_deals", "sales_calls", "ad_conversions", "gateway_requests", "marketing_touches",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    return v


def canon_rows(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in r) for r in rows)


def _close(x, y) -> bool:
    """Equal values; floats within one step of the six-decimal rounding."""
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1.5e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y))
    return x == y


def _pair_close(only_a: list, only_b: list) -> tuple[list, list]:
    """Drop pairs of left-over rows that differ only by float rounding.

    Rounding to six decimals puts two nearly equal floats on either side of
    a rounding edge now and then; such rows are paired here instead.
    """
    rest_b = list(only_b)
    rest_a = []
    for row in only_a:
        for i, other in enumerate(rest_b):
            if _close(row, other):
                del rest_b[i]
                break
        else:
            rest_a.append(row)
    return rest_a, rest_b


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = canon_rows(spark_rows), canon_rows(duck_rows)
    only_a, only_b = _pair_close(list((a - b).elements()), list((b - a).elements()))
    if not only_a and not only_b:
        return ""
    return f"spark-only {len(only_a)}: {only_a[:limit]}\nsql-only {len(only_b)}: {only_b[:limit]}"
