"""Approximate jobs stay within their stated error of the exact answer computed in DuckDB."""

from __future__ import annotations

import math
import os

import pytest

from revlens.plans import product
from tests.compare import duckdb_rows

# White space of every kind, in DuckDB's regular-expression syntax.
DUCK_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _norm_id() -> str:
    return f"lower(regexp_replace(distinct_id, '^{DUCK_WS}+|{DUCK_WS}+$', '', 'g'))"


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_daily_active_users_within_five_percent(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    got = {r.activity_date: r.users_estimate for r in product.approx_daily_active_users(spark, tables).collect()}
    _, exact = duckdb_rows(
        tables,
        f"SELECT CAST(ts AS DATE), count(DISTINCT p) FROM (SELECT {_norm_id()} AS p, ts FROM product_events) "
        "WHERE p <> 'anonymous' GROUP BY 1",
    )
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_people_per_account_within_five_percent(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    got = {r.domain: r.people_estimate for r in product.approx_people_per_account(spark, tables).collect()}
    _, exact = duckdb_rows(
        tables,
        f"SELECT regexp_extract(p, '@([^@]*)$', 1), count(DISTINCT p) FROM (SELECT {_norm_id()} AS p FROM product_events) "
        "WHERE p LIKE '%@%' GROUP BY 1",
    )
    assert set(got) == {d for d, _ in exact}
    for domain, n in exact:
        assert abs(got[domain] - n) <= 0.05 * n, (domain, got[domain], n)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_latency_quantiles_within_rank_error(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    got = {r.feature_category: r for r in product.approx_feature_latency_quantiles(spark, tables).collect()}
    _, rows = duckdb_rows(
        tables,
        """
        SELECT json_extract_string(properties, '$.feature_category') AS c, CAST(json_extract(properties, '$.load_time_ms') AS BIGINT) AS v
        FROM (SELECT DISTINCT ON (event_id) * FROM product_events)
        WHERE event = 'Feature Used' AND json_valid(properties) AND json_type(properties) = 'OBJECT'
          AND json_type(properties, '$.feature_category') = 'VARCHAR'
          AND json_type(properties, '$.load_time_ms') IN ('UBIGINT', 'BIGINT')
        """,
    )
    values: dict[str, list[int]] = {}
    for c, v in rows:
        values.setdefault(c, []).append(v)
    assert set(got) == set(values)
    for c, vs in values.items():
        vs.sort()
        n = len(vs)
        r = got[c]
        assert r.samples == n
        for q, est in ((0.50, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo = vs[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = vs[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert est in vs and lo <= est <= hi, (c, q, est, lo, hi)
