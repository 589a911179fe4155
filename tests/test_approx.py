"""Approximate statistics against exact values computed with DuckDB."""

from __future__ import annotations

import bisect
import math

import pytest

from tests.oracle import run_sql
from vitrina.plans import catalog, reports, salaries
from vitrina.plans.sql import PLATFORM_CASE


def _rank_ok(sorted_values, value, q) -> bool:
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    target = math.ceil(q * n)
    return lo <= hi and (lo - 0.01 * n <= target <= hi + 0.01 * n)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_price_quantiles_are_within_rank_tolerance(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    _, rows = run_sql(f"""
        WITH t AS (SELECT *, {PLATFORM_CASE} AS platform FROM listings)
        SELECT platform, list(CASE WHEN platform = 'wildberries' THEN price_sell ELSE price END ORDER BY 1)
        FROM t WHERE (CASE WHEN platform = 'wildberries' THEN price_sell ELSE price END) > 0 GROUP BY 1""",
                      tables_dir)
    exact = {p: sorted(v) for p, v in rows}
    got = reports.approx_price_quantiles(spark, tables_dir).collect()
    assert {r["platform"] for r in got} == set(exact)
    for r in got:
        values = exact[r["platform"]]
        assert r["n"] == len(values)
        for col, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)):
            assert _rank_ok(values, r[col], q), (r["platform"], col)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_distinct_items_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    _, rows = run_sql(f"SELECT {PLATFORM_CASE} AS platform, count(*), count(DISTINCT item_id) "
                      "FROM listings GROUP BY 1", tables_dir)
    exact = {p: (n, d) for p, n, d in rows}
    for r in reports.approx_distinct_items(spark, tables_dir).collect():
        n, d = exact[r["platform"]]
        assert r["rows"] == n
        assert abs(r["distinct_items"] - d) <= 0.05 * d


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_salary_median_within_rank_tolerance(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    value = salaries._VALUE_SQL
    _, rows = run_sql(f"SELECT snapshot, list({value}) FILTER (WHERE {value} IS NOT NULL) FROM vacancies "
                      "GROUP BY snapshot", tables_dir)
    exact = {s: sorted(v or []) for s, v in rows}
    got = salaries.approx_salary_median(spark, tables_dir).collect()
    assert {r["snapshot"] for r in got} == set(exact)
    for r in got:
        values = exact[r["snapshot"]]
        assert r["n"] == len(values)
        if values:
            assert _rank_ok(values, r["median"], 0.5)
        else:
            assert r["median"] is None


def test_listing_report_view_layout(spark, sf001):
    import datetime as dt
    df = catalog.listing_report_view(spark, sf001, run_ts=dt.datetime(2026, 5, 19, 1, 36, 15))
    assert df.columns == ["name", "price", "location", "metro", "img_url", "parse_date"]
    assert {r["parse_date"] for r in df.select("parse_date").distinct().collect()} == {"2026-05-19 01:36:15"}
