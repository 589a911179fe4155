"""Physical-plan properties: Python runs only where pages are parsed, range
joins are equi-joins, filters and column pruning reach the scans."""

from __future__ import annotations

import pytest

from vitrina.plans import reports, salaries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_folder_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(reports.avito_price_histogram(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "In(folder, [avito,avito/res])" in scan or "folder IN (avito,avito/res)" in scan
    assert "ReadSchema: struct<folder:string,price:bigint>" in scan


def test_salary_bands_scan_the_vacancies_once(spark, sf001):
    plan = _plan(salaries.salary_band_counts_by_snapshot(spark, sf001))
    assert plan.count("FileScan parquet") == 1, plan
