"""Listing, report and salary jobs against their result SQL, on the
regular tables and on the copy with nulls and repeated rows."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql
from vitrina.plans import catalog, reports, salaries

CASES = [
    (catalog.unified_catalog, catalog.UNIFIED_CATALOG_SQL),
    (catalog.rule_segments, catalog.RULE_SEGMENTS_SQL),
    (catalog.classify_catalog, catalog.CLASSIFY_CATALOG_SQL),
    (catalog.auto_label_listings, catalog.AUTO_LABEL_LISTINGS_SQL),
    (catalog.save_training_set, catalog.SAVE_TRAINING_SET_SQL),
    (catalog.normalize_discounts, catalog.NORMALIZE_DISCOUNTS_SQL),
    (catalog.rating_count_values, catalog.RATING_COUNT_VALUES_SQL),
    (catalog.derive_metro, catalog.DERIVE_METRO_SQL),
    (catalog.discount_depth, catalog.DISCOUNT_DEPTH_SQL),
    (catalog.segment_price_summary, catalog.SEGMENT_PRICE_SUMMARY_SQL),
    (catalog.segment_share_by_snapshot, catalog.SEGMENT_SHARE_BY_SNAPSHOT_SQL),
    (catalog.snapshot_trend, catalog.SNAPSHOT_TREND_SQL),
    (catalog.item_price_history, catalog.ITEM_PRICE_HISTORY_SQL),
    (salaries.salary_by_currency, salaries.SALARY_BY_CURRENCY_SQL),
    (reports.price_summary, reports.PRICE_SUMMARY_SQL),
    (reports.avito_price_histogram, reports.AVITO_PRICE_HISTOGRAM_SQL),
    (reports.dns_price_histogram, reports.DNS_PRICE_HISTOGRAM_SQL),
    (reports.rating_summary, reports.RATING_SUMMARY_SQL),
    (reports.dns_discount_share, reports.DNS_DISCOUNT_SHARE_SQL),
    (reports.ozon_discount_share, reports.OZON_DISCOUNT_SHARE_SQL),
    (reports.catalog_kpis, reports.CATALOG_KPIS_SQL),
    (reports.top_availability, reports.TOP_AVAILABILITY_SQL),
    (salaries.average_salary, salaries.AVERAGE_SALARY_SQL),
    (salaries.max_salary, salaries.MAX_SALARY_SQL),
    (salaries.salary_band_counts_by_snapshot, salaries.SALARY_BAND_COUNTS_BY_SNAPSHOT_SQL),
    (salaries.salary_band_members, salaries.SALARY_BAND_MEMBERS_SQL),
    (salaries.salary_bands, salaries.SALARY_BANDS_SQL),
    (salaries.salary_by_region, salaries.SALARY_BY_REGION_SQL),
    (salaries.flatten_area_tree, salaries.FLATTEN_AREA_TREE_SQL),
    (salaries.collect_vacancy_pages, salaries.COLLECT_VACANCY_PAGES_SQL),
    (salaries.load_vacancy_snapshot, salaries.LOAD_VACANCY_SNAPSHOT_SQL),
    (salaries.store_vacancy_snapshot, salaries.STORE_VACANCY_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_segment_distribution_is_ordered_and_matches(spark, sf001):
    df = catalog.segment_distribution(spark, sf001)
    counts = [r["count"] for r in df.collect()]
    assert counts == sorted(counts, reverse=True)
    assert_matches_sql(df, catalog.SEGMENT_DISTRIBUTION_SQL, sf001)


def test_training_store_round_trip_and_missing_store(spark, scratch):
    from vitrina.sources.training_store import read_training_set, write_training_set
    # Made-up labelled rows with the awkward values the store must keep.
    rows = spark.createDataFrame(
        [(" ПК  Премиум\n", 0, "ozon", " Премиум"), (None, None, None, None), ("", 5, "", "")],
        "name string, price long, platform string, segment string")
    assert read_training_set(spark, f"{scratch}/none").count() == 0
    write_training_set(rows, f"{scratch}/store")
    write_training_set(rows, f"{scratch}/store")
    back = read_training_set(spark, f"{scratch}/store")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)


def test_union_and_report_headers(spark):
    from vitrina.operators.catalog import report_sheet, union_listings
    a = spark.createDataFrame([("x", 1, "m")], "name string, price long, location string")
    w = spark.createDataFrame([("y", 2, "zzz")], "name string, price_sell long, platform string")
    got = union_listings({"avito": a, "wildberries": w})
    assert sorted(map(tuple, got.select("name", "price", "price_sell", "location", "platform").collect()),
                  key=repr) == [("x", 1, None, "m", "avito"), ("y", None, 2, None, "wildberries")]
    assert report_sheet(a, "citilink").columns == ["Название", "Цена", "location"]


VACANCY_SCHEMA = ("id string, name string, salary struct<`from`:bigint,`to`:bigint,currency:string,"
                  "gross:boolean>, snapshot string")


def _vacancies(spark, rows):
    return spark.createDataFrame([(i, f"v{i}", None if f is None and t is None and i == "6" else
                                   (f, t, "RUR", True), s) for i, f, t, s in rows], VACANCY_SCHEMA)


def test_salary_bands_on_the_documented_case(spark):
    from vitrina.operators import salaries as sal
    df = _vacancies(spark, [("1", 25000, 55000, "a"), ("2", 30000, None, "a"), ("3", None, 60000, "a"),
                            ("4", 21000, 29000, "a"), ("5", 15000, None, "a"), ("6", None, None, "a"),
                            ("7", 15000, 19000, "low"), ("8", None, None, "nulls")])
    bands = {r["snapshot"]: [] for r in sal.max_salary(df).collect()}
    for r in sal.salary_bands(df).orderBy("band_low").collect():
        bands[r["snapshot"]].append((r["range"], r["count"], sorted(m["id"] for m in r["members"])))
    assert bands["a"] == [("20000 - 30000", 2, ["1", "4"]), ("30000 - 40000", 1, ["2"]),
                          ("40000 - 50000", 0, []), ("50000 - 60000", 1, ["1"]), ("60000 - 70000", 1, ["3"])]
    assert bands["low"] == [] and bands["nulls"] == []
    avg = {r["snapshot"]: r["average_salary"] for r in sal.average_salary(df).collect()}
    top = {r["snapshot"]: r["max_salary"] for r in sal.max_salary(df).collect()}
    assert (avg["a"], top["a"], top["nulls"]) == (34000.0, 60000, None)
    empty = sal.max_salary(df.limit(0), by=()).first()
    assert (empty["rows"], empty["max_salary"]) == (0, 100000)


def test_salary_bands_across_a_wide_gap(spark):
    from vitrina.operators import salaries as sal
    rows = [("1", 20000, 95_000_000, "s"), ("2", 41_000_000, 41_005_000, "s"), ("3", 40_990_000, None, "s")]
    df = _vacancies(spark, rows)
    got = {r["band_low"]: r["count"] for r in sal.salary_band_counts(df).collect()}
    assert len(got) == (95_000_000 - 20000) // 10000 + 1
    want = {}
    for _, f, t, _ in rows:
        for band in {(b - 20000) // 10000 * 10000 + 20000 for b in (f, t) if b is not None}:
            want[band] = want.get(band, 0) + 1
    assert {k: v for k, v in got.items() if v} == want
