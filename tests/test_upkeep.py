"""Stored tables that are kept up to date, and comparisons of snapshots."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os
import random
import statistics
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from vitrina.functions.rules import SEGMENTS
from vitrina.operators.catalog import segment_limits, unified_catalog
from vitrina.operators.prices import flat_price_levels, shop_prices
from vitrina.operators.stats import exact_median
from vitrina.operators.vacancies import crawl_gaps, snapshot_changes
from vitrina.plans import catalog, prices, salaries, upkeep
from vitrina.sources.catalog_store import merge_records, read_current
from vitrina.sources.summaries import read_summaries, store_summaries, trailing_statistics
from vitrina.sources.vacancies import read_crawl, store_crawl
from vitrina.tables import read_table


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (upkeep.merge_current_catalog, upkeep.MERGE_CURRENT_CATALOG_SQL),
    (salaries.vacancy_changes, salaries.VACANCY_CHANGES_SQL),
    (prices.compare_shop_prices, prices.COMPARE_SHOP_PRICES_SQL),
    (prices.check_discount_claims, prices.CHECK_DISCOUNT_CLAIMS_SQL),
    (prices.flat_price_per_metre, prices.FLAT_PRICE_PER_METRE_SQL),
    (upkeep.report_vacancy_crawl, upkeep.REPORT_VACANCY_CRAWL_SQL),
    (salaries.vacancy_crawl_gaps, salaries.VACANCY_CRAWL_GAPS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_order_and_repeats_of_merges_do_not_matter(spark, odd, scratch):
    records = unified_catalog(read_table(spark, odd, "listings"))
    part = lambda k: records.where(F.pmod(F.xxhash64("file_name"), F.lit(3)) == k)
    rows = {}
    for name, order in {"once": [None], "in turn": [0, 1, 2], "back": [2, 1, 1, 0, 2]}.items():
        for k in order:
            merge_records(records if k is None else part(k), f"{scratch}/{name}")
        rows[name] = sorted(map(repr, read_current(spark, f"{scratch}/{name}").collect()))
    assert rows["once"] == rows["in turn"] == rows["back"] and rows["once"]


def test_interrupted_merge_leaves_the_catalogue(spark, odd, scratch):
    assert read_current(spark, scratch).count() == 0
    records = unified_catalog(read_table(spark, odd, "listings"))
    merge_records(records.where("platform = 'avito'"), scratch)
    before = read_current(spark, scratch)
    # A merge that stopped while it was writing has no _SUCCESS file.
    before.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch}/version-{9 * 10 ** 19}")
    assert not os.path.exists(f"{scratch}/version-{9 * 10 ** 19}/_SUCCESS")
    assert sorted(map(repr, read_current(spark, scratch).collect())) == sorted(map(repr, before.collect()))
    merge_records(records.where("platform = 'dns'"), scratch)
    assert {r[0] for r in read_current(spark, scratch).select("platform").distinct().collect()} == {"avito", "dns"}


def test_changes_of_made_up_snapshots(spark):
    first, second, third = "28-12-2026", "04-01-2027", "11-01-2027"
    rows = [
        ("stays", (1, 2, "RUR", True), first), ("stays", (1, 2, "RUR", True), second), ("stays", (1, 2, "RUR", True), third),
        ("gap", (1, None, "RUR", None), first), ("gap", (1, None, "RUR", None), third),
        ("order", (1, 2, "RUR", None), first), ("order", (3, 4, "RUR", None), first), ("order", (3, 4, "RUR", None), second),
        ("order", (1, 2, "RUR", None), second), ("order", (1, 2, "RUR", None), second), ("order", (1, 2, "USD", None), third),
        ("null", None, first), ("null", (None, None, None, None), second), ("null", (None, None, None, False), third),
        ("late", None, third), ("undated", None, "yesterday"), ("undated", None, "31-02-2027"), ("undated", None, "1-1-2027"),
    ]
    table = spark.createDataFrame(rows, "id string, salary struct<`from`:bigint,`to`:bigint,currency:string,gross:boolean>, "
                                        "snapshot string").repartition(4)
    assert sorted(map(tuple, snapshot_changes(table).collect())) == sorted([
        (second, first, "gap", "closed"), (third, second, "gap", "opened"), (third, second, "order", "salary"),
        (third, second, "null", "salary"), (third, second, "late", "opened")])
    assert snapshot_changes(table.where(F.col("snapshot") == first)).count() == 0


def test_refresh_goes_on_after_any_stage(spark, sf0001, scratch):
    pages = read_table(spark, sf0001, "catalog_pages")
    whole = upkeep.refresh_catalog(spark, sf0001, f"{scratch}/whole").collect()
    assert whole and all(r["count"] > 0 for r in whole)
    for stopped in (1, 2, 4):
        folder = f"{scratch}/{stopped}"
        upkeep.refresh(pages, folder, upkeep.REFRESH_STAGES[:stopped])
        stored = {stage: os.listdir(f"{folder}/{stage}") for stage in os.listdir(folder)}
        assert set(stored) == set(upkeep.REFRESH_STAGES[:stopped])
        assert upkeep.refresh_catalog(spark, sf0001, folder).collect() == whole
        assert all(os.listdir(f"{folder}/{stage}") == files for stage, files in stored.items())  # not run again


def test_refresh_reads_usable_pages_only(spark, sf001, scratch):
    done = upkeep.refresh(read_table(spark, sf001, "catalog_pages"), scratch, upkeep.REFRESH_STAGES[:3])
    flagged = done["screening"].where("NOT usable").select("page_id")
    assert flagged.count() > 0 and done["listings"].join(flagged, "page_id").count() == 0


ITEM = "struct<id:string,name:string,salary:struct<`from`:bigint,`to`:bigint,currency:string,gross:boolean>," \
       "area:struct<id:string,name:string>,employer:struct<id:string,name:string>,published_at:timestamp_ntz>"


def test_a_crawl_replaces_its_own_snapshots_only(spark, scratch):
    def responses(*rows):  # made-up responses: id, fetched at, ids of the items
        return spark.createDataFrame(
            [(k, at, [i and (i, None, None, None, None, None) for i in ids]) for k, at, ids in rows],
            f"response_id bigint, fetched_at string, items array<{ITEM}>").withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))

    stored = lambda: sorted((r.snapshot, r.response_id, r.vacancy.id if r.vacancy else "") for r in read_crawl(spark, scratch).collect())
    store_crawl(responses((1, "2027-01-04 23:59:00", ["a", "b"]), (2, "2027-01-05 00:00:00", ["c"])), scratch)
    store_crawl(responses((3, "2027-01-05 08:00:00", ["d", None]), (4, "2027-01-06 08:00:00", [])), scratch)
    assert stored() == [("04-01-2027", 1, "a"), ("04-01-2027", 1, "b"), ("05-01-2027", 3, ""), ("05-01-2027", 3, "d"),
                        ("06-01-2027", 4, "")]
    store_crawl(responses((5, "2027-01-04 09:00:00", [])), scratch)  # finds nothing any more
    assert [r for r in read_crawl(spark, scratch).where("snapshot = '04-01-2027'").collect() if r.vacancy] == []


def test_period_statistics_are_close_and_days_load_separately(spark, odd, scratch):
    rows = unified_catalog(read_table(spark, odd, "listings")).where("platform IS NOT NULL").select(
        "platform", "item_id", "scraped_at", "listing_price", F.to_date("scraped_at").alias("day"))
    middle = rows.agg(F.percentile(F.unix_date("day"), 0.5)).first()[0]
    for part in (F.unix_date("day") > middle, F.unix_date("day") <= middle, F.unix_date("day") > middle):
        store_summaries(rows.where(part), scratch)
    found = {(r.platform, r.day): r for r in trailing_statistics(read_summaries(spark, scratch)).collect()}
    table = rows.toPandas()
    assert set(found) == set(zip(table["platform"], table["day"]))
    for (platform, day), r in found.items():
        own = table[(table["platform"] == platform) & (table["day"] <= day) & (table["day"] > day - dt.timedelta(30))]
        prices = sorted(own["listing_price"][own["listing_price"] > 0])
        assert (r.listings, r.priced) == (len(own), len(prices))
        assert abs(r.distinct_items - own["item_id"].nunique()) <= 0.05 * own["item_id"].nunique()
        for q, value in ((0.25, r.q25), (0.5, r["median"]), (0.75, r.q75)):
            if not prices:
                assert value is None
                continue
            place, slack = math.ceil(q * len(prices)), 0.02 * len(prices)
            assert bisect.bisect_left(prices, value) + 1 <= place + slack and bisect.bisect_right(prices, value) >= place - slack


def test_names_of_one_product_meet(spark):
    rows = [("avito", "Ноутбук  ASUS, X-15!", 90, "2027-01-01"), ("ozon", "x 15 asus ноутбук (ноутбук)", 80, "2027-01-01"),
            ("ozon", "X15 asus", 1, "2027-01-01"), ("ozon", "asus 15 X ноутбук", 85, "2027-01-02"), ("ozon", "asus 15 X ноутбук", 99, "2027-01-02"),
            ("dns", "asus 15 x ноутбук", 0, "2027-01-02"), ("dns", "...", 5, "2027-01-01"), ("avito", "...", 5, "2027-01-01"),
            (None, "asus 15 x ноутбук", 1, "2027-01-02"), ("dns", None, 1, "2027-01-02")]
    table = spark.createDataFrame(rows, "platform string, name string, listing_price bigint, scraped_at string")
    found = shop_prices(table.withColumn("scraped_at", F.to_timestamp_ntz("scraped_at"))).collect()
    assert [tuple(r) for r in found] == [("15 asus x ноутбук", 2, "ozon", 85, 90)]


def test_gaps_of_made_up_crawls(spark):
    def response(k, area, at, page, pages, *ids):
        return k, area, at, page, pages, 9, [i and (None if i == "no id" else i, None, None, None, None, None) for i in ids]

    table = spark.createDataFrame([
        response(1, "a", "2027-01-04 23:59:58", 0, 4, "x", "y"), response(2, "a", "2027-01-04 23:59:59", 1, 4, None),
        response(3, "a", "2027-01-06 00:00:01", 3, 5, "y", "z", "no id"),  # the same crawl, two days on
        response(4, "a", "2027-01-06 00:00:02", 3, 2), response(5, "a", "2027-01-07 08:00:00", 0, 0),
        response(7, "b", "2027-01-04 08:00:00", 1, 2, "x"), response(6, "b", "2027-01-04 08:00:00", 0, 2, "x"),
        response(8, "b", "2027-01-05 08:00:00", 1, 1, "x"), response(9, "b", "2027-01-06 08:00:00", 2, 1, "w"),
    ], f"response_id bigint, area_id string, fetched_at string, page int, pages int, found int, items array<{ITEM}>")
    got = crawl_gaps(table.withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))).collect()
    assert sorted((r.crawl_id, r.responses, r.pages, r.distinct_vacancies, r.refetch) for r in got) == [
        (1, 3, 5, 3, [1, 2, 4]), (4, 1, 2, 0, [0, 1]), (5, 1, 0, 0, []), (6, 2, 2, 1, []), (8, 2, 1, 2, [0])]


def test_flats_of_made_up_listings(spark):
    rows = [("2-К. КВАРТИРА, 50,5\u00a0м², 1/2 эт.", "Город, ул. 1", 101, 1), ("2-К. КВАРТИРА, 50,5\u00a0м², 1/2 эт.", "Город, ул. 1", 202, 2),
            ("2-К. КВАРТИРА, 50,5\u00a0м², 1/2 эт.", "Город, ул. 1", 303, 2), ("2-к.квартира 10 м2", " Город ", 60, 1),
            ("Студия, 20 м²", None, 100, 1), ("квартира-студия, 0 м²", None, 100, 1), ("Дом 90 м²", "Город", 9, 1),
            ("1-к. квартира", "Город", 9, 1), (None, "Город", 9, 1), ("1-к. квартира, 9 м²", "Город", 0, 1)]
    table = spark.createDataFrame(rows, "name string, location string, price bigint, scraped_at int").withColumn("folder", F.lit("avito"))
    assert sorted(map(tuple, flat_price_levels(table).collect())) == [("", 0, 1, 5.0), ("Город", 2, 2, 5.0)]


def test_median_is_exact(spark):
    draw = random.Random(4)
    groups = {None: [7.0], "one price": [3.5] * 40, "two": [1.0, 1e9], "many": [draw.lognormvariate(3, 2) for _ in range(501)],
              "few prices": [float(draw.randint(1, 4)) for _ in range(300)]}
    table = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    got = {r.k: (r["rows"], r["median"]) for r in exact_median(table, ["k"], "v").collect()}
    assert got == {k: (len(v), pytest.approx(statistics.median(v))) for k, v in groups.items()}


def misplaced(rows: list[tuple[int, str]], limits: tuple[int, int, int]) -> int:
    return sum(SEGMENTS[sum(price >= limit for limit in limits)] != segment for price, segment in rows)


def test_segment_limits_are_the_best(spark):
    draw = random.Random(5)
    groups = {f"p{k}": [(draw.randint(1, 9), draw.choice(SEGMENTS[:1 + k % 4])) for _ in range(draw.randint(1, 14))] for k in range(24)}
    groups["upside down"] = [(4 - k, name) for k, name in enumerate(SEGMENTS)]
    groups["luxury only"] = [(5, SEGMENTS[3])]
    rows = [(k, *row) for k, group in groups.items() for row in group]
    rows += [(None, 5, SEGMENTS[0]), ("p0", 0, SEGMENTS[0]), ("p0", None, SEGMENTS[0]), ("p0", 5, None), ("p0", 5, "другой"), ("none", -1, SEGMENTS[1])]
    got = segment_limits(spark.createDataFrame(rows, "platform string, price bigint, segment string")).collect()
    assert {r.platform for r in got} == set(groups)
    for r in got:
        own, limits = groups[r.platform], (r.medium_from, r.premium_from, r.luxury_from)
        assert r["rows"] == len(own) and list(limits) == sorted(limits)
        assert r.wrong == misplaced(own, limits) == min(
            misplaced(own, some) for some in combinations_with_replacement(range(1, 11), 3))


def test_segment_limits_of_the_labelled_listings(spark, odd):
    rows = read_table(spark, odd, "labeled_listings").where("price > 0").collect()
    for r in catalog.fit_segment_limits(spark, odd).collect():
        own = [(row.price, row.segment) for row in rows if row.platform == r.platform and row.segment in SEGMENTS]
        assert (r["rows"], r.wrong) == (len(own), misplaced(own, (r.medium_from, r.premium_from, r.luxury_from)))
