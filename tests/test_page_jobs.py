"""Saved-page jobs: screening, loading, card extraction per site, cropping,
registry numbers and the audit.  Page markup here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from vitrina.operators import extract as ex
from vitrina.plans import pages as page_jobs
from vitrina.tables import read_table

PAGE_SCHEMA = "page_id long, site string, url string, captured_at timestamp_ntz, html string"
TS = dt.datetime(2026, 1, 5, 12, 0)


def pages_df(spark, *rows):
    return spark.createDataFrame([(i, site, f"https://x.example/catalog/{i}", TS, html)
                                  for i, (site, html) in enumerate(rows, start=1)], PAGE_SCHEMA)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (page_jobs.screen_captures, page_jobs.SCREEN_CAPTURES_SQL),
    (page_jobs.load_saved_pages, page_jobs.LOAD_SAVED_PAGES_SQL),
], ids=["screen_captures", "load_saved_pages"])
def test_page_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_dns_card_ignores_fields_outside_its_selectors(spark):
    # Made-up card: the old price, picture source and rating stand where the store never puts them.
    html = ('<section><div class="catalog-product big" id="k7"><p>В наличии</p>'
            '<a class="catalog-product__name" title="x">Чайник Полюс 1,7 л</a><s>3 400</s>'
            '<picture><source srcset="//img.example/kettle.webp"></picture>'
            '<div class="product-buy__price">2 750 ₽</div><em class="stars">5</em></div></section>')
    r = page_jobs.site_listings(pages_df(spark, ("dns", html)), "dns").first().asDict()
    assert (r["name"], r["price"], r["status"]) == ("Чайник Полюс 1,7 л", 2750, "ok")
    assert [r[k] for k in ("img", "old_price", "rating", "reviews_count", "availability")] == [None] * 5


def test_dns_fields_and_keep_rule(spark):
    html = ('<div data-product-id="1"><a class="catalog-product__name"> A <span>PC</span></a>'
            '<img class="catalog-product__image" srcset="//h/a.jpg 1x, //h/b.jpg 2x">'
            '<div class="product-buy__price">Цена по запросу</div><div class="product-buy__price-old">20 000 руб.</div>'
            '<div class="catalog-product__rating"><b> 4,5 </b></div>'
            '<a class="catalog-product__rating"><span>1 113</span></a>'
            '<div class="product-buy__status">Под заказ</div></div>'
            '<div data-product-id="2"><div class="catalog-product__rating"><b>n/a</b></div></div>')
    rows = sorted(page_jobs.site_listings(pages_df(spark, ("dns", html)), "dns").collect(),
                  key=lambda r: r["card_idx"])
    first = rows[0]
    assert (first["name"], first["img"], first["price"], first["old_price"]) == ("APC", "https://h/a.jpg", 0, 20000)
    assert (first["rating"], first["reviews_count"], first["availability"]) == (4.5, 1, "Под заказ")
    assert rows[1]["status"] == "skipped" and rows[1]["rating"] is None


def test_avito_fallbacks(spark):
    html = ('<div class="styles-item-x"><a class="title-a">Дом</a><meta itemprop="price" content="">'
            '<strong>от 5 000 ₽</strong><p class="geo-x">м. Сокол, 5 мин</p>'
            '<img srcset="//h/a.jpg 1x, //h/b.jpg 2x"></div>'
            '<div class="styles-item-y"><h2 itemprop="name">Квартира</h2><meta itemprop="price" content="777">'
            '<div class="geo-root-1">Москва, Физтех</div><img alt=""></div>'
            '<div class="styles-item-z"><span>1 ₽</span></div>')
    rows = sorted(page_jobs.site_listings(pages_df(spark, ("avito", html)), "avito").collect(),
                  key=lambda r: r["card_idx"])
    assert [(r["name"], r["price"], r["metro"], r["img_url"], r["status"]) for r in rows] == [
        ("Дом", 5000, "Сокол", "https://h/a.jpg", "ok"),
        ("Квартира", 777, "осква", "", "ok"),
        ("", 1, "", "", "skipped"),
    ]


def test_avito_cards_found_through_prices(spark):
    html = ('<div class="styles-root-1"><a class="title">A</a><span>100 ₽</span><span>100 ₽</span></div>'
            '<div class="other"><span>5 P</span></div>')
    rows = page_jobs.site_listings(pages_df(spark, ("avito", html)), "avito").collect()
    assert [(r["name"], r["price"]) for r in rows] == [("A", 100)]


def test_ozon_crop_cap_placeholder_and_bad_rating(spark):
    cards = "".join(f'<div class="jm2_25"><span class="tsBody500Medium">n{i}</span></div>' for i in range(105))
    odd = ('<div class="jm2_25"><span class="tsBodyControl400Small">0 ₽</span></div>'
           '<div class="jm2_25"><span class="tsBodyControl400Small">1 200 ₽</span><span class="p6b18-a4">4,8</span>'
           '<div class="bq017-a"><span class="tsBodyControl400Small">Осталось 3 шт</span></div></div>')
    page1 = f'<html><div class="x search_a5b y">{odd}{cards}</div></html>'
    page2 = f'<html>{cards}</html>'
    rows = page_jobs.site_listings(pages_df(spark, ("ozon", page1), ("ozon", page2)), "ozon").collect()
    assert {r["page_id"] for r in rows} == {1}
    assert len(rows) == 100
    by_idx = {r["card_idx"]: r for r in rows}
    assert (by_idx[0]["name"], by_idx[0]["status"]) == ("No name 0", "skipped")
    assert (by_idx[1]["price"], by_idx[1]["quantity"], by_idx[1]["status"]) == (1200, "Осталось 3 шт", "error")
    assert by_idx[2]["name"] == "n0" and by_idx[2]["price_discount"] == 0


def test_wildberries_first_valid_values(spark):
    html = ('<article class="product-card"><span class="goods-name">/ PC</span>'
            '<ins class="price__lower-price">0 ₽</ins><span class="price">12 345 ₽</span>'
            '<span class="percentage-sale">%</span><span class="sale">−43%</span>'
            '<span class="address-rate-mini">n/a</span><span class="rating">4,8</span>'
            '<span class="product-card__count"></span><span class="count">23 оценки</span>'
            '<img data-src="//img/x.webp"></article>'
            '<article class="product-card"></article>')
    rows = sorted(page_jobs.site_listings(pages_df(spark, ("wildberries", html)), "wildberries").collect(),
                  key=lambda r: r["card_idx"])
    r = rows[0]
    assert (r["name"], r["price_sell"], r["sell"], r["rating"], r["rating_count"], r["img"]) == (
        "/ PC", 12345, "43", 4.0, "23 оценки", "//img/x.webp")
    assert rows[1]["status"] == "skipped"


def test_citilink_rating_and_price(spark):
    html = ('<div class="e1k9rx9o0"><a data-meta-name="Snippet__title">PC  Pro</a>'
            '<span class="e4ahr150">40 527 ₽/м²</span><div class="e14046d20">4, 9</div>'
            '<img class="eikooao0" src="//c/1.jpg"></div>'
            '<div class="e1k9rx9o0"><div class="e14046d20">n/a</div></div>')
    rows = sorted(page_jobs.site_listings(pages_df(spark, ("citilink", html)), "citilink").collect(),
                  key=lambda r: r["card_idx"])
    assert (rows[0]["name"], rows[0]["price"], rows[0]["rating"], rows[0]["img"]) == ("PC  Pro", 40527, 4.9, "//c/1.jpg")
    assert (rows[1]["rating"], rows[1]["status"]) == (0.0, "skipped")


def test_procurement_numbers_on_made_up_registry(spark):
    html = ('<script>var t = "<p>" + "</p>";</script>'
            '<div class="registry-entry__header-mid"><a href="/v?regNumber=0012&amp;from=list">№</a></div>'
            '<div class="registry-entry__header-mid"><a href="/print?id=1">p</a></div>'
            '<div class="x registry-entry__header-mid"><p><a href="/x?regNumber=777">№</a></p>'
            '<a href="/y?regNumber=888">№</a></div>')
    got = sorted(tuple(r) for r in ex.procurement_numbers(pages_df(spark, ("procurement", html))).collect())
    assert got == [(1, 0, "0012"), (1, 2, "777")]


def test_procurement_numbers_match_a_regex_scan(spark, sf001):
    pages = read_table(spark, sf001, "catalog_pages")
    expected = set()
    for r in pages.where("site = 'procurement' AND html IS NOT NULL").collect():
        chunks = r["html"].split('class="registry-entry__header-mid"')[1:]
        for idx, chunk in enumerate(chunks):
            body = chunk.split("</div>")[0]
            m = re.search(r'href="[^"]*?regNumber=([^&"]*)', body)
            if m:
                expected.add((r["page_id"], idx, m.group(1)))
    got = {tuple(r) for r in page_jobs.extract_procurement_numbers(spark, sf001).collect()}
    assert got == expected and expected


def test_crop_keeps_inner_markup_of_first_container(spark):
    html = ('<b>x<div class="SearchPage-Products grid"><div class="a">1</div></div>'
            '<div class="SearchPage-Products">2</div>')
    got = ex.crop_pages(pages_df(spark, ("yandex", html), ("yandex", "<div>none</div>"),
                                 ("dns", html))).collect()
    assert [(r["page_id"], r["html"]) for r in got] == [(1, '<div class="a">1</div>')]


def test_audit_totals_add_up(spark, sf001):
    audit = page_jobs.extraction_audit(spark, sf001).collect()
    total = [r for r in audit if r["page_id"] is None][0]
    pages = [r for r in audit if r["page_id"] is not None]
    for col in ("cards_found", "kept", "skipped", "failed"):
        assert total[col] == sum(r[col] for r in pages)
    assert total["cards_found"] == total["kept"] + total["skipped"] + total["failed"]
    stores = read_table(spark, sf001, "catalog_pages").where(
        F.col("site").isin(list(ex.RESOLVERS))).count()
    assert len(pages) == stores


def test_crop_keeps_only_pages_with_a_results_container(spark, sf001):
    pages = read_table(spark, sf001, "catalog_pages")
    want = {r["page_id"] for r in pages.where(F.col("site").isin("ozon", "yandex")).collect()
            if r["html"] and re.search(r'class="[^"]*\b(search_a5b|SearchPage-Products)\b', r["html"])}
    got = page_jobs.crop_result_fragments(spark, sf001).collect()
    assert {r["page_id"] for r in got} == want
    assert all("<html" not in r["html"] for r in got)


def ozon_page(cards: int, container: bool = True) -> str:
    # Made-up result page.
    items = "".join(f'<div class="tile-root"><span class="tsBody500Medium">Товар {k}</span></div>' for k in range(cards))
    return f'<div class="search_a5b">{items}</div>' if container else items


def test_cards_past_the_limit_are_found_but_not_extracted(spark, scratch):
    rows = pages_df(spark, ("ozon", ozon_page(150)), ("ozon", ozon_page(3, container=False)))
    rows.write.parquet(f"{scratch}/tables/catalog_pages.parquet")
    folder = f"{scratch}/tables"
    assert page_jobs.page_cards(spark, folder).count() == 153
    assert page_jobs.extract_ozon_listings(spark, folder).count() == 100
    total = page_jobs.extraction_audit(spark, folder).where("page_id IS NULL").first()
    assert (total["cards_found"], total["kept"], total["over_limit"]) == (150, 100, 50)
    assert page_jobs.extract_dns_listings(spark, folder).count() == 0


def test_listings_and_records_match_one_to_one(spark):
    schema = "page_id long, name string, price long"
    listings = [(1, "A\u00a0 b ", 5), (1, "A b", 5), (1, "A b", 6), (1, None, None), (2, "x", 1), (2, "X", 1), (3, "no records", 1)]
    records = [(1, " A b", 5), (1, "A b", 5), (1, "A\nb", 5), (1, "", 0), (2, "x", 1), (2, "x", 1), (4, "no listing", 1)]
    found = ex.record_matches(spark.createDataFrame(listings, schema), spark.createDataFrame(records, schema))
    assert {r.page_id: (r.records, r.extracted, r.matched) for r in found.collect()} == {1: (4, 4, 3), 2: (2, 2, 1), 4: (1, 0, 0)}


def test_extraction_agrees_with_landed_records(spark, data_root):
    found = {r.site: r for r in page_jobs.extraction_accuracy(spark, os.path.join(data_root, "sf0.1")).collect()}
    assert set(found) == {"avito", "dns", "ozon", "wildberries", "citilink"}
    assert all(r.share >= 0.75 and r.extracted >= 100 for r in found.values())


def test_long_batches_are_handed_on_in_parts(monkeypatch):
    """What a task holds depends on a page, not on how many pages a batch has."""
    monkeypatch.setattr(ex, "cards_of_page", lambda html, *_: [(i, 0, {"name": [html]}) for i in range(3)])
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(700)), "site": ["dns"] * 700, "html": ["page"] * 700})
    parts = list(ex._cards_task({"dns": ex.SPECS["dns"]}, {}, {})(iter([pages])))
    assert [i for part in parts for i in part["page_id"].to_pylist()] == [i for i in range(700) for _ in range(3)]
    assert max(map(len, parts)) < 1003

    html = '<div><div class="box"><b>1</b></div></div>'
    whole = pa.RecordBatch.from_pydict({"page_id": list(range(120)), "site": ["ozon"] * 120, "url": ["u"] * 120,
                                        "captured_at": [TS] * 120, "html": [html] * 120})
    parts = list(ex._crop_task({"ozon": "box"})(iter([whole])))
    assert [r for part in parts for r in part["page_id"].to_pylist()] == list(range(120))
    assert {r for part in parts for r in part["html"].to_pylist()} == {"<b>1</b>"} and max(map(len, parts)) <= 50
