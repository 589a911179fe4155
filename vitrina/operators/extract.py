"""Extraction jobs: saved pages to product cards to typed listings.

``page_cards`` is the only step that runs Python: an Arrow-batched
``mapInArrow`` task parses each page once and emits one row per card with the
raw candidate value of every field alternative.  It never shuffles, and
filters on the page table (site, screening) run before it in the JVM.  The
per-site jobs then resolve fallbacks, clean values and apply keep rules with
built-in expressions, tagging each card ``ok``, ``skipped`` (fails the keep
rule) or ``error`` (the page or a field could not be read).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.text import (discount_from_text, first_number, image_url, metro_from_location,
                                    price_from_text, rating_from_text)
from vitrina.operators import html as H
from vitrina.operators.sites import RESULT_CONTAINERS, SPECS, SiteSpec
from vitrina.session import ship_package

CARDS_SCHEMA = ("page_id bigint, site string, card_idx int, card_rule int, "
                "fields map<string, array<string>>, error string")


def _read(node: H.Node, how: str) -> str | None:
    if how == "tight":
        return H.tight_text(node)
    if how == "loose":
        return H.loose_text(node)
    if how.startswith("attr:"):
        return node.attrs.get(how[5:])
    raise ValueError(how)


def _field_values(card: H.Node, alternatives: tuple) -> list[str | None]:
    values = []
    for steps, how in alternatives:
        cur = card
        for step in steps:
            found = None
            for sel in step:
                found = H.find(cur, sel)
                if found is not None:
                    break
            cur = found
            if cur is None:
                break
        values.append(None if cur is None else _read(cur, how))
    return values


def cards_of_page(html: str, spec: SiteSpec, max_cards: int | None = None, container: str | None = None) -> list[tuple]:
    """``(card_idx, card_rule, {field: [values]})`` for each card of one page.

    With ``container`` only cards inside the first element of that class count.
    """
    root = H.parse(html)
    if container is not None:
        root = H.find(root, H.Sel(cls=container))
        if root is None:
            return []
    for rule_idx, rule in enumerate(spec.cards):
        found = H.find_all(root, rule.sel)
        if rule.ancestor is not None:
            cards, seen = [], set()
            for hit in found:
                parent = H.ancestor(hit, rule.ancestor)
                if parent is not None:
                    key = H.outer_markup(html, parent)
                    if key not in seen:
                        seen.add(key)
                        cards.append(parent)
            found = cards
        if found:
            if max_cards is not None:
                found = found[:max_cards]
            return [(i, rule_idx, {name: _field_values(card, alts) for name, alts in spec.fields.items()})
                    for i, card in enumerate(found)]
    return []


#: Cards, or cropped pages, that a task gathers before it hands them on.
CARDS_AT_ONCE, CROPPED_AT_ONCE = 1000, 50


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Rows of a batch one by one, so that only one page at a time is held as Python text."""
    for row in zip(*batch.columns):
        yield tuple(value.as_py() for value in row)


def _cards_task(site_specs: dict, max_cards: dict, crop: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in _ARROW_SCHEMA.names}
            for page_id, site, html in _rows(batch):
                if len(out["page_id"]) >= CARDS_AT_ONCE:
                    yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
                    out = {name: [] for name in _ARROW_SCHEMA.names}
                spec = site_specs.get(site)
                if spec is None or html is None:
                    continue
                try:
                    cards = cards_of_page(html, spec, max_cards.get(site), crop.get(site))
                except Exception as exc:  # a malformed page must not fail the job
                    out["page_id"].append(page_id)
                    out["site"].append(site)
                    out["card_idx"].append(None)
                    out["card_rule"].append(None)
                    out["fields"].append(None)
                    out["error"].append(f"{type(exc).__name__}: {exc}")
                    continue
                for idx, rule, fields in cards:
                    out["page_id"].append(page_id)
                    out["site"].append(site)
                    out["card_idx"].append(idx)
                    out["card_rule"].append(rule)
                    out["fields"].append(list(fields.items()))
                    out["error"].append(None)
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
    return run


_ARROW_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("site", pa.string()), ("card_idx", pa.int32()), ("card_rule", pa.int32()),
    ("fields", pa.map_(pa.string(), pa.list_(pa.string()))), ("error", pa.string()),
])


# Extraction settings of the sites whose captures need them: ozon result
# pages are cropped to their results container and read up to 100 cards.
SITE_MAX_CARDS = {"ozon": 100}
SITE_CROP = {"ozon": RESULT_CONTAINERS["ozon"]}


def page_cards(pages: DataFrame, spec_site: dict[str, str] | None = None,
               max_cards: dict[str, int] | int | None = None,
               crop: dict[str, str] | None = None) -> DataFrame:
    """One row per product card of each page, with raw field candidates.

    ``pages`` has ``page_id, site, html``.  ``spec_site`` maps a page's site
    to the spec used for it (default: each site's own spec).  ``max_cards``
    caps the cards read per page (for every site, or per site), before any
    keep rule.  Sites in ``crop`` are first cut to the inner markup of their
    first element with that class, in the same parse; pages without one give
    nothing.  A page that cannot be parsed gives one row with ``error`` set.
    """
    ship_package(pages.sparkSession)
    mapping = spec_site or {s: s for s in SPECS}
    specs = {site: SPECS[name] for site, name in mapping.items()}
    caps = max_cards if isinstance(max_cards, dict) else {site: max_cards for site in specs}
    rows = pages.where(F.col("site").isin(list(specs)) & F.col("html").isNotNull())
    task = _cards_task(specs, caps, dict(crop or {}))
    return rows.select("page_id", "site", "html").mapInArrow(task, CARDS_SCHEMA)


def site_cards(pages: DataFrame, sites: list[str], limited: bool = True) -> DataFrame:
    """Cards of the given stores' pages with each store's extraction settings.

    Without ``limited`` the cards past a store's limit are returned too.
    """
    return page_cards(pages, {s: s for s in sites},
                      max_cards={s: c for s, c in SITE_MAX_CARDS.items() if limited and s in sites},
                      crop={s: c for s, c in SITE_CROP.items() if s in sites})


def resolve_all(cards: DataFrame, sites: list[str]) -> dict[str, DataFrame]:
    """Each store's resolved listings from a shared card table."""
    return {site: RESOLVERS[site](cards.where(F.col("site") == site)) for site in sites}


def _crop_task(containers: dict):
    def run(batches):
        for batch in batches:
            out = {name: [] for name in batch.schema.names}
            for page_id, site, url, ts, html in _rows(batch):
                if len(out["page_id"]) >= CROPPED_AT_ONCE:
                    yield pa.RecordBatch.from_pydict(out, schema=batch.schema)
                    out = {name: [] for name in batch.schema.names}
                token = containers.get(site)
                if token is None or html is None:
                    continue
                try:
                    node = H.find(H.parse(html), H.Sel(cls=token))
                except Exception:
                    node = None
                if node is None:
                    continue
                for values, value in zip(out.values(), (page_id, site, url, ts, H.inner_markup(html, node))):
                    values.append(value)
            yield pa.RecordBatch.from_pydict(out, schema=batch.schema)
    return run


def crop_pages(pages: DataFrame, containers: dict[str, str] = RESULT_CONTAINERS) -> DataFrame:
    """Replace each page by the inner markup of its first results container; drop pages without one."""
    ship_package(pages.sparkSession)
    rows = (pages.where(F.col("site").isin(list(containers)) & F.col("html").isNotNull())
            .select("page_id", "site", "url", "captured_at", "html"))
    return rows.mapInArrow(_crop_task(dict(containers)), rows.schema)


# ------------------------------------------------------------ resolution

def alt(field: str, i: int) -> Column:
    """Raw value of alternative ``i`` (0-based) of a field; NULL when absent."""
    return F.try_element_at(F.col("fields")[field], F.lit(i + 1))


def first_present(field: str, count: int) -> Column:
    return F.coalesce(*[alt(field, i) for i in range(count)])


def _screening(min_chars: int | None, url_token: str | None, check_captcha: bool) -> dict[str, Column]:
    """The checks of :func:`screen_pages`; one that is switched off never fires."""
    never = F.lit(False)
    return {
        "has_captcha": F.coalesce(F.lower("html").contains("captcha"), never) if check_captcha else never,
        "too_short": F.coalesce(F.length("html"), F.lit(0)) < min_chars if min_chars is not None else never,
        "off_catalog": F.coalesce(~F.lower("url").contains(url_token), F.lit(True)) if url_token is not None else never,
    }


def screen_pages(pages: DataFrame, min_chars: int | None = 10_000, url_token: str | None = "catalog",
                 check_captcha: bool = True) -> DataFrame:
    """Flag unusable captures: captcha text, too short, url outside the catalogue."""
    checks = _screening(min_chars, url_token, check_captcha)
    flags = [check.alias(name) for name, check in checks.items()]
    return pages.select("page_id", "site", F.coalesce(F.length("html"), F.lit(0)).cast("bigint").alias("html_chars"),
                        *flags, (F.col("html").isNotNull() & ~F.greatest(*checks.values())).alias("usable"))


def usable_pages(pages: DataFrame, min_chars: int | None = 10_000, url_token: str | None = "catalog",
                 check_captcha: bool = True) -> DataFrame:
    """The captures that :func:`screen_pages` flags as usable."""
    return pages.where(F.col("html").isNotNull() & ~F.greatest(*_screening(min_chars, url_token, check_captcha).values()))


def _status(keep: Column) -> Column:
    return F.when(F.col("error").isNotNull(), F.lit("error")).when(keep, F.lit("ok")).otherwise(F.lit("skipped"))


def resolve_avito(cards: DataFrame) -> DataFrame:
    name = F.coalesce(first_present("name", 2), F.lit(""))
    price = F.coalesce(price_from_text(F.coalesce(alt("price", 0), F.nullif(alt("price", 1), F.lit("")),
                                                  alt("price", 2))), F.lit(0).cast("bigint"))
    location = F.coalesce(first_present("location", 2), F.lit(""))
    img = F.coalesce(image_url([alt("img", 0), alt("img", 1), alt("img", 2)], srcset=alt("img", 3)), F.lit(""))
    out = cards.select("page_id", "card_idx", "error", name.alias("name"), price.alias("price"),
                       location.alias("location"), img.alias("img_url"))
    out = out.withColumn("metro", metro_from_location("location"))
    return out.withColumn("status", _status(F.col("name") != "")).select(
        "page_id", "card_idx", "status", "name", "price", "location", "metro", "img_url")


def resolve_dns(cards: DataFrame) -> DataFrame:
    out = cards.select(
        "page_id", "card_idx", "error",
        alt("name", 0).alias("name"),
        image_url([alt("img", 0), alt("img", 1)], srcset=alt("img", 2)).alias("img"),
        price_from_text(alt("price", 0)).alias("price"),
        price_from_text(alt("old_price", 0)).alias("old_price"),
        rating_from_text(alt("rating", 0), "dns").alias("rating"),
        first_number(alt("reviews_count", 0)).alias("reviews_count"),
        alt("availability", 0).alias("availability"))
    keep = F.coalesce(F.col("name"), F.lit("")) != ""
    return out.withColumn("status", _status(keep)).select(
        "page_id", "card_idx", "status", "name", "img", "price", "old_price", "rating", "reviews_count",
        "availability")


def resolve_ozon(cards: DataFrame) -> DataFrame:
    placeholder = F.concat(F.lit("No name "), F.col("card_idx").cast("string"))
    name = F.coalesce(first_present("name", 3), placeholder)
    price = F.coalesce(price_from_text(first_present("price", 3)), F.lit(0).cast("bigint"))
    price_discount = F.coalesce(price_from_text(first_present("price_discount", 2)), price)
    rating_text = first_present("rating", 2)
    rating = rating_from_text(rating_text, "ozon")
    img = F.coalesce(image_url([first_present("img_ref", 3)]), F.lit(""))
    out = cards.select(
        "page_id", "card_idx", "error", name.alias("name"), price.alias("price"),
        F.coalesce(first_present("discount", 2), F.lit("")).alias("discount"),
        price_discount.alias("price_discount"),
        F.coalesce(alt("quantity", 0), F.lit("")).alias("quantity"),
        img.alias("img_ref"), F.coalesce(rating, F.lit(0.0)).alias("rating"),
        (rating_text.isNotNull() & rating.isNull()).alias("_bad_rating"))
    keep = (F.col("name") != placeholder) | (F.col("price") > 0)
    # A rating that is not a number makes the card fail, as a parse error would.
    status = F.when(F.col("_bad_rating"), F.lit("error")).otherwise(_status(keep))
    return out.withColumn("status", status).select(
        "page_id", "card_idx", "status", "name", "price", "discount", "price_discount", "quantity",
        "img_ref", "rating")


def resolve_wildberries(cards: DataFrame) -> DataFrame:
    name = F.coalesce(first_present("name", 5), F.lit(""))
    prices = F.filter(F.transform(F.col("fields")["price_sell"], lambda t: price_from_text(t)), lambda p: p > 0)
    sells = F.filter(F.transform(F.col("fields")["sell"], lambda t: discount_from_text(t)), lambda s: s != "")
    ratings = F.filter(F.col("fields")["rating"], lambda t: t.rlike("[0-9]"))
    counts = F.filter(F.col("fields")["rating_count"], lambda t: t != "")
    out = cards.select(
        "page_id", "card_idx", "error", name.alias("name"),
        F.coalesce(F.try_element_at(prices, F.lit(1)), F.lit(0).cast("bigint")).alias("price_sell"),
        F.coalesce(F.try_element_at(sells, F.lit(1)), F.lit("")).alias("sell"),
        F.coalesce(F.nullif(alt("img", 0), F.lit("")), F.nullif(alt("img", 1), F.lit("")),
                   F.lit("")).alias("img"),
        F.coalesce(rating_from_text(F.try_element_at(ratings, F.lit(1)), "wildberries"), F.lit(0.0)).alias("rating"),
        F.coalesce(F.try_element_at(counts, F.lit(1)), F.lit("")).alias("rating_count"))
    keep = (F.col("name") != "") | (F.col("price_sell") != 0)
    return out.withColumn("status", _status(keep)).select(
        "page_id", "card_idx", "status", "name", "price_sell", "sell", "img", "rating", "rating_count")


def resolve_citilink(cards: DataFrame) -> DataFrame:
    out = cards.select(
        "page_id", "card_idx", "error",
        F.coalesce(first_present("name", 2), F.lit("")).alias("name"),
        F.coalesce(price_from_text(first_present("price", 2)), F.lit(0).cast("bigint")).alias("price"),
        F.coalesce(alt("img", 0), F.lit("")).alias("img"),
        F.coalesce(rating_from_text(alt("rating", 0), "citilink"), F.lit(0.0)).alias("rating"))
    return out.withColumn("status", _status(F.col("name") != "")).select(
        "page_id", "card_idx", "status", "name", "price", "img", "rating")


RESOLVERS = {"avito": resolve_avito, "dns": resolve_dns, "ozon": resolve_ozon,
             "wildberries": resolve_wildberries, "citilink": resolve_citilink}


def all_listings(cards: DataFrame) -> DataFrame:
    """Listings of all stores in one table: the common fields, then each store's own.

    ``listing_price`` and ``image`` are the same for all stores; fields that a
    store does not have are NULL.
    """
    out = None
    for site, resolved in resolve_all(cards, list(RESOLVERS)).items():
        price = "price_sell" if site == "wildberries" else "price"
        image = {"avito": "img_url", "ozon": "img_ref"}.get(site, "img")
        part = resolved.select("*", F.lit(site).alias("site"), F.col(price).alias("listing_price"),
                               F.col(image).alias("image"))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    first = ["page_id", "site", "card_idx", "status", "name", "listing_price", "rating", "image"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def procurement_numbers(pages: DataFrame) -> DataFrame:
    """Registry numbers of procurement entries: ``page_id, entry_idx, reg_number``."""
    cards = page_cards(pages.where(F.col("site") == "procurement"), {"procurement": "procurement"})
    href = alt("href", 0)
    return (cards.where(href.isNotNull())
            .select("page_id", F.col("card_idx").alias("entry_idx"),
                    F.regexp_extract(href, "regNumber=([^&]*)", 1).alias("reg_number")))


def record_matches(listings: DataFrame, records: DataFrame) -> DataFrame:
    """Per page with records: ``records``, ``extracted`` listings, and how many of both match one to one.

    Both tables have ``page_id, name, price``.  A listing matches a record of its page
    with the same price and, but for white space, the same name.  Equal rows are
    counted instead of paired, so a page that repeats one card many times costs
    no more than others.
    """
    name = F.trim(F.regexp_replace(F.coalesce("name", F.lit("")), r"(?U)\s+", " "))
    rows = [df.select("page_id", name.alias("name"), F.coalesce("price", F.lit(0)).cast("bigint").alias("price"),
                      F.lit(extracted).alias("extracted")) for df, extracted in ((listings, 1), (records, 0))]
    alike = rows[0].union(rows[1]).groupBy("page_id", "name", "price").agg(
        F.sum("extracted").alias("extracted"), F.count_if(F.col("extracted") == 0).alias("records"))
    return (alike.groupBy("page_id").agg(F.sum("records").alias("records"), F.sum("extracted").alias("extracted"),
                                         F.sum(F.least("records", "extracted")).alias("matched"))
            .where("records > 0"))


def extraction_audit(pages: DataFrame, resolved: DataFrame) -> DataFrame:
    """Cards found, kept, skipped, failed and past the store's limit per page, plus a total row (``page_id`` NULL).

    Pages without cards appear with zeros through a left join from the page
    list; ``rollup`` adds the total in the same aggregation.
    """
    per_card = resolved.select("page_id", "status")
    joined = pages.select("page_id", "site").join(per_card, "page_id", "left")
    agg = joined.rollup("page_id").agg(
        F.first("site", ignorenulls=True).alias("site"),
        F.count("status").alias("cards_found"),
        F.count_if(F.col("status") == "ok").alias("kept"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "error").alias("failed"),
        F.count_if(F.col("status") == "over_limit").alias("over_limit"))
    return agg.withColumn("site", F.when(F.col("page_id").isNull(), F.lit(None)).otherwise(F.col("site")))
