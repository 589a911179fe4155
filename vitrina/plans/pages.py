"""Jobs over saved catalogue pages (``catalog_pages``): loading and screening
captures, cropping result fragments, splitting pages into cards, extracting
each site's listings with a snapshot and summary, procurement registry
numbers, and the extraction audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import catalog as cat
from vitrina.operators import extract as ex
from vitrina.operators import stats
from vitrina.session import job_dir, shared_dir
from vitrina.sources.sinks import read_snapshot, write_report, write_snapshot
from vitrina.tables import read_table

LOAD_SAVED_PAGES_SQL = """
SELECT page_id, site, url, captured_at, html FROM catalog_pages WHERE html IS NOT NULL
"""


def saved_pages(pages: DataFrame) -> DataFrame:
    """Readable captures only; unreadable ones (NULL html) are skipped."""
    return pages.where(F.col("html").isNotNull()).select("page_id", "site", "url", "captured_at", "html")


def load_saved_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per readable saved page, columns unchanged."""
    return saved_pages(read_table(spark, tables_dir, "catalog_pages"))


SCREEN_CAPTURES_SQL = """
SELECT page_id, site, CAST(coalesce(length(html), 0) AS BIGINT) AS html_chars,
       coalesce(contains(lower(html), 'captcha'), false) AS has_captcha,
       coalesce(length(html), 0) < 10000 AS too_short,
       NOT contains(lower(url), 'catalog') AS off_catalog,
       html IS NOT NULL AND NOT coalesce(contains(lower(html), 'captcha'), false)
         AND coalesce(length(html), 0) >= 10000 AND contains(lower(url), 'catalog') AS usable
FROM catalog_pages
"""


def screen_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags of every capture: captcha, shorter than 10,000 characters, url outside the catalogue."""
    return ex.screen_pages(read_table(spark, tables_dir, "catalog_pages"))


def crop_result_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ozon and yandex pages cut down to their first search-results container."""
    return ex.crop_pages(read_table(spark, tables_dir, "catalog_pages"))


def page_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product cards of every page of the five stores, with raw field candidates.

    The whole page is read, and every card of it.
    """
    pages = read_table(spark, tables_dir, "catalog_pages")
    return ex.page_cards(pages, {site: site for site in ex.RESOLVERS})


def site_listings(pages: DataFrame, site: str) -> DataFrame:
    """Cards of one site's pages resolved into listings with a ``status``.

    Ozon pages are cropped to their results fragment and capped at 100 cards
    a page before the keep rule, within the same parse.
    """
    return ex.RESOLVERS[site](ex.site_cards(pages.where(F.col("site") == site), [site]))


_PRICE_COLUMN = {"wildberries": "price_sell"}


def extract_site(spark: SparkSession, tables_dir: str, site: str) -> DataFrame:
    """Extract one site's listings, write them as a snapshot with a summary sheet.

    Returns the kept listings as read back from the snapshot, with their
    page and card position.  Nothing is written when no card is kept.
    """
    listings = site_listings(read_table(spark, tables_dir, "catalog_pages"), site)
    shared_dir(spark)
    kept = listings.where(F.col("status") == "ok").drop("status").checkpoint(eager=True)
    if kept.isEmpty():
        return kept
    out = job_dir(spark, f"extract_{site}_listings")
    path = write_snapshot(kept, out, f"{site}_listings")
    written = read_snapshot(spark, path, kept.schema)
    write_report(site_summary(cat.report_sheet(written, site), written, site), f"{path}_report",
                 single_file=set(SUMMARY_SHEETS[site]))
    return written


# Statistics sheets written beside each site's extracted listings.
SUMMARY_SHEETS = {
    "avito": ("price_summary", "price_histogram"),
    "dns": ("price_summary", "price_histogram", "rating_summary", "discount_share", "top_availability"),
    "ozon": ("price_summary", "rating_summary", "discount_share", "kpis"),
    "wildberries": ("price_summary", "rating_summary"),
    "citilink": ("price_summary", "rating_summary"),
}


def site_summary(sheet: DataFrame, listings: DataFrame, site: str) -> dict[str, DataFrame]:
    """The listings sheet and the statistics each site reports for its extraction."""
    price = _PRICE_COLUMN.get(site, "price")
    stats_of = {
        "price_summary": lambda: stats.price_summary(listings, price),
        "price_histogram": lambda: (stats.price_histogram(listings, stats.AVITO_EDGES, stats.AVITO_LABELS)
                                    if site == "avito" else
                                    stats.price_histogram(listings, stats.DNS_EDGES, stats.DNS_LABELS)),
        "rating_summary": lambda: stats.rating_summary(listings),
        "discount_share": lambda: (stats.discount_share(listings, stats.dns_discounted()) if site == "dns"
                                   else stats.discount_share(listings, stats.ozon_discounted(), floor_percent=True)),
        "top_availability": lambda: stats.top_values(listings, "availability", ["page_id", "card_idx"]),
        "kpis": lambda: stats.catalog_kpis(listings),
    }
    return {"listings": sheet, **{name: stats_of[name]() for name in SUMMARY_SHEETS[site]}}


def extract_avito_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real-estate listings (name, price, location, metro, image) from saved board pages."""
    return extract_site(spark, tables_dir, "avito")


def extract_dns_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store listings with price, old price, rating, reviews and availability (NULL when missing)."""
    return extract_site(spark, tables_dir, "dns")


def extract_ozon_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with discount text, discounted price and stock from cropped result fragments."""
    return extract_site(spark, tables_dir, "ozon")


def extract_wildberries_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with sale price, discount, rating and rating-count text from marketplace pages."""
    return extract_site(spark, tables_dir, "wildberries")


def extract_citilink_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with name, price, image and rating from store pages."""
    return extract_site(spark, tables_dir, "citilink")


def extract_procurement_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry numbers of the entries of saved procurement registry pages."""
    return ex.procurement_numbers(read_table(spark, tables_dir, "catalog_pages"))


def extraction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards found, kept, skipped and failed per page of the five stores, and in total.

    The pages are scanned and parsed once for all stores; the card rows,
    much smaller than the pages, are checkpointed to the shared folder and
    then resolved per store.
    """
    shared_dir(spark)
    sites = list(ex.RESOLVERS)
    pages = read_table(spark, tables_dir, "catalog_pages").where(F.col("site").isin(sites))
    cards = ex.site_cards(pages, sites, limited=False).checkpoint(eager=True)
    resolved = None
    for site, part in ex.resolve_all(cards, sites).items():
        limit = ex.SITE_MAX_CARDS.get(site)
        status = F.col("status") if limit is None else F.when(
            F.col("card_idx") >= limit, F.lit("over_limit")).otherwise(F.col("status"))
        part = part.select("page_id", status.alias("status"))
        resolved = part if resolved is None else resolved.unionByName(part)
    return ex.extraction_audit(pages.select("page_id", "site"), resolved)


def extraction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, how many extracted listings agree with the records landed from the same capture.

    Only pages with landed records count.  Every page is parsed once; the pages
    themselves are neither joined nor shuffled.
    """
    sites = list(ex.RESOLVERS)
    pages = read_table(spark, tables_dir, "catalog_pages").where(F.col("site").isin(sites))
    shared_dir(spark)
    listings = ex.all_listings(ex.site_cards(pages, sites).checkpoint()).where("status = 'ok'")
    matches = ex.record_matches(listings.select("page_id", "name", F.col("listing_price").alias("price")),
                                read_table(spark, tables_dir, "capture_records"))
    total = lambda column: F.sum(column).cast("bigint").alias(column)
    return (matches.join(pages.select("page_id", "site"), "page_id").groupBy("site")
            .agg(F.count(F.lit(1)).alias("pages"), total("records"), total("extracted"), total("matched"))
            .withColumn("share", F.try_divide(F.col("matched").cast("double"), F.col("extracted"))))
