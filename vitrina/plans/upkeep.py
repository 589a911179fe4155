"""Jobs that keep stored tables up to date as new data lands."""

from __future__ import annotations

import hashlib

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import __version__
from vitrina.functions.rules import DEFAULT_RULES
from vitrina.operators import extract as ex
from vitrina.operators.catalog import segment_distribution, unified_catalog
from vitrina.operators.salaries import salary_band_counts
from vitrina.operators.vacancies import crawl_report
from vitrina.plans.sql import PLATFORM_CASE
from vitrina.session import job_dir, shared_dir
from vitrina.sources.catalog_store import merge_records, read_current
from vitrina.sources.sinks import SNAPSHOT_OPTIONS
from vitrina.sources.summaries import read_summaries, store_summaries, trailing_statistics
from vitrina.sources.vacancies import read_crawl, store_crawl
from vitrina.sources.versions import has_version, read_version, write_version
from vitrina.tables import read_table


def store_of(spark: SparkSession, name: str, source_dir: str) -> str:
    """Where a job keeps its table for one source folder; a rerun finds it again."""
    key = hashlib.sha1(f"{__version__}:{source_dir.rstrip('/')}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/vitrina/{name}/{key}"


MERGE_CURRENT_CATALOG_SQL = f"""
WITH t AS (
  SELECT {PLATFORM_CASE} AS platform, item_id, scraped_at, file_name, position, name,
         CASE WHEN {PLATFORM_CASE} = 'wildberries' THEN price_sell ELSE price END AS listing_price, rating,
         coalesce(nullif(img_url, ''), nullif(img, ''), nullif(img_ref, '')) AS image
  FROM listings
)
SELECT * FROM t WHERE platform IS NOT NULL AND item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY platform, item_id ORDER BY scraped_at DESC NULLS LAST,
    file_name DESC NULLS LAST, position DESC NULLS LAST, name DESC NULLS LAST, listing_price DESC NULLS LAST,
    rating DESC NULLS LAST, image DESC NULLS LAST) = 1
"""


def merge_current_catalog(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the landed listings into the current catalogue and return it.

    The catalogue has the latest record of every marketplace item, by scrape time;
    a file landed late never replaces a newer record.
    """
    store = store or store_of(spark, "current_catalog", tables_dir)
    merge_records(unified_catalog(read_table(spark, tables_dir, "listings")), store)
    return read_current(spark, store)


#: Stages of a catalogue refresh, in order; each is a stored table of the run's folder.
REFRESH_STAGES = ("screening", "cards", "listings", "classified", "segments")


def refresh(pages: DataFrame, folder: str, stages: tuple[str, ...] = REFRESH_STAGES) -> dict[str, DataFrame]:
    """Run the stages from saved pages to the segment report that ``folder`` does not have yet.

    The stages flag unusable captures, split the usable pages of the five stores
    into cards, resolve these into listings, classify the listings by the rules and
    count the segments per store.  Each stage reads what the one before stored, so
    a run that was stopped goes on after its last complete stage.  Returns the
    tables of the named ``stages``, which must be the first ones.
    """
    spark, done = pages.sparkSession, {}
    sites = list(ex.RESOLVERS)

    def classified() -> DataFrame:
        rows = done["listings"].select("page_id", "card_idx", F.col("site").alias("platform"), "name", "listing_price")
        return DEFAULT_RULES.annotate(rows, F.col("listing_price"), F.col("platform"), F.col("name"), segment="predicted_segment")

    make: dict[str, Callable[[], DataFrame]] = {
        "screening": lambda: ex.screen_pages(pages),
        "cards": lambda: ex.site_cards(ex.usable_pages(pages), sites),
        "listings": lambda: ex.all_listings(done["cards"]).where("status = 'ok'").drop("status"),
        "classified": classified,
        "segments": lambda: segment_distribution(done["classified"], by=("platform",)),
    }
    for stage in stages:
        path = f"{folder}/{stage}"
        if not has_version(spark, path):
            write_version(make[stage](), path)
        done[stage] = read_version(spark, path)
    return done


def refresh_catalog(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """One run from saved pages to the segment report of every store.

    ``folder`` names a run to resume; by default a new one starts.
    """
    done = refresh(read_table(spark, tables_dir, "catalog_pages"), folder or job_dir(spark, "refresh_catalog"))
    return done["segments"].orderBy("platform", F.col("count").desc(), "segment")


REPORT_VACANCY_CRAWL_SQL = """
WITH r AS (
  SELECT strftime(fetched_at, '%d-%m-%Y') AS snapshot, list_filter(items, lambda x: x IS NOT NULL) AS items FROM api_responses
), v AS (
  SELECT snapshot, item.id AS id, item.salary."from" AS low, item.salary."to" AS high
  FROM (SELECT snapshot, unnest(items) AS item FROM r)
), s AS (
  SELECT snapshot, count(*) AS vacancies, count(DISTINCT id) AS distinct_vacancies,
         avg(CASE WHEN low IS NOT NULL AND high IS NOT NULL THEN (low + high) / 2.0
                  ELSE CAST(coalesce(low, high) AS DOUBLE) END) AS average_salary,
         max(greatest(low, high)) AS max_salary
  FROM v GROUP BY snapshot
), c AS (SELECT snapshot, count(*) AS responses FROM r GROUP BY snapshot)
SELECT c.snapshot, responses, coalesce(vacancies, 0) AS vacancies, coalesce(distinct_vacancies, 0) AS distinct_vacancies,
       average_salary, max_salary
FROM c LEFT JOIN s USING (snapshot)
"""


def report_vacancy_crawl(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store the vacancies of raw search responses by snapshot and report their salaries.

    A rerun replaces the snapshots of its responses and leaves others untouched.
    The salary bands of the snapshots are written beside, as a report of the run.
    """
    store = store or store_of(spark, "vacancy_crawls", tables_dir)
    responses = read_table(spark, tables_dir, "api_responses")
    store_crawl(responses, store)
    crawled = responses.select(F.date_format("fetched_at", "dd-MM-yyyy").alias("snapshot")).distinct()
    items = read_crawl(spark, store).join(crawled, "snapshot", "left_semi")
    vacancies = items.where("vacancy IS NOT NULL").select("snapshot", "vacancy.salary")
    (salary_band_counts(vacancies).write.options(**SNAPSHOT_OPTIONS).partitionBy("snapshot")
     .json(f"{job_dir(spark, 'report_vacancy_crawl')}/salary_bands"))
    return crawl_report(items)


def catalog_period_summary(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Price quartiles and distinct items per platform for the 30 days up to each scrape day.

    The listings are summed up by day in a small store; the periods come from there alone.
    """
    store = store or store_of(spark, "catalog_summaries", tables_dir)
    store_summaries(unified_catalog(read_table(spark, tables_dir, "listings")), store)
    return trailing_statistics(read_summaries(spark, store))
