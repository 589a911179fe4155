"""Streaming jobs over a folder of input tables.

Each job treats the matching table files of ``tables_dir`` as a landing
folder, processes whatever has arrived since its last run, and returns the
output table read back.  Checkpoint and output live under the shared folder,
keyed by the source folder, so running a job again resumes where it stopped
instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import __version__
from vitrina.plans.catalog import CLASSIFY_CATALOG_SQL
from vitrina.session import shared_dir
from vitrina.sources.versions import read_version
from vitrina.streaming import landing

LANDED_SCHEMA = ("file_name string, folder string, position int, item_id string, "
                 "scraped_at timestamp_ntz, name string, listing_price bigint, rating double, "
                 "image string, platform string")
LANDED_COLUMNS = ["file_name", "folder", "position", "item_id", "scraped_at", "platform", "name",
                  "listing_price", "rating", "image"]


def stream_paths(spark: SparkSession, job: str, source_dir: str) -> tuple[str, str]:
    """Output table and checkpoint folder of one streaming job over one source folder.

    The key includes the library version: a checkpoint holds the query's
    state layout, which a later version may change.
    """
    key = hashlib.sha1(f"{__version__}:{source_dir.rstrip('/')}".encode()).hexdigest()[:16]
    base = f"{shared_dir(spark)}/vitrina/streams/{job}/{key}"
    return f"{base}/table", f"{base}/checkpoint"


def stream_land_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land listing records into the platform-partitioned catalogue table."""
    table, ck = stream_paths(spark, "land_listings", tables_dir)
    landing.land_listings(spark, tables_dir, table, ck, pattern="listings.parquet")
    return spark.read.schema(LANDED_SCHEMA).parquet(table).select(*LANDED_COLUMNS)


def stream_classify_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify scanned-folder listings by the rules as they land."""
    table, ck = stream_paths(spark, "classify_listings", tables_dir)
    landing.classify_listings(spark, tables_dir, table, ck, pattern="listings.parquet")
    return spark.read.parquet(table)


STREAM_SEGMENT_DISTRIBUTION_SQL = f"""
WITH c AS ({CLASSIFY_CATALOG_SQL})
SELECT platform, predicted_segment, count(*) AS count FROM c GROUP BY platform, predicted_segment
"""


def stream_segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running segment counts per platform of the landing catalogue."""
    table, ck = stream_paths(spark, "segment_counts", tables_dir)
    landing.segment_counts(spark, tables_dir, table, ck, pattern="listings.parquet")
    return read_version(spark, table).select("platform", "predicted_segment", "count")


def stream_screen_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screening flags of page captures as they arrive."""
    table, ck = stream_paths(spark, "screen_captures", tables_dir)
    landing.screen_captures(spark, tables_dir, table, ck, pattern="catalog_pages.parquet")
    return spark.read.parquet(table)


def stream_salary_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average salary per snapshot kept current as vacancy documents land."""
    table, ck = stream_paths(spark, "salary_average", tables_dir)
    landing.salary_average(spark, tables_dir, table, ck, pattern="vacancies.parquet")
    return read_version(spark, table).select("snapshot", "values_counted", "average_salary")


def stream_extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings extracted from newly saved pages, each page once."""
    table, ck = stream_paths(spark, "extract_pages", tables_dir)
    landing.extract_pages(spark, tables_dir, table, ck, pattern="catalog_pages.parquet")
    return (spark.read.schema(landing.extracted_schema(spark).add("batch", "long")).parquet(table)
            .drop("batch").where(F.col("status") == "ok"))
