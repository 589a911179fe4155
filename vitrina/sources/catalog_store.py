"""The current catalogue: a stored table with the latest record of every item.

Every merge writes a new version of the table (see :mod:`vitrina.sources.versions`),
so it takes effect in one step, and an interrupted one leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.sources.versions import read_version, write_version

CURRENT_SCHEMA = ("platform string, item_id string, scraped_at timestamp_ntz, file_name string, position int, "
                  "name string, listing_price bigint, rating double, image string")
#: Columns that decide which of an item's records is the latest, in this order; NULL is lowest.
RECORD = ("scraped_at", "file_name", "position", "name", "listing_price", "rating", "image")


def latest_records(records: DataFrame) -> DataFrame:
    """The latest record of every platform and item; records without either are left out.

    Records are compared before the shuffle, so an item that makes up a large
    share of them costs no more than others.
    """
    latest = (records.where(F.col("platform").isNotNull() & F.col("item_id").isNotNull())
              .groupBy("platform", "item_id").agg(F.max(F.struct(*RECORD)).alias("record")))
    return latest.select("platform", "item_id", "record.*")


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The stored table; empty before the first merge."""
    return read_version(spark, store, CURRENT_SCHEMA)


def merge_records(records: DataFrame, store: str) -> None:
    """Merge catalogue records into the store, keeping items that they lack.

    The outcome depends neither on the order of merges nor on how often a record
    is merged.
    """
    current = read_current(records.sparkSession, store)
    write_version(latest_records(current.unionByName(records.select(*current.columns))), store)
