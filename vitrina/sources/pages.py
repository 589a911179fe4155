"""Saved HTML pages read from a folder tree into the ``catalog_pages`` shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_pages(spark: SparkSession, root: str, site: str | None = None,
               pattern: str = "*.html") -> DataFrame:
    """One row per saved page file under ``root``; unreadable files are skipped.

    ``page_id`` is a 64-bit hash of the file path, ``url`` the path itself,
    ``captured_at`` the file's modification time and ``html`` its whole text.
    """
    raw = (spark.read.option("wholetext", "true").option("pathGlobFilter", pattern)
           .option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "true")
           .option("ignoreMissingFiles", "true").text(root)
           .select(F.col("value").alias("html"), F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_modification_time").alias("modified")))
    return raw.select(F.xxhash64("path").alias("page_id"), F.lit(site).cast("string").alias("site"),
                      F.url_decode(F.col("path")).alias("url"),
                      F.col("modified").cast("timestamp_ntz").alias("captured_at"), "html")
