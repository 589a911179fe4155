"""Access to the input tables, each stored as ``<name>.parquet`` in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("catalog_pages", "listing_files", "listings", "labeled_listings",
          "vacancies", "api_responses", "areas")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
