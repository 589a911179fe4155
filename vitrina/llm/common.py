"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.session import job_dir, shared_dir, ship_package

#: A word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 when it is NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation, and
    joins of settled tables have plain exchanges that Spark can split when a
    key is hot.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``settle``, but as a compressed Parquet table: for large tables, and readers of a few columns."""
    spark = df.sparkSession
    folder = job_dir(spark, "steps")
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def prepare_workers(df: DataFrame) -> None:
    """Let the Python workers of the session import this package."""
    ship_package(df.sparkSession)


def without(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Columns of ``df`` except those that an operator is about to add."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]
