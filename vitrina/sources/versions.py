"""Tables that are replaced as a whole.

Every write adds a version in a folder of its own, and a read takes the newest
complete one.  A replacement so takes effect in one step, an interrupted write
leaves the table as it was, and results read earlier stay valid.  One writer may
work at a time.  The owner of a table can delete versions that nothing reads any more.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from vitrina.sources.fs import matching_paths


def write_version(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` by ``df``, which may read from the table itself."""
    df.write.parquet(f"{path}/version-{time.time_ns():020d}")


def has_version(spark: SparkSession, path: str) -> bool:
    return bool(matching_paths(spark, f"{path}/version-*/_SUCCESS"))


def read_version(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The newest complete version; an empty table of ``schema`` if there is none."""
    complete = matching_paths(spark, f"{path}/version-*/_SUCCESS")
    if not complete:
        if schema is None:
            raise FileNotFoundError(f"no complete version in {path}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(max(complete).removesuffix("/_SUCCESS"))
