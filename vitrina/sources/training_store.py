"""The training-set store: labelled listings kept as JSON datasets.

Every write adds a new set in a folder of its own, and a read takes the newest
complete one.  Results read from an earlier set stay valid, and an interrupted
write leaves the last complete set in place.  Reading a store without sets gives
an empty table rather than an error.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from vitrina.sources.fs import matching_paths

TRAINING_SCHEMA = "name string, price bigint, platform string, segment string"
TRAINING_COLUMNS = ("name", "price", "platform", "segment")


def write_training_set(rows: DataFrame, path: str) -> None:
    """Add ``rows`` to the store as its newest set."""
    (rows.select(*TRAINING_COLUMNS)
     .write.option("ignoreNullFields", "false").json(f"{path}/set-{time.time_ns():020d}"))


def read_training_set(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete set of the store."""
    complete = matching_paths(spark, f"{path}/set-*/_SUCCESS")
    if not complete:
        return spark.createDataFrame([], TRAINING_SCHEMA)
    return spark.read.schema(TRAINING_SCHEMA).json(max(complete).removesuffix("/_SUCCESS"))
