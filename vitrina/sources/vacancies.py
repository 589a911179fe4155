"""Vacancy snapshots: reading one dated snapshot and keeping a
snapshot-partitioned store where reloading a snapshot replaces only it."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VACANCY_COLUMNS = ("id", "name", "salary")
STORE_SCHEMA = ("id string, name string, "
                "salary struct<`from`:bigint,`to`:bigint,currency:string,gross:boolean>, snapshot string")


def snapshot_rows(vacancies: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Documents of one snapshot (``DD-MM-YYYY``), repeats kept.

    Without ``snapshot`` the latest snapshot date in the table is taken; it is
    found by a one-row aggregate joined back, not by a driver round trip.
    """
    if snapshot is not None:
        return vacancies.where(F.col("snapshot") == F.lit(snapshot))
    day = F.to_date(F.col("snapshot"), "dd-MM-yyyy")
    latest = vacancies.agg(F.max(F.struct(day.alias("d"), F.col("snapshot").alias("s")))["s"]
                           .alias("snapshot"))
    return vacancies.join(F.broadcast(latest), "snapshot", "left_semi")


def store_snapshot(vacancies: DataFrame, store: str, snapshot: str) -> None:
    """Replace partition ``snapshot=<S>`` of the store with that snapshot's rows.

    The partition's own folder is overwritten, so a snapshot without rows
    empties it, other snapshots stay as they are, and a rerun (or a rerun after
    a failed attempt) leaves exactly one copy of the rows.
    """
    rows = vacancies.where(F.col("snapshot") == F.lit(snapshot)).select(*VACANCY_COLUMNS)
    rows.write.mode("overwrite").parquet(f"{store.rstrip('/')}/snapshot={quote(snapshot)}")


def read_store_snapshot(spark: SparkSession, store: str, snapshot: str) -> DataFrame:
    """Rows of one stored snapshot; the partition filter prunes the other folders."""
    stored = spark.read.schema(STORE_SCHEMA).parquet(store)
    return (stored.where(F.col("snapshot") == F.lit(snapshot))
            .select(F.col("snapshot").cast("string").alias("snapshot"), *VACANCY_COLUMNS))


CRAWL_SCHEMA = ("response_id bigint, item_pos int, vacancy struct<id:string,name:string,"
                "salary:struct<`from`:bigint,`to`:bigint,currency:string,gross:boolean>,area:struct<id:string,name:string>,"
                "employer:struct<id:string,name:string>,published_at:timestamp_ntz>, snapshot string")


def store_crawl(responses: DataFrame, store: str) -> None:
    """Store the items of search responses under the date on which each was fetched (``DD-MM-YYYY``, UTC).

    One write replaces the snapshots of these responses, and no others.  A response
    without items keeps a row without ``vacancy``, so that a crawl which finds
    nothing replaces an earlier one as well.  A rebalanced write gives each snapshot
    files of even size, however large it is.
    """
    rows = responses.select("response_id", F.date_format("fetched_at", "dd-MM-yyyy").alias("snapshot"),
                            F.posexplode_outer("items").alias("item_pos", "vacancy"))
    (rows.hint("rebalance", "snapshot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot").parquet(store))


def read_crawl(spark: SparkSession, store: str) -> DataFrame:
    """All stored rows of :func:`store_crawl`."""
    return spark.read.schema(CRAWL_SCHEMA).parquet(store)
