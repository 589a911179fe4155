"""Continuous versions of the catalogue, page and salary jobs.

Sources are parquet tables, each one file, a folder of part files, or files
that arrive one by one, read as file streams in arrival order.  A micro-batch
takes files up to a number of bytes.  Row outputs use the file sink, whose commit log
makes each micro-batch land exactly once even when a batch is retried after a
failure.  Running aggregates keep their state in the checkpoint (no
watermark: late rows count in full, and the key sets -- platforms,
segments, snapshots -- stay small) and rewrite their small result table on
every batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vitrina.operators import catalog as cat
from vitrina.operators import extract as ex
from vitrina.operators.salaries import salary_value
from vitrina.sources.versions import write_version

# Input of a micro-batch.  Many small files go into one batch, so that a
# stream keeps up with them; a batch takes at least one file.
BYTES_PER_TRIGGER = 1 << 30


def file_stream(spark: SparkSession, source_dir: str, pattern: str,
                bytes_per_trigger: int | None = None) -> DataFrame:
    """Parquet tables of ``source_dir`` whose names match ``pattern``, oldest files first.

    A table may be a single file or a folder of part files.
    """
    # A name without wildcards becomes a pattern for itself: the file source
    # then accepts a single file as well as a folder.
    path = f"{source_dir.rstrip('/')}/" + (pattern if "*" in pattern else f"{pattern[:-1]}[{pattern[-1]}]")
    return (spark.readStream.schema(spark.read.parquet(path).schema)
            .option("maxBytesPerTrigger", bytes_per_trigger or BYTES_PER_TRIGGER)
            .option("latestFirst", "false")
            .parquet(path))


def _finish(query: StreamingQuery) -> None:
    """Wait until all available input is processed; a failed query raises its error."""
    query.awaitTermination()


def _start_append(df: DataFrame, table_dir: str, checkpoint: str, partition_by: list[str] | None,
                  once: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    return writer.start(table_dir)


def land_listings(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                  pattern: str = "listings*.parquet", once: bool = False) -> None:
    """Append landed listing records to a platform-partitioned catalogue table.

    ``once`` processes a single micro-batch and stops (a stop midway);
    otherwise everything available is processed.
    """
    stream = cat.unified_catalog(file_stream(spark, source_dir, pattern))
    _finish(_start_append(stream, table_dir, checkpoint, ["platform"], once))


def classify_listings(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                      pattern: str = "listings*.parquet", once: bool = False) -> None:
    """Append rule-classified rows of the scanned folders as listings land."""
    stream = cat.classify_by_rules(file_stream(spark, source_dir, pattern))
    _finish(_start_append(stream, table_dir, checkpoint, None, once))


def screen_captures(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                    pattern: str = "catalog_pages*.parquet", once: bool = False) -> None:
    """Append the screening flags of page captures as they arrive."""
    stream = ex.screen_pages(file_stream(spark, source_dir, pattern))
    _finish(_start_append(stream, table_dir, checkpoint, None, once))


def _rewrite(table_dir: str):
    """Replace the small table of running totals; a failure while writing leaves the last one."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_version(batch.coalesce(1), table_dir)
    return write


def _start_complete(df: DataFrame, table_dir: str, checkpoint: str, once: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_rewrite(table_dir)))
    writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    return writer.start()


def segment_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                   pattern: str = "listings*.parquet", once: bool = False) -> None:
    """Running row counts per platform and rule segment of the landing catalogue."""
    classified = cat.classify_by_rules(file_stream(spark, source_dir, pattern))
    counts = classified.groupBy("platform", "predicted_segment").agg(F.count(F.lit(1)).alias("count"))
    _finish(_start_complete(counts, table_dir, checkpoint, once))


def salary_average(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                   pattern: str = "vacancies*.parquet", once: bool = False) -> None:
    """Running mean salary per snapshot; late documents still count."""
    value = salary_value()
    docs = file_stream(spark, source_dir, pattern)
    agg = docs.groupBy("snapshot").agg(F.count(value).alias("values_counted"),
                                       F.avg(value).alias("average_salary"))
    _finish(_start_complete(agg, table_dir, checkpoint, once))


def extracted_schema(spark: SparkSession) -> StructType:
    """Columns of the table that ``extract_pages`` writes."""
    return ex.all_listings(spark.createDataFrame([], ex.CARDS_SCHEMA)).schema


def _extract_batch(table_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        sites = list(ex.RESOLVERS)
        # Parse each page of the batch once; the card rows feed every store.
        cards = ex.site_cards(batch, sites).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # One folder per micro-batch: a retried batch replaces its own folder.
            ex.all_listings(cards).write.mode("overwrite").parquet(f"{table_dir}/batch={epoch_id}")
        finally:
            cards.unpersist()
    return write


def extract_pages(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                  pattern: str = "catalog_pages*.parquet", once: bool = False) -> None:
    """Extract listings of newly saved pages; each page once, resuming after a stop."""
    pages = file_stream(spark, source_dir, pattern).select("page_id", "site", "url", "captured_at", "html")
    writer = (pages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_extract_batch(table_dir)))
    writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    _finish(writer.start())

