"""Streaming jobs: same final result as the batch jobs, and restarts that
neither lose nor repeat input."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tests.oracle import assert_matches_sql
from vitrina.plans import catalog, pages, salaries, streams
from vitrina.sources.versions import read_version
from vitrina.streaming import landing
from vitrina.tables import read_table

SEGMENT_COUNTS_SQL = streams.STREAM_SEGMENT_DISTRIBUTION_SQL


@pytest.mark.parametrize("job,sql", [
    (streams.stream_land_listings, catalog.UNIFIED_CATALOG_SQL),
    (streams.stream_classify_listings, catalog.CLASSIFY_CATALOG_SQL),
    (streams.stream_segment_distribution, SEGMENT_COUNTS_SQL),
    (streams.stream_screen_captures, pages.SCREEN_CAPTURES_SQL),
    (streams.stream_salary_average, salaries.AVERAGE_SALARY_SQL),
], ids=["land", "classify", "segment_counts", "screen", "salary_average"])
def test_stream_matches_batch_result_and_reruns_are_idempotent(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)
    assert_matches_sql(job(spark, odd), sql, odd)


def _land_parts(spark, tables_dir, table, target, parts=3, order="loaded_at"):
    """Split a table into ``parts`` files by arrival time, written one after another."""
    df = read_table(spark, tables_dir, table)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order))).toPandas()
    schema = pq.read_schema(os.path.join(tables_dir, f"{table}.parquet"))
    files = []
    for i in range(1, parts + 1):
        chunk = ranked[ranked["_part"] == i].drop(columns=["_part"])
        files.append((os.path.join(target, f"{table}-{i}.parquet"), chunk, schema))
    return files


def _write(path, pdf, schema):
    import pyarrow as pa
    table = pa.Table.from_pandas(pdf, schema=schema, preserve_index=False, safe=False)
    pq.write_table(table, path, coerce_timestamps="us", allow_truncated_timestamps=True)
    time.sleep(1.1)


def test_landing_survives_a_stop_and_restart(spark, odd, scratch):
    source, table, ck = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck"
    os.makedirs(source)
    files = _land_parts(spark, odd, "listings", source)
    _write(*files[0])
    _write(*files[1])
    landing.land_listings(spark, source, table, ck, once=True)          # stops after one file
    first = spark.read.parquet(table).count()
    assert 0 < first < read_table(spark, odd, "listings").count()
    landing.land_listings(spark, source, table, ck)                     # resumes with the rest
    _write(*files[2])
    landing.land_listings(spark, source, table, ck)                     # a file that arrived later
    landing.land_listings(spark, source, table, ck)                     # nothing new: nothing added
    got = spark.read.parquet(table).select(*streams.LANDED_COLUMNS)
    want = catalog.unified_catalog(spark, odd)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_counts_keep_state_across_restarts(spark, odd, scratch):
    source, table, ck = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck"
    os.makedirs(source)
    files = _land_parts(spark, odd, "vacancies", source)
    for f in files:
        _write(*f)
    landing.salary_average(spark, source, table, ck, once=True)
    landing.salary_average(spark, source, table, ck)
    assert_matches_sql(read_version(spark, table).select("snapshot", "values_counted", "average_salary"),
                       salaries.AVERAGE_SALARY_SQL, odd)


def test_extracted_pages_land_once(spark, sf001, scratch):
    source, table, ck = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck"
    os.makedirs(source)
    for f in _land_parts(spark, sf001, "catalog_pages", source, parts=2, order="captured_at"):
        _write(*f)
    landing.extract_pages(spark, source, table, ck, once=True)
    landing.extract_pages(spark, source, table, ck)
    landing.extract_pages(spark, source, table, ck)
    got = spark.read.parquet(table)
    assert got.groupBy("page_id", "card_idx").count().where("count > 1").count() == 0
    audit = pages.extraction_audit(spark, sf001).where(F.col("page_id").isNull()).first()
    assert got.count() == audit["cards_found"]


@pytest.mark.parametrize("table,order,run,sql", [
    ("listings", "loaded_at", landing.classify_listings, catalog.CLASSIFY_CATALOG_SQL),
    ("catalog_pages", "captured_at", landing.screen_captures, pages.SCREEN_CAPTURES_SQL),
], ids=["classify", "screen"])
def test_row_streams_resume_without_loss_or_repeats(spark, odd, scratch, table, order, run, sql):
    source, out, ck = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck"
    os.makedirs(source)
    files = _land_parts(spark, odd, table, source, parts=3, order=order)
    _write(*files[0])
    _write(*files[1])
    run(spark, source, out, ck, pattern=f"{table}*.parquet", once=True)
    _write(*files[2])
    run(spark, source, out, ck, pattern=f"{table}*.parquet")
    run(spark, source, out, ck, pattern=f"{table}*.parquet")
    assert_matches_sql(spark.read.parquet(out), sql, odd)


def test_streams_read_a_table_stored_as_a_folder(spark, odd, scratch):
    folder = f"{scratch}/tables"
    for name in ("listings", "vacancies"):
        read_table(spark, odd, name).repartition(9).write.parquet(f"{folder}/{name}.parquet")
    assert_matches_sql(streams.stream_land_listings(spark, folder), catalog.UNIFIED_CATALOG_SQL, odd)
    assert_matches_sql(streams.stream_salary_average(spark, folder), salaries.AVERAGE_SALARY_SQL, odd)


def test_extraction_job_returns_kept_listings_of_every_run(spark, sf0001):
    first, again = (sorted(map(repr, streams.stream_extract_pages(spark, sf0001).collect())) for _ in range(2))
    total = pages.extraction_audit(spark, sf0001).where(F.col("page_id").isNull()).first()
    assert first == again and len(first) == total["kept"]
