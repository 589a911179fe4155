"""What the jobs leave behind: snapshots, reports, stores."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from vitrina.functions.platforms import SCANNED_FOLDERS
from vitrina.plans import catalog, reports, salaries
from vitrina.sources import vacancies as vac_store
from vitrina.tables import read_table


def _lines(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "**", "part-*"), recursive=True)):
        with open(f, encoding="utf-8") as fh:
            out.extend(line for line in fh.read().splitlines() if line)
    return out


def test_classification_writes_snapshot_with_nulls_and_report(spark, odd, scratch):
    listings = read_table(spark, odd, "listings")
    classified, dist = catalog.run_classification(spark, listings, scratch)
    snap = [p for p in glob.glob(f"{scratch}/classified_*") if not p.endswith("_report")][0]
    lines = _lines(snap)
    assert len(lines) == listings.where(F.col("folder").isin(list(SCANNED_FOLDERS))).count()
    records = [json.loads(x) for x in lines]
    assert all(set(r) == set(classified.columns) for r in records)
    assert any(r["price"] is None for r in records)
    assert any("Игровой" in x for x in lines)
    assert os.path.isdir(f"{snap}_report/segments")
    assert sum(r["count"] for r in dist.collect()) == len(lines)


def test_nothing_written_for_no_rows(spark, odd, scratch):
    empty = read_table(spark, odd, "listings").where("folder = 'dns/res'")
    assert catalog.run_classification(spark, empty, scratch) is None
    assert os.listdir(scratch) == []


def test_platform_snapshots_use_each_site_schema(spark, odd, scratch):
    counts = {r["platform"]: r["rows_written"] for r in
              reports.export_listing_snapshots(read_table(spark, odd, "listings"), scratch).collect()}
    want = {r[0]: r[1] for r in catalog.unified_catalog(spark, odd).groupBy("platform").count().collect()}
    assert counts == want
    snapshot = glob.glob(f"{scratch}/listings_*")[0]
    for platform, cols in reports.RECORD_COLUMNS.items():
        records = [json.loads(x) for x in _lines(f"{snapshot}/platform={platform}")]
        assert len(records) == want[platform]
        assert all(list(r) == list(cols) for r in records)
    dns = [json.loads(x) for x in _lines(f"{snapshot}/platform=dns")]
    assert any(v is None for r in dns for v in r.values())


def test_vacancy_store_replaces_only_its_snapshot(spark, odd, scratch):
    vacancies = read_table(spark, odd, "vacancies")
    snaps = [r[0] for r in vacancies.select("snapshot").distinct().orderBy("snapshot").limit(2).collect()]
    store = f"{scratch}/store"
    for s in snaps:
        vac_store.store_snapshot(vacancies, store, s)
    vac_store.store_snapshot(vacancies, store, snaps[0])
    for s in snaps:
        got = vac_store.read_store_snapshot(spark, store, s)
        want = vacancies.where(F.col("snapshot") == s).select("snapshot", "id", "name", "salary")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert salaries.load_vacancy_snapshot(spark, odd, snapshot="01-01-1999").count() == 0


def test_a_snapshot_without_rows_empties_its_partition(spark, scratch):
    rows = spark.createDataFrame([("1", "a", None, "05-01-2026"), ("2", "b", None, "12-01-2026")],
                                 vac_store.STORE_SCHEMA)
    for day in ("05-01-2026", "12-01-2026"):
        vac_store.store_snapshot(rows, f"{scratch}/vacancies", day)
    vac_store.store_snapshot(rows.where("id = '2'"), f"{scratch}/vacancies", "05-01-2026")
    left = [vac_store.read_store_snapshot(spark, f"{scratch}/vacancies", d).count() for d in ("05-01-2026", "12-01-2026")]
    assert left == [0, 1]


def test_bands_of_no_vacancies(spark):
    from vitrina.operators.salaries import salary_bands
    none = spark.createDataFrame([], "id string, name string, snapshot string, salary struct<`from`:bigint,`to`:bigint>")
    rows = salary_bands(none).orderBy("band_low").collect()
    assert [r["band_low"] for r in rows] == list(range(20_000, 100_001, 10_000))
    assert all(r["count"] == 0 and r["members"] == [] for r in rows)


def test_earlier_training_sets_stay_readable(spark, scratch):
    from vitrina.sources.training_store import TRAINING_SCHEMA, read_training_set, write_training_set
    write_training_set(spark.createDataFrame([("a", 1, "ozon", "x")], TRAINING_SCHEMA), f"{scratch}/sets")
    first = read_training_set(spark, f"{scratch}/sets")
    write_training_set(spark.createDataFrame([("b", 2, "ozon", "y")], TRAINING_SCHEMA), f"{scratch}/sets")
    assert [first.first()["name"], read_training_set(spark, f"{scratch}/sets").first()["name"]] == ["a", "b"]
