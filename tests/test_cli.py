"""The command-line runner."""

from __future__ import annotations

import os

from vitrina.__main__ import jobs, main


def test_every_table_folder_job_is_listed(capsys):
    registry = jobs()
    assert {"segment_distribution", "salary_bands", "extract_dns_listings", "stream_land_listings"} <= set(registry)
    assert "extract_site" not in registry
    main(["list"])
    assert "segment_distribution" in capsys.readouterr().out


def test_run_writes_the_result(spark, sf0001, scratch):
    target = os.path.join(scratch, "out")
    main(["run", "max_salary", sf0001, "--output", target, "--format", "json"])
    assert spark.read.json(target).count() == read_count(spark, sf0001)


def read_count(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/vacancies.parquet").select("snapshot").distinct().count()
