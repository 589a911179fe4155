"""Session helpers: the shared folder and run folders."""

from __future__ import annotations

import datetime as dt

from vitrina.session import job_dir, run_stamp, shared_dir


def test_run_folders_are_unique_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    assert spark.sparkContext.getCheckpointDir()
    ts = dt.datetime(2026, 5, 19, 1, 36, 15)
    a, b = run_stamp(ts), run_stamp(ts)
    assert a != b and a.startswith("2026_05_19_01_36_15_")
    assert job_dir(spark, "x").startswith(f"{base}/vitrina/x/")
