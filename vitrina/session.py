"""Session construction and the shared working folder.

Jobs that write snapshots, reports, model bundles or streaming checkpoints
need a folder that every executor can reach.  On a cluster that folder is the
one named by ``spark.checkpoint.dir``; it is read from the session and never
replaced.  Only a local-mode session without one (tests, notebooks) gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Saved pages are tens of kilobytes each: cap Arrow batches to the HTML
    # parser at a few thousand rows so a batch stays well under 100 MB.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster reading tens of terabytes.  Shuffles start with
# many partitions and AQE coalesces them towards the advisory size, so a job
# over a small slice of the data does not run thousands of empty tasks while
# a job over everything keeps each reduce partition near 128 MB.  Skewed join
# partitions (one area or item holding a large share of the rows) are split
# by AQE.  Page parsing runs Python on whole HTML documents, so file splits
# stay at 64 MB to bound a task's Arrow batches.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(app_name: str = "vitrina", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster pass ``conf=CLUSTER_CONF`` (or your own sizes) as well.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder: ``spark.checkpoint.dir`` of the session.

    A local-mode session without one is given a new private folder, which is
    also registered as its checkpoint directory.  A cluster session without
    one is an error, because a machine-local folder would not be visible to
    the executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="vitrina-")
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() needs the folder registered with the context.
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_stamp(run_ts: datetime | None = None) -> str:
    """File-name stamp of a run, unique even for two runs in the same second."""
    ts = run_ts or datetime.now()
    return ts.strftime("%Y_%m_%d_%H_%M_%S") + "_" + uuid.uuid4().hex[:8]


def job_dir(spark: SparkSession, job: str, run_ts: datetime | None = None) -> str:
    """A new output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/vitrina/{job}/{run_stamp(run_ts)}"


def ship_package(spark: SparkSession) -> None:
    """Make the ``vitrina`` package importable by Python workers.

    Jobs that run Python on executors pickle functions by module reference,
    so the workers must import this package.  A zip of it is added to the
    session with ``addPyFile`` once per session; the executors need no
    install.
    """
    sc = spark.sparkContext
    if getattr(sc, "_vitrina_shipped", False):
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="vitrina-pkg-"), "vitrina.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    sc._vitrina_shipped = True
