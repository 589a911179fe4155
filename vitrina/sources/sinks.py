"""Outputs: timestamped JSON snapshots and named report sheets.

A snapshot is a JSON Lines dataset in a folder named ``<name>_<stamp>``, one
record per row, NULL fields written as ``null`` and text as unescaped UTF-8.
Report sheets are CSV datasets with a header, one folder per sheet; nested
values are written as JSON text.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from vitrina.session import run_stamp

# Writer and reader options of JSON snapshots: NULL fields kept, timestamps
# at full microsecond precision.
SNAPSHOT_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_snapshot(spark, path: str, schema: str | StructType) -> DataFrame:
    """Read a snapshot written by :func:`write_snapshot` with an explicit schema."""
    return spark.read.options(**SNAPSHOT_OPTIONS).schema(schema).json(path)


def write_snapshot(df: DataFrame, root: str, name: str, run_ts: datetime | None = None,
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new timestamped JSON snapshot under ``root``; return its path."""
    path = f"{root.rstrip('/')}/{name}_{run_stamp(run_ts)}"
    writer = df.write.mode("errorifexists").options(**SNAPSHOT_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def _flat_for_csv(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (StructType, ArrayType, MapType)):
            cols.append(F.to_json(F.col(f"`{field.name}`")).alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def write_report(sheets: dict[str, DataFrame], path: str, single_file: set[str] | None = None) -> dict[str, str]:
    """Write each named sheet as a CSV dataset under ``path``; return sheet paths.

    Sheets named in ``single_file`` (small statistics) are coalesced to one
    file; data sheets keep their parallelism.
    """
    single_file = single_file or set()
    out = {}
    for name, sheet in sheets.items():
        target = f"{path.rstrip('/')}/{name}"
        flat = _flat_for_csv(sheet)
        if name in single_file:
            flat = flat.coalesce(1)
        flat.write.mode("errorifexists").option("header", "true").csv(target)
        out[name] = target
    return out
