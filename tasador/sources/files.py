"""File sinks of the raw extract: timestamped CSV snapshots and the raw table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tasador.sources import versions

# CSV options that keep free text intact: quotes are escaped by doubling,
# surrounding white space is kept, and quoted values may span lines.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def snapshot_folder(root: str, run_ts: dt.datetime) -> str:
    """Folder of one run's snapshot, named by run time as yyyyMMdd_HHmmss."""
    return os.path.join(root, run_ts.strftime("%Y%m%d_%H%M%S"))


def write_csv_snapshot(df: DataFrame, root: str, run_ts: dt.datetime) -> str:
    """Write ``df`` as UTF-8 CSV with a header into the run's own folder.

    Snapshots of other run times stay; rerunning the same run time
    replaces only its own folder.
    """
    folder = snapshot_folder(root, run_ts)
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(folder)
    return folder


def read_csv_snapshot(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot back with the extract's schema (no inference)."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(folder)


def load_overwrite(df: DataFrame, path: str) -> bool:
    """Replace the raw table at ``path`` with ``df`` unless ``df`` is empty or no path is set.

    Returns whether the table was written.  The new version is written in full
    before readers see it (``versions.read``), so a write that fails leaves the
    old table as it was, and earlier results stay readable.
    """
    if not path or df.isEmpty():
        return False
    versions.replace(df.sparkSession, path, df.write.parquet)
    return True
