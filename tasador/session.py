"""SparkSession settings the jobs are written for."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# broadcast of small join sides, partition coalescing and skew splitting),
# and no web UI.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",  # a failed cast is an error, not a NULL
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state on local disk with RocksDB, so large keyed state does
    # not sit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tasador", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, for copies that one job writes and reads again.

    It is the session's checkpoint folder.  In local mode, where driver and
    executors are one process, the warehouse folder stands in for it; on a
    cluster a missing setting is an error, since files on one machine's
    disk are invisible to the others.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A new path below the shared folder; what is written there goes when the session's JVM ends."""
    path = f"{shared_folder(spark)}/{kind}/{uuid.uuid4().hex}"
    target, files = _hadoop(spark, path)
    files.deleteOnExit(target)
    return path


def _hadoop(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there.

    Used where several branches of one plan consume the same expensive
    input (the deduplicated listings): without it every branch would
    rescan and reshuffle the raw table.  The copy also cuts the lineage, so
    a lost executor does not replay the steps before it.  It is Parquet, so
    later branches still read only the columns they use.  It lasts as long
    as the application, or until ``release``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "materialized")
    df.write.parquet(path)
    copy = spark.read.schema(df.schema).parquet(path)
    copy._scratch = path
    return copy


def release(*copies: DataFrame) -> None:
    """Delete copies made by ``materialize`` that no later step reads."""
    for copy in copies:
        target, files = _hadoop(copy.sparkSession, copy._scratch)
        files.delete(target, True)
