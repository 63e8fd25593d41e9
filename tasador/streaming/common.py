"""Stream sources, keyed upsert sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table folder (or a single Parquet file) as they land."""
    schema = spark.read.parquet(path).schema
    source = path
    if os.path.isfile(path):
        # A single file is read through a one-file glob of its folder.
        source = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for a job's sink and checkpoint.

    Uses the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
    when set, else the warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return "/".join([root.rstrip("/"), *parts, uuid.uuid4().hex])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


class KeyedTable:
    """A keyed table kept as an append-only change log, merged on read.

    Each micro-batch writes its rows (full new values of the keys it
    changed) into its own partition ``_batch=<id>``; writing a batch again
    replaces that partition, so a batch replayed after a failure leaves
    the same table.  Reading keeps, per key, the row of the latest batch
    (a partial top-1 before the shuffle).  Every ``compact_every`` batches
    the merged state of all earlier batches is written once as a base
    snapshot, so reads only merge the batches after it.  Nothing is ever
    rewritten in place, whatever the size of the table.
    """

    def __init__(self, path: str, keys: list[str], compact_every: int = 20):
        self.path, self.keys, self.compact_every = path, keys, compact_every

    def _base_version(self, spark: SparkSession, before: int | None) -> int | None:
        try:
            marks = spark.read.json(f"{self.path}/_bases")
        except AnalysisException:
            return None
        if before is not None:
            marks = marks.where(F.col("upto") < before)
        row = marks.agg(F.max("upto")).first()
        return None if row is None or row[0] is None else int(row[0])

    def read(self, spark: SparkSession, before: int | None = None, only: DataFrame | None = None) -> DataFrame | None:
        """The table as of the end of the last batch (or of the batches before ``before``).

        ``only`` (a DataFrame of key columns) restricts the read to those
        keys before the merge, so a micro-batch touching a few keys does
        not merge the whole table.
        """
        base_version = self._base_version(spark, before)
        parts = []
        if base_version is not None:
            parts.append(spark.read.parquet(f"{self.path}/base/upto={base_version}"))
        try:
            changes = spark.read.parquet(f"{self.path}/changes")
            if base_version is not None:
                changes = changes.where(F.col("_batch") > base_version)
            if before is not None:
                changes = changes.where(F.col("_batch") < before)
            parts.append(changes)
        except AnalysisException:
            pass
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if only is not None:
            rows = rows.join(only.select(*self.keys).distinct(), self.keys, "left_semi")
        latest = rows.withColumn(
            "_rn", F.row_number().over(Window.partitionBy(*self.keys).orderBy(F.col("_batch").desc()))
        ).where(F.col("_rn") == 1)
        return latest.drop("_rn", "_batch")

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Record the new values of the keys ``batch`` changed, as batch ``batch_id``."""
        spark = batch.sparkSession
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(spark, batch_id - 1)
        batch.write.mode("overwrite").parquet(f"{self.path}/changes/_batch={batch_id}")

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the merged state of batches up to ``upto`` as a base snapshot, then mark it."""
        if self._base_version(spark, None) == upto:
            return
        state = self.read(spark, before=upto + 1)
        if state is None:
            return
        state.withColumn("_batch", F.lit(upto).cast("long")).write.mode("overwrite").parquet(f"{self.path}/base/upto={upto}")
        spark.createDataFrame([(upto,)], "upto long").write.mode("overwrite").json(f"{self.path}/_bases/upto={upto}")
