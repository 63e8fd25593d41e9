"""A current-listings table maintained by merging runs in, restart-safe and idempotent.

The stored table holds one row per listing code: the columns of its
latest fetch and the times of all runs that saw it, from which first and
last sighting and the number of runs follow.  Merging keeps the later
fetch and joins the two sets of run times, so rows may come in any order,
late or more than once, and the result is that of one merge of all rows.
Each merge writes a new version of the table, then a commit marker;
readers use the newest committed version, and a merge that stops before
its marker is simply redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tasador.operators.clean import clean_column, content_hash, fetch_order, latest_per_key
from tasador.schema import CLEAN_LISTING_COLUMNS, RAW_LISTING_COLUMNS

ORDER_COLUMNS = ("extracted_at", "page_num", "item_index", "loaded_at")


def _committed_version(spark: SparkSession, path: str) -> int | None:
    try:
        commits = spark.read.json(f"{path}/_commits")
    except AnalysisException:
        return None
    row = commits.agg(F.max("version")).first()
    return None if row is None or row[0] is None else int(row[0])


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed current-listings table (with its ordering columns), or None."""
    version = _committed_version(spark, path)
    return None if version is None else spark.read.parquet(f"{path}/version={version}/state")


def _merge_rows(rows: DataFrame) -> DataFrame:
    """One row per code: the latest fetch, with the run times of all the code's rows."""
    code = Window.partitionBy("property_code")
    order = [F.col("_extracted_at").desc_nulls_last(), *[F.col(f"_{c}").asc_nulls_last() for c in ORDER_COLUMNS[1:]], "_tie"]
    return (
        rows.withColumn("_seen_at", F.array_distinct(F.flatten(F.collect_list("_seen_at").over(code))))
        .withColumn("_rn", F.row_number().over(code.orderBy(*order)))
        .where("_rn = 1")
        .drop("_rn")
    )


def summarize_batch(raw: DataFrame) -> DataFrame:
    """One row per non-NULL code in the batch: its latest fetch and the times of the runs that saw it."""
    coded = raw.where(F.col("propertyCode").isNotNull())
    coded = coded.withColumn("_tie", content_hash(coded, {"propertyCode"}))
    latest = latest_per_key(coded, "propertyCode", order=[*fetch_order(ORDER_COLUMNS), F.col("_tie").asc()])
    seen = coded.groupBy("propertyCode").agg(F.collect_set("extracted_at").alias("_seen_at"))
    return latest.join(seen, "propertyCode").select(
        *[clean_column(c) for c in RAW_LISTING_COLUMNS],
        *[F.col(c).alias(f"_{c}") for c in ORDER_COLUMNS],
        "_tie",
        "_seen_at",
    )


def merge_run(spark: SparkSession, path: str, batch: DataFrame) -> int:
    """Merge a batch of raw rows (one or more runs) into the table at ``path``; returns the new version.

    Merging rows again changes nothing.
    """
    version = _committed_version(spark, path)
    merged = summarize_batch(batch)
    if version is not None:
        merged = _merge_rows(read_current(spark, path).unionByName(merged))
    target = 0 if version is None else version + 1
    merged.write.mode("overwrite").parquet(f"{path}/version={target}/state")
    spark.createDataFrame([(target,)], "version long").write.mode("overwrite").json(f"{path}/_commits/version={target}")
    return target


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The committed table in its published layout (no ordering columns)."""
    current = read_current(spark, path)
    if current is None:
        raise FileNotFoundError(f"no committed current-listings table under {path}")
    return current.select(
        *CLEAN_LISTING_COLUMNS,
        F.array_min("_seen_at").alias("first_seen_at"),
        F.array_max("_seen_at").alias("last_seen_at"),
        F.size("_seen_at").cast("long").alias("times_seen"),
    )
