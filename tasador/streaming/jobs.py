"""Streaming jobs over the landed tables.

Each job has a ``start_*`` function that starts the streaming query with
a caller's sink and checkpoint folders (the production entry point, to
be run continuously or on a schedule with ``availableNow``), and a
function of (spark, tables_dir) that drains everything available into a
fresh folder and returns the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tasador.functions.columns import hours_between, nan_to_null, utc_date
from tasador.sources import pages as P
from tasador.sources.tables import table_path
from tasador.streaming.common import KeyedTable, job_folder, run_to_end, stream_parquet


def _trigger(writer, available_now: bool, interval: str = "1 minute"):
    """Drain what is available and stop, or keep running every ``interval``."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# Landing ------------------------------------------------------------------


def landed_elements(pages: DataFrame) -> DataFrame:
    """Listing objects of 200 pages: page_id, run_id, item_index, property_code, price."""
    elements = P.page_elements(pages, keep=("page_id", "run_id"))
    fields = P.listing_fields(elements, ("propertyCode", "price"))
    return fields.select("page_id", "run_id", "item_index", F.col("propertyCode").alias("property_code"), "price")


def start_land_listings(pages_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every listing object of newly landed pages to ``sink``, exactly once.

    The file sink and the checkpoint together record which source files
    were committed, so a restart resumes after the last committed batch
    and never writes an element twice.
    """
    writer = landed_elements(pages_stream).writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(sink)


def stream_land_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the landed pages as a stream into the listings table; return the table."""
    folder = job_folder(spark, "stream_land_listings")
    pages = stream_parquet(spark, table_path(tables_dir, "listing_pages"))
    run_to_end(start_land_listings(pages, f"{folder}/sink", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/sink")


# Current state ------------------------------------------------------------


def current_state_updates(rows: DataFrame) -> DataFrame:
    """Per code: the values of its latest fetch and how many of its rows arrived.

    The latest fetch is the largest (extracted_at, -page_num, -item_index)
    seen so far, so a late row never replaces a newer one.
    """
    best = F.max(
        F.struct(
            F.col("extracted_at"),
            (-F.col("page_num")).alias("neg_page"),
            (-F.col("item_index")).alias("neg_item"),
            nan_to_null("price").alias("price"),
            F.col("status"),
            F.col("loaded_at"),
        )
    )
    return (
        rows.where(F.col("propertyCode").isNotNull())
        .groupBy(F.col("propertyCode").alias("property_code"))
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("updates"))
        .select(
            "property_code",
            F.col("_best.price").alias("price"),
            F.col("_best.status").alias("status"),
            F.col("_best.extracted_at").alias("extracted_at"),
            F.col("_best.loaded_at").alias("loaded_at"),
            "updates",
        )
    )


def start_current_listings(rows_stream: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the latest state of every code; each batch records the codes it changed."""
    return _trigger(
        current_state_updates(rows_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: table.upsert(batch, batch_id)),
        available_now,
    ).start()


def stream_current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the raw rows as a stream into the current-state table; return the table."""
    folder = job_folder(spark, "stream_current_listings")
    rows = stream_parquet(spark, table_path(tables_dir, "listing_extract"))
    table = KeyedTable(f"{folder}/table", ["property_code"])
    run_to_end(start_current_listings(rows, table, f"{folder}/checkpoint"))
    return table.read(spark)


# Daily statistics ---------------------------------------------------------
#
# Distinct codes per group are counted without keeping a set per group:
# the stream keeps one state row per (group, code) -- spread over all
# partitions by hash and held in RocksDB -- and the per-group totals are
# summed when the table is read.


def daily_municipality_updates(rows: DataFrame, max_late_days: int = 14) -> DataFrame:
    """Per (municipality, UTC day of extraction, code): rows and valid-price sum and count.

    Rows landing more than ``max_late_days`` after their extraction are
    not counted.  The watermark trails the newest extraction time by one
    day more than that, so state for finished days is dropped and no
    accepted row is ever behind it.
    """
    on_time = rows.where(hours_between("loaded_at", "extracted_at") <= max_late_days * 24.0)
    price = nan_to_null("price")
    valid_price = F.when(price > 0, price)
    return (
        on_time.withWatermark("extracted_at", f"{max_late_days + 1} days")
        .groupBy("municipality", F.window("extracted_at", "1 day").alias("_day"), "propertyCode")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(valid_price).alias("price_sum"),
            F.count(valid_price).alias("price_n"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .select("municipality", utc_date(F.col("_day.start")).alias("day"), "propertyCode", "rows", "price_sum", "price_n", "last_loaded_at")
    )


def daily_municipality_stats(per_code: DataFrame) -> DataFrame:
    """Per (municipality, day): rows, distinct non-NULL codes and mean valid price."""
    return per_code.groupBy("municipality", "day").agg(
        F.sum("rows").alias("rows"),
        F.count("propertyCode").alias("codes"),
        F.try_divide(F.sum("price_sum"), F.sum("price_n")).alias("avg_price"),
    )


_NEVER = dt.date(1000, 1, 1)


class ClosedDays:
    """Daily statistics that are written once, when a day can no longer change.

    A day closes when rows landed more than ``max_late_days`` after its end:
    any later row of that day would not be counted.  Each micro-batch writes
    the days that it closes into a folder of its own, with the last day closed
    so far; a batch that runs again writes the same folder.  ``open_days`` holds
    the running figures of the days still open.
    """

    def __init__(self, path: str, open_days: KeyedTable, max_late_days: int = 14):
        self.path, self.open_days, self.max_late_days = path, open_days, max_late_days

    def _closed_before(self, spark: SparkSession, batch_id: int) -> dt.date:
        try:
            marks = spark.read.schema("upto date, _batch long").json(f"{self.path}/marks").where(F.col("_batch") < batch_id)
        except AnalysisException:
            return _NEVER
        return marks.agg(F.max("upto")).first()[0] or _NEVER

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of running figures and write the days that it closes."""
        self.open_days.upsert(batch, batch_id)
        written = batch.sparkSession.read.parquet(f"{self.open_days.path}/changes/_batch={batch_id}")  # the batch itself would run again
        newest = written.agg(F.date_sub(utc_date(F.max("last_loaded_at") - F.expr("INTERVAL 1 MICROSECOND")), self.max_late_days + 1)).first()[0]
        if newest is not None:
            self.close(batch.sparkSession, newest, batch_id)

    def close(self, spark: SparkSession, upto: dt.date, batch_id: int) -> None:
        """Write the days after the last closed one, up to ``upto``."""
        after = self._closed_before(spark, batch_id)
        if upto <= after:
            return
        figures = self.open_days.read(spark)
        if figures is not None:
            due = figures.where((F.col("day") > F.lit(after)) & (F.col("day") <= F.lit(upto)))
            daily_municipality_stats(due).write.mode("overwrite").parquet(f"{self.path}/days/_batch={batch_id}")
        spark.createDataFrame([(upto,)], "upto date").write.mode("overwrite").json(f"{self.path}/marks/_batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All closed days: municipality, day, rows, codes and avg_price."""
        try:
            return spark.read.parquet(f"{self.path}/days").drop("_batch")
        except AnalysisException:  # none yet
            return spark.createDataFrame([], "municipality string, day date, rows long, codes long, avg_price double")


#: Number of the closing write at the end of a finite input, after all micro-batches.
_AT_THE_END = 1 << 62


def start_daily_municipality_stats(rows_stream: DataFrame, days: ClosedDays, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the daily per-municipality statistics stream; closed days appear in ``days``."""
    return _trigger(
        daily_municipality_updates(rows_stream, days.max_late_days).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(days.on_batch),
        available_now,
    ).start()


def stream_daily_municipality_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the raw rows as a stream; return each day's statistics, written once when the day closed."""
    folder = job_folder(spark, "stream_daily_municipality_stats")
    rows = stream_parquet(spark, table_path(tables_dir, "listing_extract"))
    days = ClosedDays(f"{folder}/closed", KeyedTable(f"{folder}/open", ["municipality", "day", "propertyCode"]))
    run_to_end(start_daily_municipality_stats(rows, days, f"{folder}/checkpoint"))
    days.close(spark, dt.date.max, _AT_THE_END)  # the table has ended, so nothing can change any more
    return days.read(spark)


# Run completeness -----------------------------------------------------------


def run_completeness_updates(rows: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per (search, run start, code): rows, first and last landing and late rows."""
    late = hours_between("loaded_at", "extracted_at") > late_after_hours
    return rows.groupBy("origin_location_name", "extracted_at", "propertyCode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_if(late).alias("late_rows"),
    )


def run_completeness(per_code: DataFrame) -> DataFrame:
    """How each run's rows landed: counts, distinct codes, first and last landing, late rows."""
    return per_code.groupBy("origin_location_name", "extracted_at").agg(
        F.sum("rows").alias("rows"),
        F.count("propertyCode").alias("codes"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.sum("late_rows").alias("late_rows"),
    )


def start_run_completeness(rows_stream: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the run-completeness stream into ``table``."""
    return _trigger(
        run_completeness_updates(rows_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: table.upsert(batch, batch_id)),
        available_now,
    ).start()


def stream_run_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the raw rows as a stream; return how each run landed."""
    folder = job_folder(spark, "stream_run_completeness")
    rows = stream_parquet(spark, table_path(tables_dir, "listing_extract"))
    table = KeyedTable(f"{folder}/table", ["origin_location_name", "extracted_at", "propertyCode"])
    run_to_end(start_run_completeness(rows, table, f"{folder}/checkpoint"))
    return run_completeness(table.read(spark))
