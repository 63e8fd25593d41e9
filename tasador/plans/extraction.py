"""Extraction jobs over the landed API pages.

``listing_pages`` holds every page response as landed; these jobs apply
the extractor's paging rule, flatten listing objects into the raw table,
summarise runs and plan restarts.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.schema import DOUBLE_COLUMNS, PAYLOAD_KEYS, WHOLE_NUMBER_COLUMNS, raw_type
from tasador.session import materialize
from tasador.sources import pages as P
from tasador.sources import versions
from tasador.sources.api import read_search_pages
from tasador.sources.files import load_overwrite, write_csv_snapshot
from tasador.sources.tables import extract_runs, listing_pages, search_areas

log = logging.getLogger(__name__)


def paged_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages each paging pass yields: 1 .. totalPages, stopping at the first failure."""
    kept = P.kept_pages(listing_pages(spark, tables_dir))
    return kept.select("run_id", "search_location_id", "page_num", "body")


def explode_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing object of every 200 page, with its position."""
    elements = P.page_elements(listing_pages(spark, tables_dir), keep=("page_id", "run_id", "page_num"))
    fields = P.listing_fields(elements, ("propertyCode", "price"))
    return fields.select(
        "page_id", "run_id", "page_num", "item_index", F.col("propertyCode").alias("property_code"), "price"
    )


def _location_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The configured search areas are a fixed, small table (one row per
    # search location), so broadcasting it is safe at any data size.
    areas = search_areas(spark, tables_dir)
    return F.broadcast(areas.select(F.col("location_id").alias("search_location_id"), F.col("location_name").alias("origin_location_name")))


def union_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All search locations' listing objects in one table, tagged with the location name."""
    elements = P.page_elements(listing_pages(spark, tables_dir), keep=("page_id", "search_location_id"))
    fields = P.listing_fields(elements, ("propertyCode", "contactName"))
    tagged = fields.join(_location_names(spark, tables_dir), "search_location_id", "left")
    return tagged.select(
        "search_location_id",
        "origin_location_name",
        "page_id",
        "item_index",
        F.col("propertyCode").alias("property_code"),
        F.col("contactName").alias("contact_name"),
    )


def extraction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per fetched page, the run's total and its number of distinct fields."""
    return P.page_row_counts(listing_pages(spark, tables_dir))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the landed listing objects against the keys the raw table expects."""
    return P.key_presence(listing_pages(spark, tables_dir))


def resume_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages each search location and day still lacks, for a restart to fetch."""
    return P.missing_pages(extract_runs(spark, tables_dir), listing_pages(spark, tables_dir))


def pages_to_refetch(missing: DataFrame, run_date: dt.date) -> dict[str, list[int]]:
    """The missing pages of one run date per search location, as a fetch list.

    The list is bounded by locations x pages per search, so it is gathered
    on the driver to plan the restart's partitions.
    """
    rows = missing.where(F.col("run_date") == F.lit(run_date)).groupBy("search_location_id").agg(
        F.sort_array(F.collect_list("page_num")).alias("pages")
    )
    return {r.search_location_id: [int(p) for p in r.pages] for r in rows.collect()}


def extracted_listings(pages: DataFrame, names: DataFrame) -> DataFrame:
    """The flat raw extract: one row per listing object of every kept page."""
    elements = P.page_elements(P.kept_pages(pages), keep=("run_id", "search_location_id", "page_num"))
    fields = P.listing_fields(elements)
    tagged = fields.join(names, "search_location_id", "left")
    return tagged.select(*PAYLOAD_KEYS, "origin_location_name", "run_id", "page_num", "item_index")


def extract_listings(
    spark: SparkSession,
    tables_dir: str,
    raw_table_path: str | None = None,
    snapshot_root: str | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Land the raw pages as the flat raw listings table and return the landed table.

    The extract replaces the raw table and is snapshotted as CSV, unless
    it is empty, which writes nothing and keeps the old table; the rows per
    page are stored beside the snapshot.  Paths default to folders under
    the warehouse.
    """
    extract = extracted_listings(listing_pages(spark, tables_dir), _location_names(spark, tables_dir))
    raw_path = raw_table_path or _warehouse_folder(spark, "raw", "listings_extracted")
    ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    land_extract(extract, raw_path, snapshot_root or _warehouse_folder(spark, "snapshots", "extracts"), ts)
    landed = versions.read(spark, raw_path)
    return spark.createDataFrame([], extract.schema) if landed is None else landed.select(*extract.columns)


def land_extract(extract: DataFrame, raw_table_path: str, snapshot_root: str, run_ts: dt.datetime, run: str = "run_id") -> DataFrame:
    """Replace the raw table, snapshot it as CSV, and report the rows per page and in total.

    The pages are parsed once; all else reads that copy.  An empty extract
    writes nothing and keeps the old table.  The report (``run``, page_num,
    page_rows, total_rows) is returned and stored as CSV beside the
    snapshot, under its name with ``_page_rows``; the total is logged.
    """
    landed = materialize(extract)
    per_page = landed.groupBy(run, "page_num").agg(F.count(F.lit(1)).alias("page_rows"))
    report = per_page.withColumn("total_rows", landed.agg(F.count(F.lit(1))).scalar())
    if load_overwrite(landed, raw_table_path):
        folder = write_csv_snapshot(landed, snapshot_root, run_ts)
        report.coalesce(1).write.mode("overwrite").option("header", "true").csv(f"{folder}_page_rows")
    log.info("landed %d listings", landed.count())
    return report


def live_extraction(
    spark: SparkSession,
    tables_dir: str,
    endpoint: str | None = None,
    raw_table_path: str | None = None,
    snapshot_root: str | None = None,
    run_ts: dt.datetime | None = None,
    pause_seconds: float = 0.5,
) -> DataFrame:
    """Search every active location and replace the raw listings table with what was found.

    ``endpoint`` is the search API (or a folder of saved pages); without one,
    the newest landed response of each page answers in its place.  The extract
    is snapshotted as CSV with the rows per page beside it.  When nothing is
    found, nothing is written, and the result is empty.
    """
    areas = search_areas(spark, tables_dir).where("is_active").select(F.col("location_id").alias("search_location_id"), F.col("location_name").alias("origin_location_name"))
    if endpoint:
        # The configured areas are a fixed, small table: they are the requests to send.
        wanted = [{"location_id": r[0], "location_name": r[1]} for r in areas.collect()]
        answers = materialize(read_search_pages(spark, endpoint, wanted, pause_seconds=pause_seconds))  # each page is asked for once
    else:
        answers = listing_pages(spark, tables_dir)
    elements = P.page_elements(P.kept_pages(P.latest_answers(answers)), keep=("search_location_id", "page_num"))
    extract = P.listing_fields(elements).join(F.broadcast(areas), "search_location_id").select("search_location_id", "origin_location_name", "page_num", "item_index", *PAYLOAD_KEYS)
    found = materialize(extract)
    ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    land_extract(found, raw_table_path or _warehouse_folder(spark, "raw", "listings_live"), snapshot_root or _warehouse_folder(spark, "snapshots", "live"), ts, run="search_location_id")
    return found


def records_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table whose columns are the union of the listing objects' keys; absent keys are NULL.

    The distinct key names (a handful) are gathered first; every object
    is then parsed against that union, known listing fields under their
    declared types and any other key as its JSON text.
    """
    elements = P.page_elements(listing_pages(spark, tables_dir), keep=("page_id",))
    keys = [
        r[0]
        for r in elements.select(F.explode(F.json_object_keys("element")).alias("k")).distinct().orderBy("k").collect()
    ]
    schema = ", ".join(f"`{k}`: string" for k in keys)
    parsed = elements.withColumn("_o", F.from_json("element", f"struct<{schema}>"))
    cols = []
    for k in keys:
        c = F.col("_o")[k]
        if k in DOUBLE_COLUMNS or k in WHOLE_NUMBER_COLUMNS:
            c = c.try_cast("double")
        elif k in PAYLOAD_KEYS:
            c = c.try_cast(raw_type(k).simpleString())
        cols.append(c.alias(k))
    return parsed.select("page_id", "item_index", *cols)


def _warehouse_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's warehouse directory (shared storage on a cluster)."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return "/".join([root.rstrip("/"), *parts])


def csv_snapshot(spark: SparkSession, tables_dir: str, snapshot_root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Write the raw extract as a timestamped CSV snapshot and read it back."""
    from tasador.sources.files import read_csv_snapshot
    from tasador.sources.tables import listing_extract

    raw = listing_extract(spark, tables_dir)
    ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    folder = write_csv_snapshot(raw, snapshot_root or _warehouse_folder(spark, "snapshots", "listing_extract"), ts)
    return read_csv_snapshot(spark, folder, raw.schema)


def load_overwrite_job(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Replace the raw listings table with the extract (skipped when empty) and read it back."""
    from tasador.sources.tables import listing_extract

    raw = listing_extract(spark, tables_dir)
    path = destination or _warehouse_folder(spark, "raw", "listing_extract")
    load_overwrite(raw, path)
    landed = versions.read(spark, path)
    return raw.limit(0) if landed is None else landed
