"""Opportunity alerts raised the moment listings land, against the zone averages known then.

Each micro-batch:

1. keeps, per listing code, its newest fetch in the batch that is at
   least as new as the stored one (later fetches win, late rows never
   replace newer ones);
2. turns the change of each code's valid contribution (zone, price)
   into per-zone deltas of (price sum, listing count) and adds them to
   the zone table as it stood before the batch;
3. classifies the batch's valid listings against the updated zone
   averages and writes the opportunities as this batch's alerts;
4. stores the codes' new state.

Both state tables are change logs keyed by batch id and every read takes
the state before the batch, so a batch replayed after a failure produces
the same tables.  Zone averages follow the same rules as the
batch classification: latest fetch per code, status present, valid
price, size and coordinates, averages rounded to 2 places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.config import DEFAULT, ValuationConfig
from tasador.functions import columns as C
from tasador.operators.clean import clean_column, fetch_order, tie_break
from tasador.schema import RAW_LISTING_COLUMNS
from tasador.session import materialize
from tasador.sources.tables import table_path
from tasador.streaming.common import KeyedTable, job_folder, run_to_end, stream_parquet

ZONE = ["municipality", "lat_zone", "lng_zone"]
ORDER = ["_extracted_at", "_page_num", "_item_index"]


def _latest_in_batch(batch: DataFrame, cfg: ValuationConfig) -> DataFrame:
    coded = batch.where(F.col("propertyCode").isNotNull())
    order = fetch_order(["extracted_at", "page_num", "item_index", "loaded_at"]) + tie_break(coded, {"propertyCode"})
    latest = coded.withColumn("_rn", F.row_number().over(Window.partitionBy("propertyCode").orderBy(*order))).where("_rn = 1")
    clean = latest.select(
        *[clean_column(c) for c in RAW_LISTING_COLUMNS],
        F.col("extracted_at").alias("_extracted_at"),
        F.col("page_num").alias("_page_num"),
        F.col("item_index").alias("_item_index"),
        F.col("loaded_at"),
    )
    contributes = F.col("status").isNotNull() & C.is_valid_listing()
    return (
        clean.withColumn("lat_zone", C.round_half_up("latitude", cfg.grid_decimals))
        .withColumn("lng_zone", C.round_half_up("longitude", cfg.grid_decimals))
        .withColumn("premium_features_count", C.premium_features_count(cfg))
        .withColumn("_counts", contributes & F.col("municipality").isNotNull())
    )


def _not_older(new: str, old: str):
    e1, e0 = F.col(f"{new}._extracted_at"), F.col(f"{old}._extracted_at")
    p1, p0 = F.col(f"{new}._page_num"), F.col(f"{old}._page_num")
    i1, i0 = F.col(f"{new}._item_index"), F.col(f"{old}._item_index")
    return (e1 > e0) | ((e1 == e0) & (p1 < p0)) | ((e1 == e0) & (p1 == p0) & (i1 <= i0))


def process_batch(batch: DataFrame, batch_id: int, codes: KeyedTable, zones: KeyedTable, alerts_path: str, cfg: ValuationConfig = DEFAULT) -> None:
    """Apply one micro-batch: update code and zone state, write the batch alerts."""
    spark = batch.sparkSession
    latest = _latest_in_batch(batch, cfg)
    stored = codes.read(spark, before=batch_id, only=latest.select("property_code"))
    if stored is None:
        newer = latest.withColumn("_old_counts", F.lit(False)).withColumn("_old_price", F.lit(None).cast("double"))
        for z in ZONE:
            newer = newer.withColumn(f"_old_{z}", F.lit(None).cast("string" if z == "municipality" else "double"))
    else:
        old = stored.select(
            "property_code", *ORDER, F.col("counts").alias("_old_counts"), F.col("price").alias("_old_price"),
            *[F.col(z).alias(f"_old_{z}") for z in ZONE],
        )
        joined = latest.alias("n").join(old.alias("o"), "property_code", "left")
        newer = joined.where(F.col("o._extracted_at").isNull() | _not_older("n", "o")).select(
            "n.*", F.coalesce(F.col("o._old_counts"), F.lit(False)).alias("_old_counts"), "o._old_price",
            *[F.col(f"o._old_{z}") for z in ZONE],
        )
    newer = materialize(newer)
    adds = newer.where("_counts").select(*ZONE, F.col("price").alias("_d_sum"), F.lit(1).alias("_d_n"))
    subs = newer.where("_old_counts").select(
        *[F.col(f"_old_{z}").alias(z) for z in ZONE], (-F.col("_old_price")).alias("_d_sum"), F.lit(-1).alias("_d_n")
    )
    delta = adds.unionByName(subs).groupBy(*ZONE).agg(F.sum("_d_sum").alias("_d_sum"), F.sum("_d_n").alias("_d_n"))
    current_zones = zones.read(spark, before=batch_id)
    if current_zones is None:
        updated = delta.select(*ZONE, F.col("_d_sum").alias("price_sum"), F.col("_d_n").cast("long").alias("listings"))
    else:
        z = delta.alias("d").join(current_zones.alias("z"), [F.col(f"d.{k}").eqNullSafe(F.col(f"z.{k}")) for k in ZONE], "left")
        updated = z.select(
            *[F.col(f"d.{k}").alias(k) for k in ZONE],
            (F.coalesce(F.col("z.price_sum"), F.lit(0.0)) + F.col("d._d_sum")).alias("price_sum"),
            (F.coalesce(F.col("z.listings"), F.lit(0)) + F.col("d._d_n")).cast("long").alias("listings"),
        )
    zones.upsert(updated, batch_id)
    known = zones.read(spark, before=batch_id + 1).select(
        *ZONE,
        F.when(F.col("listings") > 0, C.round_half_up(F.col("price_sum") / F.col("listings"), 2)).alias("zone_avg_price"),
        F.col("listings").alias("zone_listings"),
    )
    candidates = newer.where("_counts").join(known, ZONE, "left")
    flagged = candidates.withColumn(
        "opportunity_classification", C.opportunity_class("price", "zone_avg_price", "premium_features_count", cfg)
    ).where(F.col("opportunity_classification") == "Opportunity")
    flagged.select(
        "property_code", F.col("_extracted_at").alias("extracted_at"), "loaded_at", *ZONE, "price",
        "zone_avg_price", "zone_listings", "premium_features_count", F.lit(batch_id).cast("long").alias("batch_id"),
    ).write.mode("overwrite").parquet(f"{alerts_path}/batch_id={batch_id}")
    codes.upsert(newer.select("property_code", *ORDER, F.col("_counts").alias("counts"), "price", *ZONE), batch_id)


def start_opportunity_alerts(rows_stream: DataFrame, folder: str, cfg: ValuationConfig = DEFAULT, available_now: bool = True):
    """Start the alert stream with its state and alerts under ``folder``."""
    codes = KeyedTable(f"{folder}/codes", ["property_code"])
    zones = KeyedTable(f"{folder}/zones", ZONE)
    writer = (
        rows_stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, codes, zones, f"{folder}/alerts", cfg))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert written under ``folder`` (empty table before the first batch)."""
    from pyspark.sql.utils import AnalysisException

    try:
        return spark.read.parquet(f"{folder}/alerts")
    except AnalysisException:
        return spark.createDataFrame(
            [],
            "property_code string, extracted_at timestamp, loaded_at timestamp, municipality string, lat_zone double, "
            "lng_zone double, price double, zone_avg_price double, zone_listings bigint, premium_features_count bigint, batch_id long",
        )


def stream_opportunity_alerts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the raw extract as a stream and return every alert raised."""
    folder = job_folder(spark, "stream_opportunity_alerts")
    rows = stream_parquet(spark, table_path(tables_dir, "listing_extract"), max_files_per_trigger)
    run_to_end(start_opportunity_alerts(rows, folder))
    return read_alerts(spark, folder)
