"""Data-quality jobs over the cleaned layers and the raw extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import clean
from tasador.operators import quality as Q
from tasador.sources import versions
from tasador.sources.tables import listing_extract

# Plausible asking prices in euros: sales and monthly rents.
SALE_PRICE_RANGE = (10_000.0, 20_000_000.0)
RENT_PRICE_RANGE = (100.0, 50_000.0)
# Area the configured searches cover, in degrees.
COVERED_AREA = {"lat_min": 39.8, "lat_max": 40.9, "lng_min": -4.5, "lng_max": -2.9}
# Daily extract plus two hours of slack.
MAX_EXTRACT_AGE_HOURS = 26.0


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the staging columns that must never be NULL."""
    raw = listing_extract(spark, tables_dir)
    current = clean.current_listings(raw, ("property_code", *clean.VALIDITY_INPUTS))
    staging = clean.stamp_processed_at(clean.with_validity_flag(current), clean.latest_extract_time(raw))
    return Q.not_null_failures(staging, ["property_code", "price", "is_valid_record", "processed_at"])


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing codes held by more than one staging row (empty when healthy)."""
    return Q.duplicated_values(clean.current_listings(listing_extract(spark, tables_dir), ("property_code",)), "property_code")


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key failures of the base, enriched and mart layers.

    The enriched layer and the mart hold the valid listings, so their codes
    are counted without building the layers.
    """
    raw = listing_extract(spark, tables_dir)
    valid = clean.valid_listings(raw, ("property_code",))
    layers = {"base": clean.base_codes(raw), "enriched": valid, "mart": valid}
    checks = [Q.layer_checks(df, layer, "property_code") for layer, df in layers.items()]
    return checks[0].unionByName(checks[1]).unionByName(checks[2]).select("layer", "failures", "passed")


def price_range_check(
    spark: SparkSession,
    tables_dir: str,
    sale_range: tuple[float, float] = SALE_PRICE_RANGE,
    rent_range: tuple[float, float] = RENT_PRICE_RANGE,
) -> DataFrame:
    """Current listings priced outside the plausible range of their operation."""
    current = clean.current_listings(listing_extract(spark, tables_dir), ("property_code", "operation", "price"))
    return Q.price_out_of_range(current, sale_range[0], sale_range[1], rent_range[0], rent_range[1])


def coordinate_range_check(spark: SparkSession, tables_dir: str, area: dict | None = None) -> DataFrame:
    """Current listings placed outside the covered area."""
    current = clean.current_listings(listing_extract(spark, tables_dir), ("property_code", "latitude", "longitude"))
    return Q.coordinates_out_of_area(current, **(area or COVERED_AREA))


def freshness_check(
    spark: SparkSession, tables_dir: str, check_ts: dt.datetime | None = None, max_age_hours: float = MAX_EXTRACT_AGE_HOURS
) -> DataFrame:
    """Age of the newest extract and whether it is stale."""
    ts = F.lit(check_ts).cast("timestamp") if check_ts else F.current_timestamp()
    return Q.freshness(listing_extract(spark, tables_dir), ts, max_age_hours)


def _warehouse(spark: SparkSession, *parts: str) -> str:
    return "/".join([spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), *parts])


def daily_quality_metrics(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Per-day quality metrics, upserted by day into the history table; returns this extract's days."""
    metrics = Q.daily_metrics(listing_extract(spark, tables_dir))
    path = history_path or _warehouse(spark, "quality", "daily_metrics")
    Q.write_daily_history(metrics, path)
    days = metrics.select("run_date")
    return spark.read.parquet(path).join(days, "run_date", "left_semi").select(*metrics.columns)


def invalid_listing_quarantine(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Current listings failing validation with their reasons; written in full to the quarantine table."""
    quarantined = Q.quarantine(clean.current_listings(listing_extract(spark, tables_dir)))
    path = quarantine_path or _warehouse(spark, "quality", "quarantine")
    versions.replace(spark, path, quarantined.write.parquet)
    return versions.read(spark, path).select("property_code", "reasons")
