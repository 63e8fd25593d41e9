"""History and market jobs over the raw extract."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tasador.functions.columns import digits_only, sha256_hex
from tasador.operators import clean, history, market, upsert
from tasador.sources.tables import listing_extract


def snapshot_changes(spark: SparkSession, tables_dir: str, d1: dt.date | None = None, d2: dt.date | None = None) -> DataFrame:
    """Listings new, removed or repriced between two extraction days (default: the last two)."""
    return history.snapshot_changes(listing_extract(spark, tables_dir), d1, d2)


def listing_history_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each listing's price."""
    return history.price_intervals(listing_extract(spark, tables_dir))


def price_drop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price cut between consecutive sightings of a listing."""
    return history.price_drops(listing_extract(spark, tables_dir))


def price_cut_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of listings that cut their asking price, per municipality and operation."""
    return history.weekly_price_cut_share(listing_extract(spark, tables_dir))


def days_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting, days between and sightings per listing."""
    return history.time_on_market(listing_extract(spark, tables_dir))


def zone_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sale price per m2 per municipality with the change from the week before."""
    return market.price_trend(listing_extract(spark, tables_dir))


def emerging_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities ranked by sale price per m2 growth over the observed period."""
    return market.emerging(listing_extract(spark, tables_dir))


def price_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks whose price per m2 jumps away from the municipality's recent weeks."""
    return market.price_anomalies(listing_extract(spark, tables_dir))


def rental_yield_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross rental yield per municipality from current rent and sale listings."""
    valid = clean.valid_listings(listing_extract(spark, tables_dir), ("municipality", "operation", "price_by_area"))
    return market.rental_yield(valid).select(
        "municipality", "rent_listings", "sale_listings", "rent_ppm", "sale_ppm", "gross_yield_pct"
    )


def supply_absorption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of supply per municipality and month."""
    return market.absorption(listing_extract(spark, tables_dir))


def masked_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings with the seller's name and phone replaced by SHA-256 hashes."""
    current = clean.current_listings(
        listing_extract(spark, tables_dir), ("property_code", "contact_name", "phone_number_for_mobile_dialing")
    )
    return current.select(
        "property_code",
        sha256_hex("contact_name").alias("contact_hash"),
        sha256_hex(digits_only("phone_number_for_mobile_dialing")).alias("phone_hash"),
    )


def current_listings_upsert(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Merge the extract into a current-listings table and return the table.

    Without ``state_path`` a new table is started under the warehouse
    folder; with it, the rows are merged into the table there.
    """
    raw = listing_extract(spark, tables_dir)
    path = state_path or "/".join([spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "current_listings", uuid.uuid4().hex])
    upsert.merge_run(spark, path, raw)
    return upsert.current_table(spark, path)


