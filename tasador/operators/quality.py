"""Data-quality checks, each returned as a small DataFrame of results.

Every check is one aggregate pass over the table it guards; only the
per-check counts leave the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.functions.columns import hours_between, is_valid_listing, nan_to_null, utc_date

CHECK_COLUMNS = ("layer", "check_name", "column_name", "failures", "passed")


def not_null_failures(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, failures, passed): NULL count of each column, all in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], list(columns), "column_name", "failures")
    return long.select("column_name", F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed"))


def duplicated_values(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def layer_checks(df: DataFrame, layer: str, key: str, kinds: tuple[str, ...] = ("primary_key",), not_null: tuple[str, ...] = ()) -> DataFrame:
    """The checks of one layer, one row each, from a single pass over ``df``.

    ``unique`` counts the rows whose non-NULL key is shared with another row,
    ``primary_key`` also those without a key, ``not_null`` the NULLs of a
    column.  Rows are counted per key before they are shuffled.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in not_null])
    shared = F.col(key).isNotNull() & (F.col("_n") > 1)
    rules = {"unique": shared, "primary_key": F.col(key).isNull() | shared}
    total = per_key.agg(
        *[F.coalesce(F.sum(F.when(rules[kind], F.col("_n"))), F.lit(0)).alias(kind) for kind in kinds],
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"_null_{c}") for c in not_null],
    )
    found = [(kind, key, kind) for kind in kinds] + [("not_null", c, f"_null_{c}") for c in not_null]
    rows = [F.struct(F.lit(layer).alias("layer"), F.lit(check).alias("check_name"), F.lit(c).alias("column_name"), F.col(count).cast("long").alias("failures")) for check, c, count in found]
    return total.select(F.inline(F.array(*rows))).withColumn("passed", F.col("failures") == 0)


def declared_checks(base: DataFrame, staging: DataFrame, enriched: DataFrame, mart: DataFrame) -> DataFrame:
    """Every declared check of the layered job, one row each.

    base: primary key; staging: unique and four not-NULL columns;
    enriched and mart: primary key.
    """
    staged = layer_checks(staging, "staging", "property_code", ("unique",), ("property_code", "price", "is_valid_record", "processed_at"))
    out = layer_checks(base, "base", "property_code").unionByName(staged)
    return out.unionByName(layer_checks(enriched, "enriched", "property_code")).unionByName(layer_checks(mart, "mart", "property_code")).select(*CHECK_COLUMNS)


def price_out_of_range(
    listings: DataFrame, min_sale: float, max_sale: float, min_rent: float, max_rent: float
) -> DataFrame:
    """Listings whose known price lies outside the plausible range of its operation (bounds inclusive)."""
    p = nan_to_null("price")
    op = F.col("operation")
    outside = ((op == "sale") & ((p < min_sale) | (p > max_sale))) | ((op == "rent") & ((p < min_rent) | (p > max_rent)))
    return listings.where(p.isNotNull() & outside).select("property_code", "operation", "price")


def coordinates_out_of_area(
    listings: DataFrame, lat_min: float, lat_max: float, lng_min: float, lng_max: float
) -> DataFrame:
    """Listings with both coordinates present but outside the box (bounds inclusive)."""
    lat, lng = nan_to_null("latitude"), nan_to_null("longitude")
    outside = (lat < lat_min) | (lat > lat_max) | (lng < lng_min) | (lng > lng_max)
    return listings.where(lat.isNotNull() & lng.isNotNull() & outside).select("property_code", "latitude", "longitude")


def freshness(raw: DataFrame, check_ts: dt.datetime | Column, max_age_hours: float) -> DataFrame:
    """Newest extract time, its age in hours at ``check_ts`` and whether it is stale."""
    ts = check_ts if isinstance(check_ts, Column) else F.lit(check_ts).cast("timestamp")
    latest = raw.agg(F.max("extracted_at").alias("latest_extracted_at"))
    age = hours_between(ts, "latest_extracted_at")
    return latest.select("latest_extracted_at", age.alias("age_hours")).withColumn(
        "stale", F.col("age_hours") > float(max_age_hours)
    )


def daily_metrics(raw: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Quality metrics per UTC extraction day of the raw extract."""
    code = F.col("propertyCode")
    late = hours_between("loaded_at", "extracted_at") > late_after_hours
    return (
        raw.withColumn("run_date", utc_date("extracted_at"))
        .groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(code.isNull()).alias("null_code_rows"),
            (F.count(code) - F.countDistinct(code)).alias("repeated_rows"),
            F.count_if(nan_to_null("price").isNull()).alias("null_price_rows"),
            F.count_if(~is_valid_listing(price="price", size="size", lat="latitude", lng="longitude")).alias("invalid_rows"),
            F.count_if(late).alias("late_rows"),
        )
    )


def write_daily_history(metrics: DataFrame, path: str) -> None:
    """Append each day's row to the history table; rerunning a day replaces that day only."""
    (
        metrics.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(path)
    )


def failed_rules(price: str = "price", size: str = "size", lat: str = "latitude", lng: str = "longitude") -> Column:
    """Failed validation rules, in order: price, size, coordinates."""
    p, s = nan_to_null(price), nan_to_null(size)
    price_bad = p.isNull() | (p <= 0)
    size_bad = s.isNull() | (s <= 0)
    coord_bad = nan_to_null(lat).isNull() | nan_to_null(lng).isNull()
    return F.filter(
        F.array(
            F.when(price_bad, F.lit("price")),
            F.when(size_bad, F.lit("size")),
            F.when(coord_bad, F.lit("coordinates")),
        ),
        lambda r: r.isNotNull(),
    )


def quarantine(listings: DataFrame) -> DataFrame:
    """Listings failing any validation rule, with every column and the reasons."""
    return listings.withColumn("reasons", failed_rules()).where(F.size("reasons") > 0)
