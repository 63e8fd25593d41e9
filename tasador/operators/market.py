"""Market trends per municipality: weekly prices, growth, anomalies, yields and absorption.

All series are aggregated to one row per (municipality, period) before
any window runs, so windows over a municipality see at most one row per
week or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador.functions.columns import nan_to_null, round_half_up, utc_month_start, utc_week_start
from tasador.operators.clean import fetch_order, tie_break, latest_per_key

DAY_MICROS = 86_400_000_000


def weekly_latest(raw: DataFrame) -> DataFrame:
    """Per (code, week) the latest row; week is the UTC Monday starting the week of extracted_at."""
    weekly = raw.withColumn("week_start", utc_week_start("extracted_at"))
    order = fetch_order(["extracted_at", "page_num", "item_index", "loaded_at"]) + tie_break(weekly, {"propertyCode"})
    return latest_per_key(weekly, ["propertyCode", "week_start"], order=order).drop("rn")


def _sale_ppm_rows(df: DataFrame) -> DataFrame:
    return df.where(
        (F.col("operation") == "sale") & F.col("municipality").isNotNull() & (nan_to_null("priceByArea") > 0)
    )


# What the price-per-m2 series read from the raw rows.
_NEEDED = ("propertyCode", "operation", "municipality", "priceByArea", "extracted_at", "page_num", "item_index", "loaded_at")


def weekly_sale_ppm(raw: DataFrame) -> DataFrame:
    """(municipality, week_start, listings, ppm): mean sale price per m2 of each week's latest rows."""
    rows = _sale_ppm_rows(weekly_latest(raw.select(*_NEEDED)))
    return rows.groupBy("municipality", "week_start").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("priceByArea").alias("ppm")
    )


def price_trend(raw: DataFrame) -> DataFrame:
    """Weekly price per m2 per municipality with the change from the week before."""
    weekly = weekly_sale_ppm(raw).withColumn("avg_ppm", round_half_up("ppm", 2))
    by_muni = Window.partitionBy("municipality").orderBy("week_start")
    prev_week = F.lag("week_start").over(by_muni)
    prev = F.when(F.datediff("week_start", prev_week) == 7, F.lag("avg_ppm").over(by_muni))
    return (
        weekly.withColumn("prev_avg_ppm", prev)
        .withColumn(
            "change_pct",
            F.when(
                F.col("prev_avg_ppm").isNotNull(),
                round_half_up((F.col("avg_ppm") - F.col("prev_avg_ppm")) / F.col("prev_avg_ppm") * 100.0, 2),
            ),
        )
        .select("municipality", "week_start", "listings", "avg_ppm", "prev_avg_ppm", "change_pct")
    )


def price_anomalies(raw: DataFrame, lookback_weeks: int = 8, min_weeks: int = 4, z_threshold: float = 3.0) -> DataFrame:
    """Weeks whose price per m2 is more than ``z_threshold`` deviations from the municipality's recent weeks."""
    weekly = weekly_sale_ppm(raw).withColumn("_w", F.floor(F.unix_date("week_start") / 7))
    recent = Window.partitionBy("municipality").orderBy("_w").rangeBetween(-lookback_weeks, -1)
    stats = (
        weekly.withColumn("_n", F.count("ppm").over(recent))
        .withColumn("_mean", F.avg("ppm").over(recent))
        .withColumn("_sd", F.stddev_samp("ppm").over(recent))
    )
    z = (F.col("ppm") - F.col("_mean")) / F.col("_sd")
    return (
        stats.where((F.col("_n") >= min_weeks) & (F.col("_sd") > 0))
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > z_threshold)
        .select("municipality", "week_start", F.col("ppm").alias("avg_ppm"), "z")
    )


def emerging(raw: DataFrame, window_days: int = 56, min_codes: int = 20) -> DataFrame:
    """Municipalities ranked by growth of sale price per m2 between the first and last weeks observed."""
    bounds = raw.agg(F.min("extracted_at").alias("lo"), F.max("extracted_at").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    span = F.lit(window_days * DAY_MICROS)
    t = F.unix_micros("extracted_at")
    rows = _sale_ppm_rows(raw.select(*_NEEDED))
    windows = rows.withColumn("_early", t - F.unix_micros(lo) <= span).withColumn("_late", F.unix_micros(hi) - t <= span)
    parts = []
    for name, flag in (("early", "_early"), ("late", "_late")):
        part = windows.where(F.col(flag)).withColumn("_window", F.lit(name))
        parts.append(part)
    both = parts[0].unionByName(parts[1])
    order = fetch_order(["extracted_at", "page_num", "item_index", "loaded_at"]) + tie_break(both, {"propertyCode"})
    latest = latest_per_key(both, ["municipality", "_window", "propertyCode"], order=order)
    per = latest.groupBy("municipality").agg(
        F.avg(F.when(F.col("_window") == "early", F.col("priceByArea"))).alias("early_ppm"),
        F.avg(F.when(F.col("_window") == "late", F.col("priceByArea"))).alias("late_ppm"),
        F.countDistinct(F.when(F.col("_window") == "early", F.col("propertyCode"))).alias("_n_early"),
        F.countDistinct(F.when(F.col("_window") == "late", F.col("propertyCode"))).alias("_n_late"),
    )
    ok = per.where((F.col("_n_early") >= min_codes) & (F.col("_n_late") >= min_codes)).withColumn(
        "growth_pct", (F.col("late_ppm") - F.col("early_ppm")) / F.col("early_ppm") * 100.0
    )
    # One row per municipality: a small, bounded input for a global rank.
    rank = F.row_number().over(Window.orderBy(F.col("growth_pct").desc(), F.col("municipality")))
    return ok.select("municipality", "early_ppm", "late_ppm", "growth_pct", rank.alias("rank"))


def rental_yield(valid: DataFrame) -> DataFrame:
    """Gross yield per municipality: 12 months of rent per m2 over sale price per m2, in percent."""
    rows = valid.where(F.col("municipality").isNotNull() & (F.col("price_by_area") > 0))
    is_rent, is_sale = F.col("operation") == "rent", F.col("operation") == "sale"
    per = rows.groupBy("municipality").agg(
        F.count_if(is_rent).alias("rent_listings"),
        F.count_if(is_sale).alias("sale_listings"),
        F.avg(F.when(is_rent, F.col("price_by_area"))).alias("rent_ppm"),
        F.avg(F.when(is_sale, F.col("price_by_area"))).alias("sale_ppm"),
    )
    return per.where((F.col("rent_listings") > 0) & (F.col("sale_listings") > 0)).withColumn(
        "gross_yield_pct", F.lit(12.0) * F.col("rent_ppm") / F.col("sale_ppm") * 100.0
    )


def absorption(raw: DataFrame) -> DataFrame:
    """Months of supply per municipality: codes on offer in a month over codes last seen that month."""
    coded = raw.select("propertyCode", "municipality", "extracted_at", "page_num", "item_index", "loaded_at").where(
        F.col("propertyCode").isNotNull()
    )
    latest = latest_per_key(coded, "propertyCode").select(
        "propertyCode", "municipality", utc_month_start("extracted_at").alias("_last_month")
    )
    months = coded.select("propertyCode", utc_month_start("extracted_at").alias("month_start")).distinct()
    last_month = raw.agg(F.max(utc_month_start("extracted_at"))).scalar()
    active = months.join(latest.where(F.col("municipality").isNotNull()), "propertyCode").where(F.col("month_start") < last_month)
    return (
        active.groupBy("municipality", "month_start")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count_if(F.col("month_start") == F.col("_last_month")).alias("removed"),
        )
        .withColumn("months_of_supply", F.when(F.col("removed") > 0, F.col("active") / F.col("removed")))
    )
