"""Listing history across extraction runs: snapshots, intervals, price drops, time on market.

An appearance is one listing code in one run (one ``extracted_at``); when
a run fetched the code more than once, the copy highest on the result
pages stands for it.  Per-code windows only ever see one row per run, so
their size is bounded by the number of runs, not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.functions.columns import MICROS_PER_DAY, nan_to_null, round_half_up, utc_date, utc_week_start
from tasador.operators.clean import tie_break, latest_per_key


# What history reads from the raw rows: code, price and fetch position.
_NEEDED = ("propertyCode", "price", "extracted_at", "page_num", "item_index", "loaded_at")
# ... plus where and what, for the weekly price-cut share.
_PLACED = (*_NEEDED, "municipality", "operation")


def _page_order(df: DataFrame, first: list[Column] | None = None) -> list[Column]:
    order = list(first or []) + [F.col("page_num").asc_nulls_last(), F.col("item_index").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in ("extracted_at", "loaded_at") if c in df.columns]
    return order + tie_break(df, {"propertyCode"})


def appearances(raw: DataFrame, columns: tuple[str, ...] = _NEEDED) -> DataFrame:
    """One row per (code, extracted_at) with non-NULL code: the copy with the lowest page and position.

    ``price`` has NaN turned into NULL.
    """
    rows = raw.select(*columns).where(F.col("propertyCode").isNotNull())
    first = latest_per_key(rows, ["propertyCode", "extracted_at"], order=_page_order(rows))
    return first.drop("rn").withColumn("price", nan_to_null("price"))


def day_snapshot(raw: DataFrame, day: Column) -> DataFrame:
    """Listings of one UTC extraction day: one row per non-NULL code, highest on the pages."""
    start = F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY)  # a range of times, so the scan can skip other days
    of_day = (F.col("extracted_at") >= start) & (F.col("extracted_at") < start + F.expr("INTERVAL 24 HOURS"))
    rows = raw.select(*_NEEDED).where(F.col("propertyCode").isNotNull() & of_day)
    first = latest_per_key(rows, "propertyCode", order=_page_order(rows))
    return first.select("propertyCode", nan_to_null("price").alias("price"))


def latest_two_days(raw: DataFrame) -> tuple[Column, Column]:
    """Scalar subqueries: the second latest and the latest UTC extraction day."""
    days = raw.select(utc_date("extracted_at").alias("d")).distinct()
    last = days.agg(F.max("d")).scalar()
    before = days.where(F.col("d") < last).agg(F.max("d")).scalar()
    return before, last


def snapshot_changes(raw: DataFrame, d1: dt.date | Column | None = None, d2: dt.date | Column | None = None) -> DataFrame:
    """Codes new on d2, removed since d1, or whose price changed (NULL equals NULL)."""
    if d1 is None or d2 is None:
        d1, d2 = latest_two_days(raw)
    day1 = d1 if isinstance(d1, Column) else F.lit(d1)
    day2 = d2 if isinstance(d2, Column) else F.lit(d2)
    old = day_snapshot(raw, day1).select(F.col("propertyCode").alias("property_code"), F.col("price").alias("old_price"), F.lit(True).alias("_in1"))
    new = day_snapshot(raw, day2).select(F.col("propertyCode").alias("property_code"), F.col("price").alias("new_price"), F.lit(True).alias("_in2"))
    both = old.join(new, "property_code", "full_outer")
    change = (
        F.when(F.col("_in1").isNull(), "new")
        .when(F.col("_in2").isNull(), "removed")
        .when(~F.col("old_price").eqNullSafe(F.col("new_price")), "price_changed")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "property_code", "change", "old_price", "new_price"
    )


def price_intervals(raw: DataFrame) -> DataFrame:
    """Validity intervals of each code's price: a new one starts whenever the price changes."""
    seen = appearances(raw).select(F.col("propertyCode").alias("property_code"), "extracted_at", "price")
    by_code = Window.partitionBy("property_code").orderBy("extracted_at")
    starts = seen.withColumn("_prev", F.lag("price").over(by_code)).withColumn(
        "_first", F.row_number().over(by_code) == 1
    ).where(F.col("_first") | ~F.col("price").eqNullSafe(F.col("_prev")))
    return starts.select(
        "property_code",
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(by_code).alias("valid_to"),
        "price",
    ).withColumn("is_current", F.col("valid_to").isNull())


def price_drops(raw: DataFrame) -> DataFrame:
    """Every price cut between two consecutive appearances of a code, both prices positive."""
    seen = appearances(raw).select(F.col("propertyCode").alias("property_code"), "extracted_at", "price")
    by_code = Window.partitionBy("property_code").orderBy("extracted_at")
    with_prev = seen.withColumn("old_price", F.lag("price").over(by_code))
    drops = with_prev.where((F.col("old_price") > 0) & (F.col("price") > 0) & (F.col("price") < F.col("old_price")))
    return drops.select(
        "property_code",
        F.col("extracted_at").alias("dropped_at"),
        "old_price",
        F.col("price").alias("new_price"),
        round_half_up((F.col("old_price") - F.col("price")) / F.col("old_price") * 100.0, 2).alias("drop_pct"),
    )


def time_on_market(raw: DataFrame) -> DataFrame:
    """First and last sighting, whole UTC days between them and distinct sightings per code."""
    return (
        raw.where(F.col("propertyCode").isNotNull())
        .groupBy(F.col("propertyCode").alias("property_code"))
        .agg(
            F.min("extracted_at").alias("first_seen_at"),
            F.max("extracted_at").alias("last_seen_at"),
            F.countDistinct("extracted_at").alias("appearances"),
        )
        .select(
            "property_code",
            "first_seen_at",
            "last_seen_at",
            F.datediff(utc_date("last_seen_at"), utc_date("first_seen_at")).cast("int").alias("days_listed"),
            "appearances",
        )
    )


def weekly_price_cut_share(raw: DataFrame) -> DataFrame:
    """Per (municipality, operation, UTC week): listings seen and the share that cut their price.

    A listing cuts its price in a week when one of its sightings that week
    asks less than the sighting before it (both prices positive).  Each
    listing counts once per week, in the municipality and operation of its
    sighting.
    """
    seen = appearances(raw, _PLACED)
    by_code = Window.partitionBy("propertyCode").orderBy("extracted_at")
    marked = seen.withColumn("_prev", F.lag("price").over(by_code)).withColumn(
        "_cut",
        F.coalesce((F.col("_prev") > 0) & (F.col("price") > 0) & (F.col("price") < F.col("_prev")), F.lit(False)).cast("int"),
    )
    per_listing = (
        marked.where(F.col("municipality").isNotNull() & F.col("operation").isNotNull())
        .withColumn("week_start", utc_week_start("extracted_at"))
        .groupBy("municipality", "operation", "week_start", "propertyCode")
        .agg(F.max("_cut").alias("_cut"))
    )
    return (
        per_listing.groupBy("municipality", "operation", "week_start")
        .agg(F.count(F.lit(1)).alias("listings"), F.sum("_cut").cast("long").alias("price_cuts"))
        .withColumn("cut_share_pct", round_half_up(F.col("price_cuts") * 100.0 / F.col("listings"), 2))
    )
