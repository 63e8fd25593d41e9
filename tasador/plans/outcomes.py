"""What became of listings: how long they stayed on the market, and whether their class foretold it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.config import DEFAULT, ValuationConfig
from tasador.functions import columns as C
from tasador.operators import clean
from tasador.operators.scoring import with_listing_features
from tasador.session import materialize
from tasador.sources.tables import listing_extract

#: A listing that no run has found for so many days has left the market.
GONE_AFTER_DAYS = 14


def _last_day(raw: DataFrame):
    return raw.agg(F.max(C.utc_date("extracted_at"))).scalar()


def time_on_market_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listings still on the market after each number of days, per municipality and operation.

    Listings still on offer count as long as they were seen, and no longer:
    they neither left at that moment nor stayed for ever (Kaplan and Meier,
    1958).  Codes are summed up before they are shuffled, and the running
    figures are taken over days, not over listings.
    """
    raw = listing_extract(spark, tables_dir)
    day = C.utc_date("extracted_at")
    newest_first = F.struct((-F.unix_micros("extracted_at")).alias("at"), "page_num", "item_index", "municipality", "operation")
    codes = raw.where("propertyCode is not null").groupBy("propertyCode").agg(F.min(day).alias("first"), F.max(day).alias("last"), F.min(newest_first).alias("now"))
    seen = codes.select("now.municipality", "now.operation", F.datediff("last", "first").alias("days"), (F.datediff(_last_day(raw), "last") > GONE_AFTER_DAYS).alias("left"))
    by_days = seen.where("municipality is not null and operation is not null").groupBy("municipality", "operation", "days").agg(F.count("*").alias("listings"), F.count_if("left").alias("gone"))
    group = Window.partitionBy("municipality", "operation")
    longest_first = group.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = by_days.withColumn("at_risk", F.sum("listings").over(longest_first)).where("gone > 0")
    shortest_first = group.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select("municipality", "operation", "days", "at_risk", "gone", F.product(1.0 - F.col("gone") / F.col("at_risk")).over(shortest_first).alias("share_listed"))


BACKTEST_INPUTS = ("propertyCode", "status", "price", "size", "latitude", "longitude", "municipality", "hasParkingSpace", "hasSwimmingPool", "hasTerrace", "hasAirConditioning", "hasGarden")


def classification_backtest(spark: SparkSession, tables_dir: str, cfg: ValuationConfig = DEFAULT) -> DataFrame:
    """Classify every run's listings as that day would have, and follow each listing to its end.

    A run knows only its own rows: its zones' average prices come from that
    day's valid listings.  One row per code that was valid in some run: its
    first class and price, its last price, in how many runs it was an
    opportunity, when it was last seen and whether it is gone.
    """
    raw = listing_extract(spark, tables_dir)
    day = C.utc_date("extracted_at").alias("run_date")
    rows = raw.where("propertyCode is not null").select(*BACKTEST_INPUTS, "extracted_at", "page_num", "item_index", day)
    latest = clean.latest_per_key(rows, ["run_date", "propertyCode"])
    typed = latest.select("run_date", *[clean.clean_column(c) for c in BACKTEST_INPUTS]).where("status is not null").where(C.is_valid_listing())
    listings = materialize(with_listing_features(typed, cfg).select("run_date", "property_code", "price", "premium_features_count", *cfg.zone_keys))
    keys = ["run_date", *cfg.zone_keys]
    zones = listings.groupBy(*keys).agg(C.round_half_up(F.avg("price"), 2).alias("avg_price_zone"))
    classed = listings.join(zones, keys, "left").withColumn("class", C.opportunity_class("price", "avg_price_zone", "premium_features_count", cfg))
    followed = classed.groupBy("property_code").agg(
        F.min("run_date").alias("first_run"),
        F.min_by("class", "run_date").alias("first_class"),
        F.min_by("price", "run_date").alias("first_price"),
        F.max_by("price", "run_date").alias("last_price"),
        F.count_if(F.col("class") == "Opportunity").alias("opportunity_runs"),
    )
    last = rows.groupBy(F.col("propertyCode").alias("property_code")).agg(F.max("run_date").alias("last_seen"))
    return followed.join(last, "property_code").withColumn("gone", F.datediff(_last_day(raw), "last_seen") > GONE_AFTER_DAYS)
