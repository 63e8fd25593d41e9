"""Scoring: segments, feature count, deviations, competitiveness index and class.

``enrich`` turns staging listings into the 62-column enriched table: the
29 staging columns, the zone cell, two segments, the feature count, 16
zone measures, 7 type measures and 5 indicators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.config import DEFAULT, ValuationConfig
from tasador.functions import columns as C
from tasador.operators.benchmarks import (
    TYPE_MEASURES,
    ZONE_MEASURES,
    benchmark_tables,
    join_type_metrics,
    join_zone_metrics,
    with_geo_zone,
)
from tasador.operators.clean import valid_only
from tasador.schema import CLEAN_LISTING_COLUMNS

INDICATORS = (
    "price_deviation_zone_pct",
    "price_m2_deviation_zone_pct",
    "price_deviation_type_pct",
    "competitiveness_index",
    "opportunity_classification",
)

STAGING_COLUMNS = (*CLEAN_LISTING_COLUMNS, "is_valid_record", "processed_at")

ENRICHED_COLUMNS = (
    *STAGING_COLUMNS,
    "lat_zone",
    "lng_zone",
    "price_segment",
    "size_segment",
    "premium_features_count",
    *ZONE_MEASURES,
    *TYPE_MEASURES,
    *INDICATORS,
)


def with_listing_features(df: DataFrame, cfg: ValuationConfig = DEFAULT) -> DataFrame:
    """Zone cell, price and size segments and premium feature count of each listing."""
    return (
        with_geo_zone(df, cfg)
        .withColumn("price_segment", C.price_segment("price", cfg))
        .withColumn("size_segment", C.size_segment("size", cfg))
        .withColumn("premium_features_count", C.premium_features_count(cfg))
    )


def with_indicators(df: DataFrame, cfg: ValuationConfig = DEFAULT) -> DataFrame:
    """The five indicators, from the already rounded zone and type averages."""
    return (
        df.withColumn("price_deviation_zone_pct", C.pct_deviation("price", "avg_price_zone"))
        .withColumn("price_m2_deviation_zone_pct", C.pct_deviation("price_by_area", "avg_price_m2_zone"))
        .withColumn("price_deviation_type_pct", C.pct_deviation("price", "avg_price_type"))
        .withColumn(
            "competitiveness_index",
            C.competitiveness_index("premium_features_count", "price_by_area", "avg_price_m2_zone"),
        )
        .withColumn(
            "opportunity_classification",
            C.opportunity_class("price", "avg_price_zone", "premium_features_count", cfg),
        )
    )


def enrich(staging: DataFrame, cfg: ValuationConfig = DEFAULT, medians: str = "exact") -> DataFrame:
    """Valid staging listings with benchmarks and indicators: exactly one row per valid listing."""
    listings = with_listing_features(valid_only(staging), cfg)
    zones, types = benchmark_tables(listings, cfg, medians)
    joined = join_type_metrics(join_zone_metrics(listings, zones, cfg), types, cfg)
    return with_indicators(joined, cfg).select(*ENRICHED_COLUMNS)


def zone_average_scores(valid: DataFrame, cfg: ValuationConfig = DEFAULT) -> DataFrame:
    """Light version of ``enrich`` for reports: only the zone averages are needed.

    Valid listings get the zone's average price and average price per m2,
    the feature count, the deviation from the zone, the competitiveness
    index and the class.  One aggregate and one join; no medians.
    """
    listings = with_listing_features(valid, cfg)
    keys = list(cfg.zone_keys)
    zones = listings.groupBy(*keys).agg(
        C.round_half_up(F.avg("price"), 2).alias("avg_price_zone"),
        C.round_half_up(F.avg("price_by_area"), 2).alias("avg_price_m2_zone"),
    )
    joined = listings.join(zones, keys, "left")
    return (
        joined.withColumn("price_deviation_zone_pct", C.pct_deviation("price", "avg_price_zone"))
        .withColumn(
            "competitiveness_index",
            C.competitiveness_index("premium_features_count", "price_by_area", "avg_price_m2_zone"),
        )
        .withColumn(
            "opportunity_classification",
            C.opportunity_class("price", "avg_price_zone", "premium_features_count", cfg),
        )
    )
