"""Jobs of the cleaning, benchmark, scoring and report layers.

Each job reads ``listing_extract`` from ``tables_dir`` and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.config import DEFAULT, ValuationConfig
from tasador.functions import columns as C
from tasador.operators import benchmarks as B
from tasador.operators import clean
from tasador.operators import reports as R
from tasador.operators import scoring as S
from tasador.session import materialize
from tasador.sources.layers import LayerNames, publish_query, publish_table
from tasador.sources.tables import listing_extract, table_path


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_extract(spark, tables_dir)


def _valid(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    return clean.valid_listings(_raw(spark, tables_dir), columns)


# Columns the benchmarks and the analysis frame read from valid listings.
BENCHMARK_INPUTS = (
    "property_code",
    "address",
    "municipality",
    "property_type",
    "operation",
    "price",
    "size",
    "rooms",
    "price_by_area",
    "latitude",
    "longitude",
    "has_parking_space",
    "has_swimming_pool",
    "has_terrace",
    "has_air_conditioning",
    "has_garden",
)


def _shared_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid listings (benchmark inputs only) materialised once, for jobs that read them in several branches."""
    return materialize(_valid(spark, tables_dir, BENCHMARK_INPUTS))


def _frame(spark: SparkSession, tables_dir: str, cfg: ValuationConfig = DEFAULT) -> DataFrame:
    return R.analysis_frame(_shared_valid(spark, tables_dir), cfg)


# Cleaning layer ----------------------------------------------------------


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw listing row unchanged."""
    return _raw(spark, tables_dir)


def normalize_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows renamed and typed, row for row, with their fetch position."""
    return clean.normalize_listings(_raw(spark, tables_dir))


def dedupe_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per listing code, the latest fetch."""
    return clean.dedupe_listings(_raw(spark, tables_dir))


def require_key_and_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that have a listing code and a status."""
    return clean.require_key_and_status(_raw(spark, tables_dir), "propertyCode", "status")


def validity_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity flag of every raw row."""
    raw = _raw(spark, tables_dir)
    return raw.select("propertyCode", "extracted_at", "page_num", "item_index", C.is_valid_listing().alias("is_valid_record"))


def stamp_processed_at(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The run time stamped on every staging listing."""
    raw = _raw(spark, tables_dir)
    current = clean.current_listings(raw, ("property_code",))
    return clean.stamp_processed_at(current, run_ts or clean.latest_extract_time(raw))


def valid_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid staging listings, 27 clean columns."""
    return _valid(spark, tables_dir)


def build_base_layer(spark: SparkSession, tables_dir: str, names: LayerNames = LayerNames()) -> DataFrame:
    """The base layer, published as a lasting view (recomputed by each reader, never stored)."""
    query = clean.base_query(f"parquet.`{table_path(tables_dir, 'listing_extract')}`", _raw(spark, tables_dir).columns)
    return spark.table(publish_query(spark, query, names.base, names.table))


def build_staging_layer(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None, names: LayerNames = LayerNames()
) -> DataFrame:
    """The staging layer, written as a fully replaced table."""
    table = publish_table(spark, clean.build_staging(_raw(spark, tables_dir), run_ts), names.staging, names.table)
    return spark.table(table)


# Listing features --------------------------------------------------------


def geo_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cell of every current listing."""
    current = clean.current_listings(_raw(spark, tables_dir), ("property_code", "latitude", "longitude"))
    return B.with_geo_zone(current).select("property_code", "lat_zone", "lng_zone")


def price_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price band of every valid listing."""
    return _valid(spark, tables_dir, ("property_code", "price")).select(
        "property_code", "price", C.price_segment("price").alias("price_segment")
    )


def size_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size band of every valid listing."""
    return _valid(spark, tables_dir, ("property_code", "size")).select(
        "property_code", "size", C.size_segment("size").alias("size_segment")
    )


def premium_features_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium amenity count of every valid listing (NULL when one is unknown)."""
    flags = ("property_code", *DEFAULT.premium_flags)
    return _valid(spark, tables_dir, flags).select("property_code", C.premium_features_count().alias("premium_features_count"))


# Benchmarks --------------------------------------------------------------


def zone_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 zone measures with exact lower medians."""
    return B.zone_metrics(_shared_valid(spark, tables_dir))


def type_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 7 measures of every (property type, operation) group with exact lower medians."""
    return B.type_metrics(_shared_valid(spark, tables_dir))


def join_zone_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid listing with its zone's 16 measures (NULL without a zone)."""
    listings = B.with_geo_zone(_shared_valid(spark, tables_dir))
    zones = B.zone_metrics(listings)
    return B.join_zone_metrics(listings, zones).select("property_code", *B.ZONE_MEASURES)


def join_type_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid listing with its type group's 7 measures (NULL when type or operation is NULL)."""
    listings = _shared_valid(spark, tables_dir)
    types = B.type_metrics(listings)
    return B.join_type_metrics(listings, types).select("property_code", *B.TYPE_MEASURES)


def zone_metrics_by_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone averages split by operation, so rents do not distort sale benchmarks."""
    listings = B.with_geo_zone(_valid(spark, tables_dir, BENCHMARK_INPUTS))
    keys = ["municipality", "lat_zone", "lng_zone", "operation"]
    return listings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        C.round_half_up(F.avg("price"), 2).alias("avg_price"),
        C.round_half_up(F.avg("price_by_area"), 2).alias("avg_price_m2"),
    )


def zone_medians_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Zone medians with bounded memory: one quantile sketch per zone and measure.

    ``percentile_approx`` returns an input value whose rank is within
    m / ``accuracy`` of the target, and its partial sketches merge after
    the shuffle, so a hot zone costs a fixed amount of memory.
    """
    listings = B.with_geo_zone(_valid(spark, tables_dir, BENCHMARK_INPUTS))
    return listings.groupBy("municipality", "lat_zone", "lng_zone").agg(
        F.count(F.lit(1)).alias("n"),
        C.round_half_up(F.percentile_approx("price", 0.5, accuracy), 2).alias("median_price"),
        C.round_half_up(F.percentile_approx("price_by_area", 0.5, accuracy), 2).alias("median_price_m2"),
        C.round_half_up(F.percentile_approx("size", 0.5, accuracy), 2).alias("median_size"),
    )


def zone_price_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price deciles per zone (rank error about n / accuracy)."""
    listings = B.with_geo_zone(_valid(spark, tables_dir, BENCHMARK_INPUTS))
    deciles = [i / 10 for i in range(1, 10)]
    return listings.groupBy("municipality", "lat_zone", "lng_zone").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", deciles, accuracy).alias("price_deciles"),
    )


def distinct_listings_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listing codes ever seen per municipality (HyperLogLog++)."""
    raw = _raw(spark, tables_dir)
    return raw.groupBy("municipality").agg(F.approx_count_distinct("propertyCode", rsd).alias("approx_listings"))


# Indicators --------------------------------------------------------------


def _type_averages(listings: DataFrame, cfg: ValuationConfig = DEFAULT) -> DataFrame:
    return listings.groupBy(*cfg.type_keys).agg(C.round_half_up(F.avg("price"), 2).alias("avg_price_type"))


def price_deviation_zone_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid listing's price against its zone average, in percent."""
    return _frame(spark, tables_dir).select("property_code", "avg_price_zone", "price_deviation_zone_pct")


def price_m2_deviation_zone_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid listing's stated price per m2 against its zone average, in percent."""
    frame = S.zone_average_scores(_shared_valid(spark, tables_dir))
    return frame.select(
        "property_code",
        "avg_price_m2_zone",
        C.pct_deviation("price_by_area", "avg_price_m2_zone").alias("price_m2_deviation_zone_pct"),
    )


def price_deviation_type_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid listing's price against the average of its type and operation, in percent."""
    listings = _shared_valid(spark, tables_dir)
    joined = listings.join(materialize(_type_averages(listings)), list(DEFAULT.type_keys), "left")  # stored, so its real size decides
    return joined.select(
        "property_code", "avg_price_type", C.pct_deviation("price", "avg_price_type").alias("price_deviation_type_pct")
    )


def competitiveness_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value-for-money index of every valid listing; higher is better."""
    return _frame(spark, tables_dir).select("property_code", "competitiveness_index")


def opportunity_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opportunity, Market or Overvalued for every valid listing."""
    return _frame(spark, tables_dir).select("property_code", "premium_features_count", "opportunity_classification")


def enriched_listings(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The 62-column enriched table: one row per valid staging listing."""
    staging = materialize(clean.build_staging(_raw(spark, tables_dir), run_ts))
    return S.enrich(staging)


# Reports -----------------------------------------------------------------


def analysis_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis frame: valid listings with the thirteen report columns."""
    return _frame(spark, tables_dir)


def opportunities_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid listings classified as opportunities."""
    return R.opportunities_only(_frame(spark, tables_dir)).select(
        "property_code", "price", "avg_price_zone", "premium_features_count"
    )


def classification_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid listings per class with each class share."""
    return R.classification_distribution(_frame(spark, tables_dir))


def municipality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per municipality: mean deviation from zone, listings and mean price."""
    return R.municipality_summary(_frame(spark, tables_dir))


def municipality_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities from most underpriced to most overpriced."""
    return R.municipality_ranking(_frame(spark, tables_dir))


def features_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid listings by premium feature count and class."""
    return R.features_crosstab(_frame(spark, tables_dir))


def opportunity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opportunities as a percentage of valid listings."""
    return R.opportunity_share(_frame(spark, tables_dir))


def average_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean deviation from the zone average over opportunities."""
    return R.average_discount(_frame(spark, tables_dir))


def modal_feature_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature count most opportunities have."""
    return R.modal_feature_count(_frame(spark, tables_dir))


def top_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten opportunities with the best value-for-money index."""
    return R.top_opportunities(_frame(spark, tables_dir))


def top_opportunities_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-ten opportunity ranking with the report columns."""
    return R.top_opportunities_report(_frame(spark, tables_dir))


def top_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The municipality holding most opportunities."""
    return R.top_municipality(_frame(spark, tables_dir))


def investment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row headline: opportunity share, discount, modal features, top municipality."""
    return R.investment_summary(_frame(spark, tables_dir))


