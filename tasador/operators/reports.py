"""Market reports over the analysis frame.

The analysis frame is one row per valid listing with the thirteen columns
the reports use.  Each report reduces it to a small DataFrame on the
cluster; only that result ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.config import DEFAULT, ValuationConfig
from tasador.functions.columns import round_half_even_binary, round_half_up
from tasador.operators.scoring import zone_average_scores

CLASSES = ("Market", "Opportunity", "Overvalued")

ANALYSIS_COLUMNS = (
    "property_code",
    "address",
    "municipality",
    "price",
    "size",
    "rooms",
    "price_by_area",
    "price_deviation_zone_pct",
    "competitiveness_index",
    "opportunity_classification",
    "premium_features_count",
    "avg_price_zone",
    "avg_price_m2_zone",
)


def is_opportunity() -> Column:
    """True for rows classified Opportunity."""
    return F.col("opportunity_classification") == "Opportunity"


def analysis_frame(valid: DataFrame, cfg: ValuationConfig = DEFAULT) -> DataFrame:
    """Valid listings with the thirteen columns the reports use."""
    return zone_average_scores(valid, cfg).select(*ANALYSIS_COLUMNS)


def analysis_projection(mart: DataFrame) -> DataFrame:
    """The analysis frame read from the published mart: valid rows, thirteen columns."""
    return mart.where(F.col("is_valid_record")).select(*ANALYSIS_COLUMNS)


def opportunities_only(frame: DataFrame) -> DataFrame:
    """Rows classified Opportunity."""
    return frame.where(is_opportunity())


def ranked_top(frame: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` runs as a per-partition top-k and a merge of k
    rows per partition; the rank is numbered on those k rows only.
    """
    top = frame.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _opportunity_order() -> list[Column]:
    return [F.col("competitiveness_index").desc_nulls_last(), F.col("property_code").asc_nulls_last()]


def top_opportunities(frame: DataFrame, cfg: ValuationConfig = DEFAULT) -> DataFrame:
    """The opportunities with the best competitiveness index (NULL last, ties by code)."""
    top = ranked_top(opportunities_only(frame), _opportunity_order(), cfg.top_k)
    return top.select(
        F.col("rank"),
        "property_code",
        "address",
        "price",
        F.col("price_deviation_zone_pct").alias("dev"),
        F.col("premium_features_count").alias("features"),
        F.col("opportunity_classification").alias("class"),
    )


def top_opportunities_report(frame: DataFrame, cfg: ValuationConfig = DEFAULT) -> DataFrame:
    """The same ranking with the report's columns."""
    top = ranked_top(opportunities_only(frame), _opportunity_order(), cfg.top_k)
    return top.select(
        "rank",
        "address",
        "municipality",
        "price",
        "size",
        F.col("price_deviation_zone_pct").alias("dev"),
        F.col("competitiveness_index").alias("idx"),
        F.col("premium_features_count").alias("features"),
    )


def classification_distribution(frame: DataFrame) -> DataFrame:
    """Listings per class with each class's share of all valid listings, in percent to 1 place."""
    counts = frame.groupBy("opportunity_classification").agg(F.count(F.lit(1)).alias("listings"))
    # At most three rows reach this window.
    total = F.sum("listings").over(Window.partitionBy())
    return counts.select(
        "opportunity_classification",
        "listings",
        round_half_up(F.col("listings") * 100.0 / total, 1).alias("pct"),
    )


def municipality_summary(frame: DataFrame) -> DataFrame:
    """Per municipality: mean deviation from zone, listings and mean price (halves to even)."""
    return (
        frame.where(F.col("municipality").isNotNull())
        .groupBy("municipality")
        .agg(
            round_half_even_binary(F.avg("price_deviation_zone_pct"), 2).alias("avg_price_deviation"),
            F.count("property_code").alias("property_count"),
            round_half_even_binary(F.avg("price"), 2).alias("avg_price"),
        )
    )


def municipality_ranking(frame: DataFrame) -> DataFrame:
    """Municipalities from most underpriced to most overpriced against their zones."""
    summary = municipality_summary(frame).select("municipality", F.col("avg_price_deviation").alias("avg_dev"))
    # One row per municipality: a bounded, small input for a global rank.
    order = Window.orderBy(F.col("avg_dev").asc_nulls_last(), F.col("municipality"))
    return summary.select(
        F.row_number().over(order).alias("rank"),
        "municipality",
        "avg_dev",
        (F.col("avg_dev") < 0).alias("below_market"),
    )


def features_crosstab(frame: DataFrame) -> DataFrame:
    """Listings per feature count and class, one column per class, 0 where none."""
    return (
        frame.where(F.col("premium_features_count").isNotNull())
        .groupBy("premium_features_count")
        .pivot("opportunity_classification", list(CLASSES))
        .agg(F.count(F.lit(1)))
        .fillna(0, subset=list(CLASSES))
        .select("premium_features_count", *[F.col(c).cast("long").alias(c) for c in CLASSES])
    )


def _share_column() -> Column:
    n = F.count(F.lit(1))
    return F.when(n > 0, round_half_up(F.count_if(is_opportunity()) * 100.0 / n, 1))


def opportunity_share(frame: DataFrame) -> DataFrame:
    """Opportunities as a percentage of valid listings, to 1 place; NULL without listings."""
    return frame.agg(_share_column().alias("opportunity_share"))


def average_discount(frame: DataFrame) -> DataFrame:
    """Mean deviation from the zone average over opportunities, to 1 place."""
    return opportunities_only(frame).agg(round_half_up(F.avg("price_deviation_zone_pct"), 1).alias("average_discount"))


def _most_frequent(frame: DataFrame, key: str, count_name: str) -> DataFrame:
    """The non-NULL ``key`` value on most rows, smallest on ties; no row on empty input."""
    counts = frame.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(1)


def modal_feature_count(frame: DataFrame) -> DataFrame:
    """The feature count held by most opportunities, smallest on ties."""
    return _most_frequent(opportunities_only(frame), "premium_features_count", "_n").select(
        F.col("premium_features_count").alias("modal_features")
    )


def top_municipality(frame: DataFrame) -> DataFrame:
    """The municipality holding most opportunities, smallest name on ties."""
    return _most_frequent(opportunities_only(frame), "municipality", "opportunities")


def investment_summary(frame: DataFrame) -> DataFrame:
    """One-row headline: opportunity share, average discount, modal features, top municipality.

    The two "most frequent" answers are scalar subqueries over small
    grouped results, so the headline is one aggregate over the frame.
    """
    opp = opportunities_only(frame)
    modal = _most_frequent(opp, "premium_features_count", "_n")
    top = _most_frequent(opp, "municipality", "_n")
    n = F.count(F.lit(1))
    return frame.agg(
        F.when(n > 0, F.count_if(is_opportunity()) * 100.0 / n).alias("opportunity_share"),
        F.avg(F.when(is_opportunity(), F.col("price_deviation_zone_pct"))).alias("average_discount"),
    ).select(
        "opportunity_share",
        "average_discount",
        modal.select("premium_features_count").scalar().alias("modal_features"),
        top.select("municipality").scalar().alias("top_municipality"),
        top.select("_n").scalar().alias("top_count"),
    )
