"""Zone and property-type benchmarks, and their joins back to listings.

A zone is a grid cell of ``grid_decimals`` places inside one
municipality; a type group is a property type within an operation.
Benchmarks are aggregated once per group and then joined to every valid
listing, rather than computed with a window over each group, so a large
group never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.config import DEFAULT, ValuationConfig
from tasador.functions.columns import round_half_up
from tasador.session import materialize

ZONE_MEASURES = (
    "avg_price_zone",
    "median_price_zone",
    "min_price_zone",
    "max_price_zone",
    "stddev_price_zone",
    "avg_price_m2_zone",
    "median_price_m2_zone",
    "avg_size_zone",
    "median_size_zone",
    "properties_count_zone",
    "property_types_count_zone",
    "pct_parking_zone",
    "pct_pool_zone",
    "pct_terrace_zone",
    "pct_ac_zone",
    "pct_garden_zone",
)

TYPE_MEASURES = (
    "avg_price_type",
    "median_price_type",
    "min_price_type",
    "max_price_type",
    "avg_price_m2_type",
    "median_price_m2_type",
    "properties_count_type",
)


def with_geo_zone(df: DataFrame, cfg: ValuationConfig = DEFAULT) -> DataFrame:
    """Snap coordinates to the zone grid, half away from zero."""
    return df.withColumn("lat_zone", round_half_up("latitude", cfg.grid_decimals)).withColumn(
        "lng_zone", round_half_up("longitude", cfg.grid_decimals)
    )


def _value_bucket(v: Column, per_octave: int) -> Column:
    """Order-preserving bucket of a double: narrow log-scale ranges of its magnitude.

    Used to split the values of one group over many tasks while keeping
    each bucket a contiguous range, so ranks can be added up bucket by
    bucket.
    """
    finite = F.abs(v) < float("inf")
    mag = F.when(finite, F.floor(F.log2(F.abs(v)) * per_octave) + 1_000_000).otherwise(F.lit(1 << 40))
    return F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0)).cast("long")


def exact_lower_medians(df: DataFrame, keys: list[str], measures: dict[str, Column], per_octave: int = 256) -> DataFrame:
    """Exact lower median of several measures per group of ``keys``, NULLs skipped.

    See ``exact_lower_medians_by`` for the method.  Returns one row per
    group with the group keys and one column per measure.
    """
    return exact_lower_medians_by(df, [(keys, measures)], per_octave)[0]


def exact_lower_medians_by(
    df: DataFrame, groupings: list[tuple[list[str], dict[str, Column]]], per_octave: int = 256
) -> list[DataFrame]:
    """Exact lower medians for several groupings of the same rows, in one pass.

    The lower median of m values is the value of rank ceil(m / 2).  It is
    found without gathering any group in one place:

    1. every (grouping, group, measure, value) is stacked into one column
       set and counted per distinct value (pre-aggregated before the
       shuffle);
    2. values are split into narrow order-preserving buckets, and running
       counts are taken within (group, measure, bucket), so one big group
       is spread over as many tasks as it has buckets;
    3. bucket totals (a few rows per group) give the bucket that holds
       rank ceil(m / 2) and the rank left to find inside it;
    4. that bucket's running counts give the value.

    Groups are keyed by a struct, so NULL key values form their own group.
    Returns one DataFrame per grouping: its keys and its measures.
    """
    all_keys: list[str] = []
    for keys, _ in groupings:
        all_keys += [k for k in keys if k not in all_keys]
    types = {f.name: f.dataType for f in df.schema.fields}

    def group_key(gid: int, keys: list[str]) -> Column:
        fields = [F.lit(gid).alias("_g")]
        fields += [(F.col(k) if k in keys else F.lit(None).cast(types[k])).alias(k) for k in all_keys]
        return F.struct(*fields)

    entries = [
        F.struct(group_key(gid, keys).alias("_gk"), F.lit(name).alias("_m"), c.cast("double").alias("_v"))
        for gid, (keys, measures) in enumerate(groupings)
        for name, c in measures.items()
    ]
    stacked = df.select(F.inline(F.array(*entries))).where(F.col("_v").isNotNull())
    counted = stacked.groupBy("_gk", "_m", _value_bucket(F.col("_v"), per_octave).alias("_b"), "_v").agg(
        F.count(F.lit(1)).alias("_c")
    )
    in_bucket = Window.partitionBy("_gk", "_m", "_b")
    ranked = counted.withColumn(
        "_cum", F.sum("_c").over(in_bucket.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_bn", F.sum("_c").over(in_bucket))
    per_group = Window.partitionBy("_gk", "_m")
    buckets = (
        ranked.where(F.col("_cum") == F.col("_bn"))
        .select("_gk", "_m", "_b", "_bn")
        .withColumn(
            "_before",
            F.coalesce(F.sum("_bn").over(per_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("_target", F.floor((F.sum("_bn").over(per_group) + 1) / 2))
        .where((F.col("_before") < F.col("_target")) & (F.col("_before") + F.col("_bn") >= F.col("_target")))
        .select("_gk", "_m", "_b", (F.col("_target") - F.col("_before")).alias("_rank"))
    )
    names = [name for _, measures in groupings for name in measures]
    picked = (
        ranked.join(buckets, ["_gk", "_m", "_b"])
        .where((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_c") < F.col("_rank")))
        .groupBy("_gk")
        .agg(*[F.max(F.when(F.col("_m") == name, F.col("_v"))).alias(name) for name in names])
    )
    if len(groupings) > 1:
        picked = materialize(picked)  # one row per group, read by every grouping
    return [
        picked.where(F.col("_gk._g") == gid).select(*[F.col("_gk")[k].alias(k) for k in keys], *measures)
        for gid, (keys, measures) in enumerate(groupings)
    ]


def _flag_share(flag: str) -> Column:
    return F.avg(F.col(flag).cast("long"))


ZONE_MEDIANS = {"median_price_zone": "price", "median_price_m2_zone": "price_by_area", "median_size_zone": "size"}
TYPE_MEDIANS = {"median_price_type": "price", "median_price_m2_type": "price_by_area"}


def _zone_aggregates(zoned: DataFrame, cfg: ValuationConfig, medians: str) -> DataFrame:
    return zoned.groupBy(*cfg.zone_keys).agg(
        round_half_up(F.avg("price"), 2).alias("avg_price_zone"),
        round_half_up(F.min("price"), 2).alias("min_price_zone"),
        round_half_up(F.max("price"), 2).alias("max_price_zone"),
        round_half_up(F.stddev_samp("price"), 2).alias("stddev_price_zone"),
        round_half_up(F.avg("price_by_area"), 2).alias("avg_price_m2_zone"),
        round_half_up(F.avg("size"), 2).alias("avg_size_zone"),
        F.count(F.lit(1)).alias("properties_count_zone"),
        F.size(F.collect_set("property_type")).cast("long").alias("property_types_count_zone"),
        round_half_up(_flag_share("has_parking_space"), 2).alias("pct_parking_zone"),
        round_half_up(_flag_share("has_swimming_pool"), 2).alias("pct_pool_zone"),
        round_half_up(_flag_share("has_terrace"), 2).alias("pct_terrace_zone"),
        round_half_up(_flag_share("has_air_conditioning"), 2).alias("pct_ac_zone"),
        round_half_up(_flag_share("has_garden"), 2).alias("pct_garden_zone"),
        *_approx_medians(medians, ZONE_MEDIANS),
    )


def _type_aggregates(valid: DataFrame, cfg: ValuationConfig, medians: str) -> DataFrame:
    return valid.groupBy(*cfg.type_keys).agg(
        round_half_up(F.avg("price"), 2).alias("avg_price_type"),
        round_half_up(F.min("price"), 2).alias("min_price_type"),
        round_half_up(F.max("price"), 2).alias("max_price_type"),
        round_half_up(F.avg("price_by_area"), 2).alias("avg_price_m2_type"),
        F.count(F.lit(1)).alias("properties_count_type"),
        *_approx_medians(medians, TYPE_MEDIANS),
    )


def benchmark_tables(listings: DataFrame, cfg: ValuationConfig = DEFAULT, medians: str = "exact") -> tuple[DataFrame, DataFrame]:
    """Zone and type benchmark tables of valid listings; exact medians share one pipeline.

    ``medians='exact'`` gives the lower middle value; ``'approx'`` uses
    ``percentile_approx`` (bounded memory, rank error about 1/10000).
    """
    zoned = with_geo_zone(listings, cfg) if "lat_zone" not in listings.columns else listings
    zones = _zone_aggregates(zoned, cfg, medians)
    types = _type_aggregates(zoned, cfg, medians)
    if medians == "exact":
        zone_med, type_med = exact_lower_medians_by(
            zoned,
            [
                (list(cfg.zone_keys), {k: F.col(v) for k, v in ZONE_MEDIANS.items()}),
                (list(cfg.type_keys), {k: F.col(v) for k, v in TYPE_MEDIANS.items()}),
            ],
            cfg.median_buckets_per_octave,
        )
        zones = _attach_by_group(zones, zone_med, list(cfg.zone_keys))
        types = _attach_by_group(types, type_med, list(cfg.type_keys))
    return zones.select(*cfg.zone_keys, *ZONE_MEASURES), types.select(*cfg.type_keys, *TYPE_MEASURES)


def zone_metrics(valid: DataFrame, cfg: ValuationConfig = DEFAULT, medians: str = "exact") -> DataFrame:
    """The 16 benchmark measures of every zone, from valid listings."""
    zoned = with_geo_zone(valid, cfg) if "lat_zone" not in valid.columns else valid
    agg = _zone_aggregates(zoned, cfg, medians)
    if medians == "exact":
        keys = list(cfg.zone_keys)
        med = exact_lower_medians(zoned, keys, {k: F.col(v) for k, v in ZONE_MEDIANS.items()}, cfg.median_buckets_per_octave)
        agg = _attach_by_group(agg, med, keys)
    return agg.select(*cfg.zone_keys, *ZONE_MEASURES)


def type_metrics(valid: DataFrame, cfg: ValuationConfig = DEFAULT, medians: str = "exact") -> DataFrame:
    """The 7 benchmark measures of every (property type, operation) group."""
    agg = _type_aggregates(valid, cfg, medians)
    if medians == "exact":
        keys = list(cfg.type_keys)
        med = exact_lower_medians(valid, keys, {k: F.col(v) for k, v in TYPE_MEDIANS.items()}, cfg.median_buckets_per_octave)
        agg = _attach_by_group(agg, med, keys)
    return agg.select(*cfg.type_keys, *TYPE_MEASURES)


def _approx_medians(mode: str, targets: dict[str, str]) -> list[Column]:
    """percentile_approx columns for ``targets`` in approximate mode, none in exact mode."""
    if mode == "exact":
        return []
    if mode != "approx":
        raise ValueError(f"unknown median mode {mode!r}")
    return [round_half_up(F.percentile_approx(src, 0.5, 10000), 2).alias(name) for name, src in targets.items()]


def _attach_by_group(agg: DataFrame, med: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-group medians to per-group aggregates; NULL keys match each other."""
    cols = [c for c in med.columns if c not in keys]
    left = agg.withColumn("_gk", F.struct(*keys))
    right = med.select(F.struct(*keys).alias("_gk"), *[round_half_up(c, 2).alias(c) for c in cols])
    return left.join(right, "_gk", "left").drop("_gk")


def join_zone_metrics(listings: DataFrame, zones: DataFrame, cfg: ValuationConfig = DEFAULT) -> DataFrame:
    """Attach the zone's 16 measures to each listing (left join, plain equality).

    A NULL municipality matches no zone, so such a listing gets NULL
    measures.  The zone table grows with the data and is not hinted:
    adaptive execution broadcasts it only when its measured size is under
    the broadcast threshold, and otherwise splits a hot zone's partition
    of the listings side.
    """
    keys = list(cfg.zone_keys)
    return listings.join(zones, keys, "left")


def join_type_metrics(listings: DataFrame, types: DataFrame, cfg: ValuationConfig = DEFAULT) -> DataFrame:
    """Attach the type group's 7 measures to each listing (left join, plain equality).

    There are a dozen types, so a shuffle by type would leave most tasks idle
    and a few with all listings.  The type table is stored first: Spark then
    plans the join with its real size and sends it to the listings, as long as
    it is below the session's broadcast limit.
    """
    keys = list(cfg.type_keys)
    return listings.join(materialize(types), keys, "left")
