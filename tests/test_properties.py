"""Property-based tests: exact medians, idempotent dedupe, joins that keep rows."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tasador.operators import clean
from tasador.operators.benchmarks import exact_lower_medians, join_zone_metrics, with_geo_zone, zone_metrics
from tasador.sources.tables import listing_extract

values = st.one_of(
    st.none(),
    st.sampled_from([0.0, -0.0, 1.0, 2.5, 100000.0, -3.75]),
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False),
    st.just(float("inf")),
)
rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 2), values), min_size=1, max_size=60)


def lower_median(xs):
    s = sorted(xs)
    return s[math.ceil(len(s) / 2) - 1]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, hot=st.integers(0, 200))
def test_exact_lower_median_matches_brute_force(spark, data, hot):
    # A hot group: many rows of one key with few distinct values.
    data = data + [("hot", 0, float(i % 7) * 1000.0) for i in range(hot)]
    df = spark.createDataFrame(data, "k string, j int, v double")
    got = {(r.k, r.j): r.m for r in exact_lower_medians(df, ["k", "j"], {"m": F.col("v")}, per_octave=4).collect()}
    groups = {}
    for k, j, v in data:
        groups.setdefault((k, j), [])
        if v is not None:
            groups[(k, j)].append(v)
    expected = {key: lower_median(vs) for key, vs in groups.items() if vs}
    assert got == expected


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(1, 9))
def test_dedupe_is_idempotent_and_partitioning_free(spark, odd, parts):
    raw = listing_extract(spark, odd).repartition(parts)
    once = clean.dedupe_listings(raw)
    twice = clean.dedupe_listings(once.drop("rn"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_zone_join_keeps_every_listing_once(spark, odd):
    listings = with_geo_zone(clean.valid_listings(listing_extract(spark, odd)))
    joined = join_zone_metrics(listings, zone_metrics(listings))
    assert joined.count() == listings.count()
    assert joined.where("median_price_zone < min_price_zone OR median_price_zone > max_price_zone").count() == 0
