"""Approximate aggregates stay within their stated error against exact brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tasador.operators import clean
from tasador.operators.benchmarks import with_geo_zone
from tasador.plans import analysis as A
from tasador.sources.tables import listing_extract


def _zone_values(spark, folder, column):
    rows = with_geo_zone(clean.valid_listings(listing_extract(spark, folder))).select(
        "municipality", "lat_zone", "lng_zone", column
    ).collect()
    out = defaultdict(list)
    for r in rows:
        if r[column] is not None:
            out[(r.municipality, r.lat_zone, r.lng_zone)].append(r[column])
    return out


def _rank_ok(values, v, p):
    s = sorted(values)
    m = len(s)
    target = math.ceil(p * m)
    ranks = [i + 1 for i, x in enumerate(s) if abs(x - v) < 1e-9]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * m + 1


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_zone_medians_within_rank_error(spark, tables, request):
    folder = request.getfixturevalue("sf001" if tables == "sf0.01" else "odd")
    result = A.zone_medians_approx(spark, folder).collect()
    for column, out in (("price", "median_price"), ("price_by_area", "median_price_m2"), ("size", "median_size")):
        values = _zone_values(spark, folder, column)
        for r in result:
            key = (r.municipality, r.lat_zone, r.lng_zone)
            if values.get(key):
                assert _rank_ok(values[key], r[out], 0.5), (key, column)
            else:
                assert r[out] is None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_zone_deciles_within_rank_error(spark, tables, request):
    folder = request.getfixturevalue("sf001" if tables == "sf0.01" else "odd")
    values = _zone_values(spark, folder, "price")
    for r in A.zone_price_quantiles_approx(spark, folder).collect():
        key = (r.municipality, r.lat_zone, r.lng_zone)
        assert r.n == len(values[key])
        assert list(r.price_deciles) == sorted(r.price_deciles)
        for i, v in enumerate(r.price_deciles, start=1):
            assert _rank_ok(values[key], v, i / 10)


def test_distinct_listings_within_five_percent(spark, sf001):
    raw = listing_extract(spark, sf001)
    from pyspark.sql import functions as F

    exact = {r[0]: r[1] for r in raw.groupBy("municipality").agg(F.countDistinct("propertyCode")).collect()}
    got = {r.municipality: r.approx_listings for r in A.distinct_listings_approx(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
