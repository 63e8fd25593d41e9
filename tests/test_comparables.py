"""Nearest comparable listings, fair-price history and neighbourhood benchmarks."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tasador.operators import comparables
from tasador.session import materialize


def test_nearest_comparables_in_a_crowded_place(spark):
    """A development with copies at one point, and scattered listings around it, against all pairs."""
    r = random.Random(3)
    spots = [(40.4001, -3.7001)] * 40 + [(40.4 + r.random() * 2e-4, -3.7 + r.random() * 2e-4) for _ in range(400)]
    spots += [(40.4 + r.gauss(0, 0.006), -3.7 + r.gauss(0, 0.006)) for _ in range(200)]
    rows = [(f"{i:04}", "sale", r.choice(("flat", "chalet", None)), lat, lng, float(r.choice((50, 60, 61, 70, 120))), 1000.0 * i + 1) for i, (lat, lng) in enumerate(spots)]
    table = spark.createDataFrame(rows, "property_code string, operation string, property_type string, latitude double, longitude double, size double, price double")

    def metres(a, b):
        north, east = math.radians(a[3] - b[3]) / 2, math.radians(a[4] - b[4]) / 2
        return round(2 * 6_371_000 * math.asin(math.sqrt(math.sin(north) ** 2 + math.cos(math.radians(a[3])) * math.cos(math.radians(b[3])) * math.sin(east) ** 2)), 1)

    expected = set()
    for a in rows:
        others = [(metres(a, b), b[0]) for b in rows if b[0] != a[0] and a[2] and a[2] == b[2] and 5 * abs(a[5] - b[5]) <= a[5]]
        expected |= {(a[0], n, code, far) for n, (far, code) in enumerate(sorted(o for o in others if o[0] <= 1000)[:5], 1)}
    found = comparables.nearest_comparables(table).collect()
    assert {(x.property_code, x.rank, x.comparable_code, x.distance_m) for x in found} == expected
    assert comparables.nearest_comparables(table.limit(0)).count() == 0


def test_dense_listings_visit_few_blocks(spark):
    """Each listing looks into a few blocks only, also when the same square kilometre holds four times as many."""
    r = random.Random(5)
    rows = [(f"{i:05}", "sale", "flat", 40.4 + r.random() * 0.009, -3.7 + r.random() * 0.012, float(r.choice((60, 66, 70, 90))), 1000.0) for i in range(12_000)]
    for n in (3_000, 12_000):
        table = spark.createDataFrame(rows[:n], "property_code string, operation string, property_type string, latitude double, longitude double, size double, price double")
        places = materialize(comparables._in_blocks(comparables._places(table, 6)))
        assert places.groupBy("block").count().agg(F.max("count")).first()[0] <= 256
        visits = comparables._visits(places, comparables._with_reach(places, 6, 1000.0))
        assert visits.select("place").distinct().count() == n and visits.count() <= 5 * n
