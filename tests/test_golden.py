"""A hand-worked case: boundaries, NULL paths and duplicates with known answers.

The listings are made up for the test.  All rows share one extraction
time, so the position on the result pages decides which duplicate is
kept (the first one).
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tasador.operators import clean
from tasador.operators.scoring import enrich
from tests.conftest import data_root

T, F_, N = True, False, None
RUN = dt.datetime(2026, 3, 1, 6, 0)

# code, price, size, price_by_area, type, municipality, latitude, longitude, status, flags
ROWS = [
    ("g1", 150000.0, 50.0, 3000.0, "flat", "Alpha", 40.3051, -3.7321, "good", (T, T, F_, F_, F_)),
    ("g2", 200000.0, 100.0, 2000.0, "flat", "Alpha", 40.3049, -3.7319, "good", (N, T, T, T, T)),
    ("g3", 250000.0, 60.0, 4000.0, "flat", "Alpha", 40.3052, -3.7322, "good", (F_, F_, F_, F_, F_)),
    ("g4", 600000.0, 150.0, 4000.0, "house", "Alpha", 40.3048, -3.7318, "good", (T, T, T, T, F_)),
    ("g5", 400000.0, 80.0, 5000.0, "flat", "Beta", 40.3051, -3.7321, "good", (T, T, T, T, T)),
    ("g6", 100000.0, 40.0, 2500.0, None, None, 40.3051, -3.7321, "good", (T, T, F_, F_, F_)),
    ("g7", 80000.0, 40.0, 0.0, "studio", "Alpha", 40.3101, -3.7401, "good", (T, T, F_, F_, F_)),
    ("g8", 120000.0, 60.0, 2000.0, "studio", "Alpha", 40.3099, -3.7399, "good", (T, F_, F_, F_, F_)),
    ("g9", None, 70.0, 3000.0, "flat", "Alpha", 40.3051, -3.7321, "good", (F_,) * 5),
    ("g10", 100000.0, 0.0, 3000.0, "flat", "Alpha", 40.3051, -3.7321, "good", (F_,) * 5),
    ("g11", 100000.0, 70.0, 3000.0, "flat", "Alpha", None, -3.7321, "good", (F_,) * 5),
    ("g12", 100000.0, 70.0, 3000.0, "flat", "Alpha", 40.3051, -3.7321, None, (F_,) * 5),
    ("g12", 100000.0, 70.0, 3000.0, "flat", "Alpha", 40.3051, -3.7321, "good", (F_,) * 5),
    ("g1", 999000.0, 50.0, 3000.0, "flat", "Alpha", 40.3051, -3.7321, "good", (T, T, F_, F_, F_)),
    (None, 100000.0, 70.0, 3000.0, "flat", "Alpha", 40.3051, -3.7321, "good", (F_,) * 5),
    (None, 110000.0, 70.0, 3000.0, "flat", "Alpha", 40.3051, -3.7321, "good", (F_,) * 5),
]

# code: price segment, size segment, features, dev zone, dev m2 zone, dev type, index, class
EXPECTED = {
    "g1": ("Budget", "Small", 2, -50.0, -7.69, -40.0, 0.433, "Opportunity"),
    "g2": ("Mid-Range", "Large", None, -33.33, -38.46, -20.0, None, "Market"),
    "g3": ("Mid-Range", "Medium", 0, -16.67, 23.08, 0.0, 0.0, "Market"),
    "g4": ("Premium", "Extra Large", 4, 100.0, 23.08, 0.0, 0.65, "Overvalued"),
    "g5": ("High-End", "Medium", 5, 0.0, 0.0, 60.0, 1.0, "Market"),
    "g6": ("Budget", "Small", 2, None, None, None, None, "Market"),
    "g7": ("Budget", "Small", 2, -20.0, -100.0, -20.0, None, "Market"),
    "g8": ("Budget", "Medium", 1, 20.0, 100.0, 20.0, 0.1, "Market"),
}


@pytest.fixture(scope="module")
def raw(spark):
    schema = spark.read.parquet(os.path.join(data_root(), "sf0.001", "listing_extract.parquet")).schema
    records = []
    for pos, (code, price, size, ppa, ptype, muni, lat, lng, status, flags) in enumerate(ROWS):
        parking, pool, terrace, ac, garden = flags
        records.append(
            {
                "propertyCode": code, "price": price, "propertyType": ptype, "operation": "sale", "size": size,
                "rooms": 2.0, "bathrooms": 1.0, "address": f"Calle {pos}", "province": "P", "municipality": muni,
                "locationId": "L", "latitude": lat, "longitude": lng, "url": "u", "description": "d", "status": status,
                "phoneNumberForMobileDialing": "0", "contactName": "c", "userType": "private",
                "hasParkingSpace": parking, "priceByArea": ppa, "hasSwimmingPool": pool, "hasTerrace": terrace,
                "hasAirConditioning": ac, "hasBoxRoom": False, "hasGarden": garden, "origin_location_name": "A",
                "page_num": 1, "item_index": pos, "extracted_at": RUN, "loaded_at": RUN,
            }
        )
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in records], schema)


def test_layer_sizes(raw):
    assert raw.count() == 16
    assert clean.build_base(raw).count() == 13
    staging = clean.build_staging(raw)
    assert staging.count() == 11
    assert enrich(staging).count() == 8


def test_first_duplicate_survives_and_status_filter_runs_after_dedupe(raw):
    base = {r.property_code: r for r in clean.build_base(raw).collect()}
    assert base["g1"].price == 150000.0
    assert base["g12"].status is None
    assert "g12" not in {r.property_code for r in clean.build_staging(raw).collect()}


def test_indicators(raw):
    rows = {r.property_code: r for r in enrich(clean.build_staging(raw)).collect()}
    assert set(rows) == set(EXPECTED)
    for code, want in EXPECTED.items():
        r = rows[code]
        got = (
            r.price_segment, r.size_segment, r.premium_features_count, r.price_deviation_zone_pct,
            r.price_m2_deviation_zone_pct, r.price_deviation_type_pct, r.competitiveness_index, r.opportunity_classification,
        )
        assert got == want, code


def test_zone_measures(raw):
    g1 = {r.property_code: r for r in enrich(clean.build_staging(raw)).collect()}["g1"]
    assert (g1.avg_price_zone, g1.median_price_zone, g1.stddev_price_zone) == (300000.0, 200000.0, 204124.15)
    assert (g1.avg_price_m2_zone, g1.pct_parking_zone, g1.properties_count_zone, g1.property_types_count_zone) == (3250.0, 0.67, 4, 2)


def test_casts_are_strict_unless_asked(spark):
    from tasador.schema import RAW_LISTING_COLUMNS

    # Raw text values made up for the test, as a CSV extract would carry them.
    given = [
        {"propertyCode": "1", "price": "100.0", "rooms": "3.0", "hasGarden": "x"},
        {"propertyCode": "2", "price": "abc", "rooms": "2.5", "hasGarden": "true"},
    ]
    schema = ", ".join(f"{c} string" for c in RAW_LISTING_COLUMNS)
    raw = spark.createDataFrame([tuple(r.get(c) for c in RAW_LISTING_COLUMNS) for r in given], schema)
    loose = {r.property_code: r for r in clean.normalize_listings(raw, strict=False).collect()}
    assert (loose["1"].price, loose["1"].rooms, loose["1"].has_garden) == (100.0, 3, None)
    assert (loose["2"].price, loose["2"].rooms, loose["2"].has_garden) == (None, None, True)
    with pytest.raises(Exception):
        clean.normalize_listings(raw.where("propertyCode = '2'")).collect()
