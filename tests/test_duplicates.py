"""Duplicate groups against a brute-force pairwise union-find."""

from __future__ import annotations

import pytest

from tasador.operators import clean
from tasador.operators.duplicates import duplicate_groups
from tasador.sources.tables import listing_extract


def brute_force(rows, tolerance_units=2000):
    pts = [
        (r["property_code"], (r["operation"], r["property_type"], r["size"], r["rooms"]), round(r["longitude"] * 1e7), round(r["latitude"] * 1e7))
        for r in rows
        if None not in (r["operation"], r["property_type"], r["size"], r["rooms"], r["latitude"], r["longitude"])
    ]
    parent = list(range(len(pts)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(pts)):
        for j in range(i + 1, len(pts)):
            a, b = pts[i], pts[j]
            if a[1] == b[1] and abs(a[2] - b[2]) <= tolerance_units and abs(a[3] - b[3]) <= tolerance_units:
                parent[find(i)] = find(j)
    groups = {}
    for i, p in enumerate(pts):
        groups.setdefault(find(i), []).append(p[0])
    out = set()
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out.add((m, min(members), len(members)))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_groups_match_pairwise_union_find(spark, tables, request):
    folder = request.getfixturevalue("sf001" if tables == "sf0.01" else "odd")
    current = clean.current_listings(listing_extract(spark, folder))
    rows = [r.asDict() for r in current.collect()]
    got = {(r.property_code, r.group_id, r.group_size) for r in duplicate_groups(current).collect()}
    assert got == brute_force(rows)


def test_cell_borders_corners_and_chains(spark):
    # Coordinates made up for the test: pairs straddling cell borders and
    # corners, exactly at and just beyond the tolerance, and a chain.
    base = ("sale", "flat", 80.0, 3)
    pts = [
        ("a1", 40.0001999, -3.0001999), ("a2", 40.0002001, -3.0000001),  # across a side
        ("b1", 40.1001999, -3.1000001), ("b2", 40.1003999, -3.0998001),  # across a corner, exactly at tolerance
        ("c1", 40.2001999, -3.2000001), ("c2", 40.2004000, -3.1998001),  # across a corner, just beyond
        ("h1", 40.5001999, -3.5000001), ("h2", 40.4999999, -3.4998001),  # across the other corner, at tolerance
        ("d1", 40.30000000, -3.30000000), ("d2", 40.30015000, -3.30000000), ("d3", 40.30030000, -3.30000000),
        ("d4", 40.30045000, -3.30000000),  # a chain: d1 and d4 are far apart but linked
        ("e1", 40.40000000, -3.40000000),
    ]
    rows = [
        {"property_code": c, "operation": base[0], "property_type": base[1], "size": base[2], "rooms": base[3], "latitude": lat, "longitude": lng}
        for c, lat, lng in pts
    ]
    rows.append({**rows[0], "property_code": "f1", "rooms": 4})
    rows.append({**rows[0], "property_code": "g1", "size": None})
    df = spark.createDataFrame(rows, "property_code string, operation string, property_type string, size double, rooms long, latitude double, longitude double")
    got = {(r.property_code, r.group_id, r.group_size) for r in duplicate_groups(df).collect()}
    assert got == brute_force(rows)
    assert {g for _, g, _ in got} == {"a1", "b1", "d1", "h1"}


def test_long_chain_is_one_group(spark):
    """A thousand listings in a row, each near the next only, form one group."""
    from tasador.operators.duplicates import duplicate_groups

    rows = [(f"{i:05d}", "sale", "flat", 80.0, 3, 40.0 + i * 0.00019, -3.7) for i in range(1000)]
    listings = spark.createDataFrame(rows, "property_code string, operation string, property_type string, size double, rooms int, latitude double, longitude double")
    groups = duplicate_groups(listings).select("group_id", "group_size").distinct().collect()
    assert [tuple(g) for g in groups] == [("00000", 1000)]
