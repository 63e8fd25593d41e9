"""The nearest comparable listings of every listing, exactly and without comparing all pairs.

Listings lie in blocks of at most 256 neighbours of about the same size, small
where listings are dense and wide where they are sparse.  A listing's own block
bounds how far its nearest comparables may be.  It then visits only the blocks
within that reach: mostly its own and one or two beside it, however dense the
listings are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.functions.columns import round_half_up
from tasador.session import materialize

EARTH_RADIUS_M = 6_371_000.0
_BLOCK_BITS = 8  # blocks hold 2 ** 8 places
_BAND = 0.4  # listings of one block differ in the logarithm of their size by at most this
#: Sides, in degrees, of the grids that lead to the blocks around a place; each place uses the finest that suits its reach.
_SIDES = (0.0002, 0.002, 0.02)
_GROUP = ["operation", "property_type"]
_PLACE = ["place", *_GROUP, "latitude", "longitude", "size"]
_ROUNDING_M = 0.1  # distances are compared after rounding


def distance_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in metres, rounded to one decimal."""
    half = lambda degrees: F.sin(F.radians(degrees) / 2)
    north, east = half(lat1 - lat2), half(lng1 - lng2)
    chord = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east
    return round_half_up(2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(chord), F.lit(1.0))), 1)


def _is_similar(size: Column, own: Column) -> Column:
    return F.abs(size - own) * 5 <= own


def _places(listings: DataFrame, count: int) -> DataFrame:
    """One row per group, position and size, with its ``count`` smallest codes; no other code there can be an answer."""
    place = [*_GROUP, "latitude", "longitude", "size"]
    rank = F.row_number().over(Window.partitionBy(*place).orderBy("property_code"))
    first = listings.withColumn("_rank", rank).where(F.col("_rank") <= count)
    return first.groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("property_code", (F.col("price") / F.col("size")).alias("price_m2")))).alias("codes"))


def _in_blocks(places: DataFrame) -> DataFrame:
    """Number the places along a curve that keeps neighbours together; each run of 256 numbers is a block.

    Every partition's numbers start at a multiple of 256, so no block lies in two.
    """

    def spread(degrees: str) -> Column:
        """The coordinate's bits with a gap after each: its binary digits read in base 4."""
        return F.conv(F.bin(F.floor(F.col(degrees) / 0.00001).bitwiseAND(2**26 - 1)), 4, 10).cast("long")

    curve = [*_GROUP, "band", "curve"]
    keyed = places.withColumn("band", F.floor(F.log("size") / _BAND)).withColumn("curve", spread("latitude") * 2 + spread("longitude"))
    ordered = keyed.repartitionByRange(*curve).sortWithinPartitions(*curve).withColumn("place", F.monotonically_increasing_id())
    return ordered.withColumn("block", F.shiftright("place", _BLOCK_BITS)).drop("curve")


def _with_reach(places: DataFrame, count: int, radius_m: float) -> DataFrame:
    """Add ``reach``: metres within which a place surely has its ``count`` nearest, judged by its own block, or the radius."""

    def reach(block: pd.DataFrame) -> pd.DataFrame:
        lat, lng, size = np.radians(block["latitude"].to_numpy()), np.radians(block["longitude"].to_numpy()), block["size"].to_numpy()
        chord = sum((axis[:, None] - axis) ** 2 for axis in (np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)))
        chord[~(np.abs(size - size[:, None]) * 5 <= size[:, None])] = 4.0
        last = np.partition(chord, count - 1, axis=1)[:, count - 1] if len(block) >= count else np.full(len(block), 4.0)
        metres = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(np.sqrt(last) / 2, 1.0))
        return block[_PLACE].assign(reach=np.fmin(metres, radius_m) + _ROUNDING_M)

    schema = "place long, operation string, property_type string, latitude double, longitude double, size double, reach double"
    return places.select(*_PLACE, "band", "block").groupBy(*_GROUP, "band", "block").applyInPandas(reach, schema)


def _visits(places: DataFrame, reaching: DataFrame) -> DataFrame:
    """Each place with the blocks, and the grid cells (``side``, ``x``, ``y``) in them, that its reach touches."""
    sides = ("latitude", "longitude", "size")
    extent = [f(c).alias(f"{name}_{c}") for c in sides for name, f in (("low", F.min), ("high", F.max))]
    in_cells = places.withColumn("side", F.explode(F.array(*map(F.lit, _SIDES))))
    in_cells = in_cells.select("*", *[F.floor(F.col(c) / F.col("side")).alias(name) for name, c in (("x", "latitude"), ("y", "longitude"))])
    parts = in_cells.groupBy(*_GROUP, "side", "x", "y", "block").agg(*extent)

    north = F.degrees((F.col("reach") + _ROUNDING_M) / EARTH_RADIUS_M)
    east = F.col("north") / F.greatest(F.cos(F.radians(F.abs("latitude") + F.col("north"))), F.lit(0.001))
    own = reaching.withColumn("north", north).withColumn("east", east)
    fitting = F.coalesce(*[F.when(F.col("east") * 2 <= side, F.lit(side)) for side in _SIDES], F.lit(_SIDES[-1]))
    own = own.withColumn("side", fitting)
    for name, c, width in (("x", "latitude", "north"), ("y", "longitude", "east")):
        low, high = [F.floor(edge / F.col("side")) for edge in (F.col(c) - F.col(width), F.col(c) + F.col(width))]
        own = own.withColumn(name, F.explode(F.sequence(low, high)))
    met = own.join(parts, [*_GROUP, "side", "x", "y"])
    for c, low, high in (
        ("latitude", F.col("latitude") - F.col("north"), F.col("latitude") + F.col("north")),
        ("longitude", F.col("longitude") - F.col("east"), F.col("longitude") + F.col("east")),
        ("size", F.col("size") * 0.79, F.col("size") * 1.21),
    ):
        met = met.where((F.col(f"low_{c}") <= high) & (F.col(f"high_{c}") >= low))
    return met.select(*_PLACE, "reach", "north", "side", "x", "y", "block")


def nearest_comparables(listings: DataFrame, count: int = 5, radius_m: float = 1000.0) -> DataFrame:
    """The ``count`` nearest comparables of each listing: property_code, rank, comparable_code, distance_m, comparable_price_m2.

    ``listings`` has property_code (unique), operation, property_type,
    latitude, longitude, size and price.  A comparable has the same operation
    and type, lies within ``radius_m`` and differs in size by at most a fifth
    of the listing's own.  Equal distances are ranked by code.  Listings
    without an operation or type have none.  Places on two sides of the 180th
    meridian are not compared.
    """
    known = materialize(listings.where("operation is not null and property_type is not null").select("property_code", *_GROUP, "latitude", "longitude", "size", "price"))
    wanted = count + 1  # a listing is its own nearest neighbour
    places = materialize(_in_blocks(_places(known, wanted)))
    visits = _visits(places, _with_reach(places, wanted, radius_m))
    there = places.select(*_GROUP, "block", *[F.col(c).alias(f"other_{c}") for c in ("latitude", "longitude", "size")], "codes")
    in_cell = (F.floor(F.col("other_latitude") / F.col("side")) == F.col("x")) & (F.floor(F.col("other_longitude") / F.col("side")) == F.col("y"))
    close = F.abs(F.col("other_latitude") - F.col("latitude")) <= F.col("north")
    met = visits.join(there, [*_GROUP, "block"]).where(close & _is_similar(F.col("other_size"), F.col("size")) & in_cell)
    away = distance_m(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    near = met.withColumn("distance_m", away).where((F.col("distance_m") <= F.col("reach")) & (F.col("distance_m") <= radius_m))
    found = near.select("place", "distance_m", F.inline("codes"))
    rank = F.row_number().over(Window.partitionBy("place").orderBy("distance_m", "property_code"))
    nearest = found.withColumn("_rank", rank).where(F.col("_rank") <= wanted).groupBy("place").agg(
        F.array_sort(F.collect_list(F.struct("distance_m", F.col("property_code").alias("code"), "price_m2"))).alias("nearest")
    )
    by_place = places.select("place", *_GROUP, "latitude", "longitude", "size").join(nearest, "place").drop("place")
    others = F.slice(F.filter("nearest", lambda c: c["code"] != F.col("property_code")), 1, count)
    ranked = known.join(by_place, [*_GROUP, "latitude", "longitude", "size"]).select("property_code", F.posexplode(others).alias("at", "c"))
    return ranked.select("property_code", (F.col("at") + 1).alias("rank"), F.col("c.code").alias("comparable_code"), "c.distance_m", F.col("c.price_m2").alias("comparable_price_m2"))
