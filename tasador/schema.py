"""Column names and types of the raw and cleaned listing tables."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The 27 listing columns in table order, as the search API names them.
RAW_LISTING_COLUMNS: tuple[str, ...] = (
    "propertyCode",
    "price",
    "propertyType",
    "operation",
    "size",
    "rooms",
    "bathrooms",
    "address",
    "province",
    "municipality",
    "locationId",
    "latitude",
    "longitude",
    "url",
    "description",
    "status",
    "phoneNumberForMobileDialing",
    "contactName",
    "userType",
    "hasParkingSpace",
    "priceByArea",
    "hasSwimmingPool",
    "hasTerrace",
    "hasAirConditioning",
    "hasBoxRoom",
    "hasGarden",
    "origin_location_name",
)

# Keys a listing object of an API page is expected to carry: every raw
# column except origin_location_name, which the extractor adds.
PAYLOAD_KEYS: tuple[str, ...] = RAW_LISTING_COLUMNS[:-1]

DOUBLE_COLUMNS = frozenset({"price", "size", "latitude", "longitude", "priceByArea"})
WHOLE_NUMBER_COLUMNS = frozenset({"rooms", "bathrooms"})
BOOLEAN_COLUMNS = frozenset(
    {"hasParkingSpace", "hasSwimmingPool", "hasTerrace", "hasAirConditioning", "hasBoxRoom", "hasGarden"}
)

# Columns that order the fetches of one listing: the latest run first, then
# the position on the result pages, then landing time.
FETCH_ORDER_COLUMNS: tuple[str, ...] = ("extracted_at", "page_num", "item_index", "loaded_at")


def snake_case(name: str) -> str:
    """camelCase to snake_case: propertyCode -> property_code."""
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()


CLEAN_LISTING_COLUMNS: tuple[str, ...] = tuple(snake_case(c) for c in RAW_LISTING_COLUMNS)


def raw_type(name: str) -> T.DataType:
    """Declared Spark type of a raw listing column."""
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    if name in WHOLE_NUMBER_COLUMNS:
        return T.LongType()
    if name in BOOLEAN_COLUMNS:
        return T.BooleanType()
    return T.StringType()


# Schema of one listing object inside an API page.  Numbers that the API
# may send as text are read as strings first and cast afterwards.
PAYLOAD_LISTING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c in DOUBLE_COLUMNS | WHOLE_NUMBER_COLUMNS else raw_type(c)) for c in PAYLOAD_KEYS]
)
