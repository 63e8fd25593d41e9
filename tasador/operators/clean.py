"""Cleaning layer: typing, deduplication, key filter and validity flag.

raw listings -> base (one row per code, typed) -> staging (codes with a
status, flagged valid or invalid, stamped with the run time).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.functions.columns import is_valid_listing, nan_to_null, whole_number
from tasador.schema import (
    BOOLEAN_COLUMNS,
    CLEAN_LISTING_COLUMNS,
    DOUBLE_COLUMNS,
    FETCH_ORDER_COLUMNS,
    RAW_LISTING_COLUMNS,
    WHOLE_NUMBER_COLUMNS,
    snake_case,
)


def fetch_order(columns=FETCH_ORDER_COLUMNS) -> list[Column]:
    """Latest fetch first: newest extracted_at, then lowest page, position, landing time."""
    order = []
    for c in columns:
        order.append(F.col(c).desc_nulls_last() if c == "extracted_at" else F.col(c).asc_nulls_last())
    return order


def content_hash(df: DataFrame, exclude: set[str]) -> Column:
    """64-bit hash of the row's listing columns but those in ``exclude``."""
    return F.xxhash64(*[c for c in RAW_LISTING_COLUMNS if c in df.columns and c not in exclude])


def tie_break(df: DataFrame, exclude: set[str]) -> list[Column]:
    """Last sort key for fetches tied on every ordering column: a hash of the row's content.

    Any tied fetch may be kept; hashing makes the choice the same on
    every run while only one long, not every text column, has to travel
    through the shuffle with the row.
    """
    return [content_hash(df, exclude).asc()]


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column] | None = None, rn: str = "rn") -> DataFrame:
    """Keep the first row per key under ``order`` and add ``rn`` = 1.

    The default order is the latest fetch (see ``fetch_order``), with the
    listing columns as a last tie-break so reruns keep the same row.

    ``row_number`` followed by ``rn = 1`` is planned with a partial group
    limit before the shuffle, so a key repeated on many rows (or the NULL
    key) ships at most one row per input partition: a hot key cannot
    swamp one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if order is None:
        order = fetch_order([c for c in FETCH_ORDER_COLUMNS if c in df.columns]) + tie_break(df, set(keys))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1)


def dedupe_listings(raw: DataFrame) -> DataFrame:
    """One raw row per propertyCode (all NULL codes form one group), the latest fetch, plus rn = 1."""
    return latest_per_key(raw, "propertyCode")


def clean_column(raw_name: str, strict: bool = True) -> Column:
    """Raw column under its snake_case name and declared type; NaN becomes NULL.

    Casts are strict by default: a value that does not convert (text that
    is not a number, a fractional room count) fails the job.  With
    ``strict=False`` such values become NULL instead.
    """
    c = F.col(raw_name)

    def to(t: str) -> Column:
        return c.cast(t) if strict else c.try_cast(t)

    if raw_name in DOUBLE_COLUMNS:
        c = nan_to_null(to("double"))
    elif raw_name in WHOLE_NUMBER_COLUMNS:
        c = whole_number(to("double"), raw_name, strict)
    elif raw_name in BOOLEAN_COLUMNS:
        c = to("boolean")
    else:
        c = c.cast("string")
    return c.alias(snake_case(raw_name))


def normalize_listings(
    raw: DataFrame, keep: tuple[str, ...] = ("extracted_at", "page_num", "item_index"), strict: bool = True
) -> DataFrame:
    """The 27 listing columns renamed to snake_case and typed, row for row, then ``keep`` unchanged."""
    extra = [F.col(c) for c in keep if c in raw.columns]
    return raw.select(*[clean_column(c, strict) for c in RAW_LISTING_COLUMNS], *extra)


def require_key_and_status(df: DataFrame, key: str = "property_code", status: str = "status") -> DataFrame:
    """Drop rows without a listing code or a status; any status value, even empty, passes."""
    return df.where(F.col(key).isNotNull() & F.col(status).isNotNull())


def with_validity_flag(df: DataFrame, name: str = "is_valid_record") -> DataFrame:
    """Add the validity flag: positive price and size and both coordinates present."""
    return df.withColumn(name, is_valid_listing())


def stamp_processed_at(df: DataFrame, run_ts: dt.datetime | Column | None, name: str = "processed_at") -> DataFrame:
    """Add one processing time for the whole run (never NULL)."""
    value = run_ts if isinstance(run_ts, Column) else (F.lit(run_ts).cast("timestamp") if run_ts else F.current_timestamp())
    return df.withColumn(name, value)


def latest_extract_time(raw: DataFrame) -> Column:
    """Scalar subquery: start time of the newest extract in ``raw``.

    Used as the default run time so a rerun on the same input gives the
    same tables.
    """
    return raw.agg(F.max("extracted_at")).scalar()


def build_base(raw: DataFrame) -> DataFrame:
    """Base layer: latest fetch per code, typed and renamed, then rn (always 1)."""
    latest = dedupe_listings(raw)
    return latest.select(*[clean_column(c) for c in RAW_LISTING_COLUMNS], F.col("rn"))


def base_codes(raw: DataFrame) -> DataFrame:
    """The codes of the base layer, one row each, without reading what the layer's other columns need."""
    return dedupe_listings(_raw_subset(raw, {"property_code", "status"})).select(F.col("propertyCode").alias("property_code"))


def base_query(source: str, columns: list[str]) -> str:
    """The base layer as SQL text over ``source``, for a view that outlasts the session; the same rows as ``build_base``."""

    def cleaned(name: str) -> str:
        if name in DOUBLE_COLUMNS | WHOLE_NUMBER_COLUMNS:
            value = f"nullif(CAST({name} AS DOUBLE), double('NaN'))"
            if name in WHOLE_NUMBER_COLUMNS:
                value = f"CASE WHEN {value} <> floor({value}) THEN raise_error('{name} is not a whole number') ELSE CAST({value} AS BIGINT) END"
        else:
            value = f"CAST({name} AS {'BOOLEAN' if name in BOOLEAN_COLUMNS else 'STRING'})"
        return f"{value} AS {snake_case(name)}"

    order = [f"{c} {'DESC' if c == 'extracted_at' else 'ASC'} NULLS LAST" for c in FETCH_ORDER_COLUMNS if c in columns]
    content = ", ".join(c for c in RAW_LISTING_COLUMNS if c in columns and c != "propertyCode")
    latest = f"SELECT *, row_number() OVER (PARTITION BY propertyCode ORDER BY {', '.join(order)}, xxhash64({content})) AS rn FROM {source}"
    return f"SELECT {', '.join(map(cleaned, RAW_LISTING_COLUMNS))}, rn FROM ({latest}) WHERE rn = 1"


def _raw_subset(raw: DataFrame, clean_names: set[str]) -> DataFrame:
    """The raw columns behind ``clean_names`` plus the fetch-order columns, selected before deduplication.

    Selecting first lets the Parquet scan read only these columns; the
    tie-break hash then covers them only, which still makes the kept
    values the same on every run.
    """
    raw_cols = [c for c in RAW_LISTING_COLUMNS if snake_case(c) in clean_names]
    return raw.select(*raw_cols, *[c for c in FETCH_ORDER_COLUMNS if c in raw.columns])


def current_listings(raw: DataFrame, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Latest fetch per non-NULL code, kept only when that fetch has a status.

    ``columns`` (clean names) limits the output, and what is read, to
    those columns; by default all 27 listing columns are returned.
    """
    if columns is not None:
        raw = _raw_subset(raw, set(columns) | {"property_code", "status"})
    latest = dedupe_listings(raw)
    cleaned = latest.select(*[clean_column(c) for c in RAW_LISTING_COLUMNS if c in latest.columns])
    current = require_key_and_status(cleaned)
    return current if columns is None else current.select(*columns)


def build_staging(raw: DataFrame, run_ts: dt.datetime | Column | None = None) -> DataFrame:
    """Staging layer: current listings, flagged valid or invalid, stamped with the run time.

    ``run_ts`` defaults to the newest extract time of the input, so a rerun
    on the same input is reproducible.
    """
    ts = run_ts if run_ts is not None else latest_extract_time(raw)
    staged = with_validity_flag(current_listings(raw))
    return stamp_processed_at(staged, ts).select(*CLEAN_LISTING_COLUMNS, "is_valid_record", "processed_at")


def valid_only(staging: DataFrame) -> DataFrame:
    """Valid listings only; benchmarks are computed after this filter."""
    return staging.where(F.col("is_valid_record"))


VALIDITY_INPUTS = ("price", "size", "latitude", "longitude")


def valid_listings(raw: DataFrame, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Valid current listings, without the staging stamps (all 27 columns, or ``columns``)."""
    if columns is None:
        return current_listings(raw).where(is_valid_listing())
    current = current_listings(raw, tuple(dict.fromkeys([*columns, *VALIDITY_INPUTS])))
    return current.where(is_valid_listing()).select(*columns)
