"""Scalar column expressions: cleaning, rounding, time and scoring helpers.

All are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tasador.config import DEFAULT, ValuationConfig

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    """A column from a name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that ``NaN > 0`` cannot pass a check."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero on the decimal value of the double.

    Spark rounds a double through its shortest decimal text, so -3.7485
    becomes -3.749 and 1.005 becomes 1.01.  Computed values are first
    settled at 9 places, so binary noise such as 61.12499999999999 for an
    exact 61.125 does not flip a half.
    """
    return F.round(F.round(col(c), 9), places)


def round_half_even_binary(c: str | Column, places: int) -> Column:
    """Round halves to even on the binary value, as numpy and pandas do."""
    scale = float(10**places)
    return F.rint(col(c) * scale) / scale


def whole_number(c: str | Column, name: str, strict: bool = True) -> Column:
    """Cast a double that must hold a whole number to bigint.

    A fractional value fails the job when ``strict``, else becomes NULL.
    """
    v = nan_to_null(c)
    bad = F.raise_error(F.lit(f"{name} is not a whole number")) if strict else F.lit(None)
    return F.when(v != F.floor(v), bad).otherwise(v.cast("long"))


def utc_unix_date(ts: str | Column) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC whatever the session zone."""
    return F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(utc_unix_date(ts))


def utc_week_start(ts: str | Column) -> Column:
    """The Monday (UTC) that starts the week of a timestamp."""
    d = utc_unix_date(ts)
    # 1970-01-01 was a Thursday: (d + 3) mod 7 is 0 on Mondays.
    return F.date_from_unix_date(d - F.pmod(d + 3, F.lit(7)))


def utc_month_start(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Hours from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / float(MICROS_PER_HOUR)


def is_valid_listing(price: str = "price", size: str = "size", lat: str = "latitude", lng: str = "longitude") -> Column:
    """Positive price and size and both coordinates present; never NULL.

    Coordinates are not range checked, so 0.0 passes.
    """
    ok = (nan_to_null(price) > 0) & (nan_to_null(size) > 0) & nan_to_null(lat).isNotNull() & nan_to_null(lng).isNotNull()
    return F.coalesce(ok, F.lit(False))


def banded(value: str | Column, bounds: tuple[tuple[float, str], ...], top_label: str) -> Column:
    """Label of the first band whose upper bound exceeds the value."""
    v = col(value)
    expr = None
    for bound, label in bounds:
        expr = F.when(v < bound, label) if expr is None else expr.when(v < bound, label)
    return expr.otherwise(top_label)


def price_segment(price: str | Column = "price", cfg: ValuationConfig = DEFAULT) -> Column:
    """Budget, Mid-Range, High-End or Premium."""
    return banded(price, cfg.price_bounds, cfg.price_top_label)


def size_segment(size: str | Column = "size", cfg: ValuationConfig = DEFAULT) -> Column:
    """Small, Medium, Large or Extra Large."""
    return banded(size, cfg.size_bounds, cfg.size_top_label)


def premium_features_count(cfg: ValuationConfig = DEFAULT) -> Column:
    """Number of premium amenities; NULL when any of them is unknown."""
    total = None
    for flag in cfg.premium_flags:
        term = F.col(flag).cast("long")
        total = term if total is None else total + term
    return total


def pct_deviation(value: str | Column, average: str | Column) -> Column:
    """Percentage above (+) or below (-) an average, to 2 places; NULL unless the average is positive."""
    v, a = col(value), col(average)
    return F.when(a > 0, round_half_up((v - a) / a * 100.0, 2))


def competitiveness_index(features: str | Column, price_by_area: str | Column, avg_price_m2: str | Column) -> Column:
    """Amenities per relative price: (features / 5) / (price per m2 / zone average), to 3 places."""
    f, p, a = col(features), col(price_by_area), col(avg_price_m2)
    return F.when((p > 0) & (a > 0), round_half_up((f / 5.0) / (p / a), 3))


def opportunity_class(price: str | Column, zone_avg: str | Column, features: str | Column, cfg: ValuationConfig = DEFAULT) -> Column:
    """Opportunity, Overvalued or Market against the zone's average price; never NULL."""
    p, a, f = col(price), col(zone_avg), col(features)
    return (
        F.when((p < a * cfg.opportunity_ratio) & (f >= cfg.min_opportunity_features), "Opportunity")
        .when(p > a * cfg.overvalued_ratio, "Overvalued")
        .otherwise("Market")
    )


def sha256_hex(c: str | Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes; NULL stays NULL."""
    return F.sha2(col(c), 256)


def digits_only(c: str | Column) -> Column:
    """The digits of a text, so formatting does not change a hash."""
    return F.regexp_replace(col(c), r"[^0-9]", "")
