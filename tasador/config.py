"""Tunable parameters of the valuation model, with their default values.

Everything that changes a result lives here, so a job can be rerun with
other bounds without touching the transformations.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ValuationConfig:
    # Decimal places of the grid that defines a zone: 3 places is a cell of
    # 0.001 degrees, about 111 m by 85 m at 40 degrees north.
    grid_decimals: int = 3
    # Zone keys: a grid cell inside one municipality.
    zone_keys: tuple[str, ...] = ("municipality", "lat_zone", "lng_zone")
    # Type keys: property type and operation (sale or rent).
    type_keys: tuple[str, ...] = ("property_type", "operation")
    # Price bands in euros: below 200,000 Budget, below 400,000 Mid-Range,
    # below 600,000 High-End, otherwise Premium.
    price_bounds: tuple[tuple[float, str], ...] = (
        (200000.0, "Budget"),
        (400000.0, "Mid-Range"),
        (600000.0, "High-End"),
    )
    price_top_label: str = "Premium"
    # Size bands in square metres: below 60 Small, below 100 Medium,
    # below 150 Large, otherwise Extra Large.
    size_bounds: tuple[tuple[float, str], ...] = (
        (60.0, "Small"),
        (100.0, "Medium"),
        (150.0, "Large"),
    )
    size_top_label: str = "Extra Large"
    # The five amenities that count as premium features (box room is not one).
    premium_flags: tuple[str, ...] = (
        "has_parking_space",
        "has_swimming_pool",
        "has_terrace",
        "has_air_conditioning",
        "has_garden",
    )
    # Classification: an opportunity is priced below 0.8 of its zone average
    # and has at least 2 premium features; overvalued is above 1.2 of it.
    opportunity_ratio: float = 0.8
    overvalued_ratio: float = 1.2
    min_opportunity_features: int = 2
    # Size of the top-k opportunity reports.
    top_k: int = 10
    # Buckets per doubling of a value used to split large groups when an
    # exact median is computed (about 0.3% of the value per bucket).
    median_buckets_per_octave: int = 256
    # Public name of the mart view.
    mart_name: str = "property_metrics"


DEFAULT = ValuationConfig()
