"""Reference SQL (DuckDB dialect) for the nearest comparable listings."""

from __future__ import annotations

NEAREST_COMPARABLES = """WITH latest AS (
  SELECT propertyCode AS code, operation, propertyType AS kind, status,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price, CASE WHEN isnan(size) THEN NULL ELSE size END AS size,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lng
  FROM listing_extract WHERE propertyCode IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY propertyCode ORDER BY extracted_at DESC, page_num, item_index) = 1
),
valid AS (SELECT * FROM latest WHERE status IS NOT NULL AND price > 0 AND size > 0 AND lat IS NOT NULL AND lng IS NOT NULL),
pairs AS (
  SELECT a.code AS property_code, b.code AS comparable_code, b.price / b.size AS comparable_price_m2,
         round(2 * 6371000 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ** 2))), 1) AS distance_m
  FROM valid a JOIN valid b ON a.operation = b.operation AND a.kind = b.kind AND a.code <> b.code AND 5 * abs(b.size - a.size) <= a.size
)
SELECT property_code, CAST(row_number() OVER (PARTITION BY property_code ORDER BY distance_m, comparable_code) AS INT) AS rank,
       comparable_code, distance_m, comparable_price_m2
FROM pairs WHERE distance_m <= 1000
QUALIFY rank <= 5"""
