"""Reference SQL (DuckDB dialect) for the jobs that follow listings to their end."""

from __future__ import annotations

_DAYS = """
seen AS (SELECT *, CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS run_date FROM listing_extract),
span AS (SELECT max(run_date) AS last_day FROM seen)"""

MARKET_SURVIVAL = f"""WITH {_DAYS},
now AS (
  SELECT propertyCode, municipality, operation FROM seen WHERE propertyCode IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY propertyCode ORDER BY extracted_at DESC, page_num, item_index) = 1
),
codes AS (SELECT propertyCode, min(run_date) AS f, max(run_date) AS l FROM seen WHERE propertyCode IS NOT NULL GROUP BY 1),
stays AS (
  SELECT municipality, operation, CAST(l - f AS INT) AS days, (SELECT last_day FROM span) - l > 14 AS went
  FROM codes JOIN now USING (propertyCode) WHERE municipality IS NOT NULL AND operation IS NOT NULL
),
steps AS (
  SELECT d.municipality, d.operation, d.days, count(*) AS at_risk, count(*) FILTER (WHERE s.days = d.days AND s.went) AS gone
  FROM (SELECT DISTINCT municipality, operation, days FROM stays WHERE went) d
  JOIN stays s ON s.municipality = d.municipality AND s.operation = d.operation AND s.days >= d.days GROUP BY 1, 2, 3
)
SELECT *, product(1 - gone / at_risk) OVER (PARTITION BY municipality, operation ORDER BY days) AS share_listed FROM steps"""

REPLAYED_CLASSES = f"""WITH {_DAYS},
runs AS (
  SELECT * FROM seen WHERE propertyCode IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_date, propertyCode ORDER BY extracted_at DESC, page_num, item_index) = 1
),
valid AS (
  SELECT propertyCode, run_date, price, municipality,
    sign(latitude) * floor(abs(latitude) * 1000 + 0.5) AS lat, sign(longitude) * floor(abs(longitude) * 1000 + 0.5) AS lng,
    CAST(hasParkingSpace AS INT) + CAST(hasSwimmingPool AS INT) + CAST(hasTerrace AS INT) + CAST(hasAirConditioning AS INT)
      + CAST(hasGarden AS INT) AS features
  FROM runs WHERE status IS NOT NULL AND price > 0 AND NOT isnan(price) AND size > 0 AND NOT isnan(size)
    AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
),
zones AS (SELECT run_date, municipality, lat, lng, floor(avg(price) * 100 + 0.5) / 100 AS avg_zone FROM valid GROUP BY ALL),
classed AS (
  SELECT v.*, CASE WHEN price < 0.8 * avg_zone AND features >= 2 THEN 'Opportunity' WHEN price > 1.2 * avg_zone THEN 'Overvalued' ELSE 'Market' END AS class
  FROM valid v LEFT JOIN zones z ON v.run_date = z.run_date AND v.municipality = z.municipality AND v.lat = z.lat AND v.lng = z.lng
)
SELECT propertyCode AS property_code, min(run_date) AS first_run, arg_min(class, run_date) AS first_class,
  arg_min(price, run_date) AS first_price, arg_max(price, run_date) AS last_price,
  count(*) FILTER (WHERE class = 'Opportunity') AS opportunity_runs, any_value(l.last_seen) AS last_seen,
  (SELECT last_day FROM span) - any_value(l.last_seen) > 14 AS gone
FROM classed JOIN (SELECT propertyCode, max(run_date) AS last_seen FROM seen GROUP BY 1) l USING (propertyCode) GROUP BY 1"""
