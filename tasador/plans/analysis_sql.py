"""Reference SQL (DuckDB dialect) stating what the analysis jobs return.

Each constant is a full query over the landed tables registered as views
under their own names.  The tests run these next to the Spark jobs and
compare the results; they are specifications, not an execution path.
"""

from __future__ import annotations

from tasador.schema import RAW_LISTING_COLUMNS, snake_case


def _r(expr: str, places: int) -> str:
    """Round half away from zero on the decimal value, as the jobs do."""
    return f"CAST(round(CAST(({expr}) AS DECIMAL(38, 9)), {places}) AS DOUBLE)"


def _clean(name: str) -> str:
    out = snake_case(name)
    if name in ("price", "size", "latitude", "longitude", "priceByArea"):
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {out}"
    if name in ("rooms", "bathrooms"):
        return f"CAST({name} AS BIGINT) AS {out}"
    return f"{name} AS {out}" if out != name else name


CLEAN_SELECT = ",\n    ".join(_clean(c) for c in RAW_LISTING_COLUMNS)
VALID_PREDICATE = "price > 0 AND size > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL"
FEATURES_SUM = (
    "CAST(has_parking_space AS BIGINT) + CAST(has_swimming_pool AS BIGINT) + CAST(has_terrace AS BIGINT)"
    " + CAST(has_air_conditioning AS BIGINT) + CAST(has_garden AS BIGINT)"
)

# Fetches tied on every ordering column may resolve either way; the jobs
# pick one by a content hash, this SQL by the columns in order.  The two
# agree wherever no such exact tie exists.
TIE_BREAK = ", ".join(f"{c} ASC NULLS LAST" for c in RAW_LISTING_COLUMNS[1:])

# Latest fetch per code (NULL codes form one group), base layer, current
# listings (code and status present) and valid listings.
LISTING_LAYERS = f"""
latest AS (
  SELECT *, CAST(row_number() OVER (
      PARTITION BY propertyCode ORDER BY extracted_at DESC, page_num, item_index, loaded_at,
      {TIE_BREAK}) AS INTEGER) AS rn
  FROM listing_extract
),
base AS (
  SELECT
    {CLEAN_SELECT},
    rn
  FROM latest WHERE rn = 1
),
cur AS (SELECT * EXCLUDE (rn) FROM base WHERE property_code IS NOT NULL AND status IS NOT NULL),
valid AS (SELECT * FROM cur WHERE {VALID_PREDICATE}),
feat AS (
  SELECT *,
    {_r('latitude', 3)} AS lat_zone,
    {_r('longitude', 3)} AS lng_zone,
    {FEATURES_SUM} AS premium_features_count
  FROM valid
)"""

# The analysis frame: zone averages, deviation, index and class per valid listing.
ANALYSIS_LAYERS = f"""{LISTING_LAYERS},
zone_avg AS (
  SELECT municipality, lat_zone, lng_zone,
    {_r('avg(price)', 2)} AS avg_price_zone,
    {_r('avg(price_by_area)', 2)} AS avg_price_m2_zone
  FROM feat GROUP BY municipality, lat_zone, lng_zone
),
frame AS (
  SELECT f.*, z.avg_price_zone, z.avg_price_m2_zone,
    CASE WHEN z.avg_price_zone > 0
      THEN {_r('(f.price - z.avg_price_zone) / z.avg_price_zone * 100', 2)} END AS price_deviation_zone_pct,
    CASE WHEN f.price_by_area > 0 AND z.avg_price_m2_zone > 0
      THEN {_r('(f.premium_features_count / 5.0::DOUBLE) / (f.price_by_area / z.avg_price_m2_zone)', 3)}
      END AS competitiveness_index,
    CASE WHEN f.price < z.avg_price_zone * 0.8 AND f.premium_features_count >= 2 THEN 'Opportunity'
         WHEN f.price > z.avg_price_zone * 1.2 THEN 'Overvalued'
         ELSE 'Market' END AS opportunity_classification
  FROM feat f LEFT JOIN zone_avg z
    ON f.municipality = z.municipality AND f.lat_zone = z.lat_zone AND f.lng_zone = z.lng_zone
)"""

TABLE_SCAN = "SELECT * FROM listing_extract"

NORMALIZED_LISTINGS = f"SELECT\n    {CLEAN_SELECT},\n    extracted_at, page_num, item_index\nFROM listing_extract"

DEDUPED_LISTINGS = f"WITH {LISTING_LAYERS} SELECT * EXCLUDE (rn), rn FROM latest WHERE rn = 1"

ROWS_WITH_KEY_AND_STATUS = "SELECT * FROM listing_extract WHERE propertyCode IS NOT NULL AND status IS NOT NULL"

VALIDITY_FLAGS = f"""
SELECT propertyCode, extracted_at, page_num, item_index,
  COALESCE(
    CASE WHEN isnan(price) THEN NULL ELSE price END > 0
    AND CASE WHEN isnan(size) THEN NULL ELSE size END > 0
    AND CASE WHEN isnan(latitude) THEN NULL ELSE latitude END IS NOT NULL
    AND CASE WHEN isnan(longitude) THEN NULL ELSE longitude END IS NOT NULL, FALSE) AS is_valid_record
FROM listing_extract"""

VALID_LISTINGS = f"WITH {LISTING_LAYERS} SELECT * FROM valid"

BASE_LAYER = f"WITH {LISTING_LAYERS} SELECT * FROM base"

GEO_ZONES = f"""WITH {LISTING_LAYERS}
SELECT property_code, {_r('latitude', 3)} AS lat_zone, {_r('longitude', 3)} AS lng_zone FROM cur"""

PRICE_SEGMENTS = f"""WITH {LISTING_LAYERS}
SELECT property_code, price,
  CASE WHEN price < 200000 THEN 'Budget' WHEN price < 400000 THEN 'Mid-Range'
       WHEN price < 600000 THEN 'High-End' ELSE 'Premium' END AS price_segment
FROM valid"""

SIZE_SEGMENTS = f"""WITH {LISTING_LAYERS}
SELECT property_code, size,
  CASE WHEN size < 60 THEN 'Small' WHEN size < 100 THEN 'Medium'
       WHEN size < 150 THEN 'Large' ELSE 'Extra Large' END AS size_segment
FROM valid"""

PREMIUM_FEATURE_COUNTS = f"WITH {LISTING_LAYERS} SELECT property_code, premium_features_count FROM feat"

_ZONE_MEASURES_SQL = f"""
    {_r('avg(price)', 2)} AS avg_price_zone,
    {_r('quantile_disc(price, 0.5)', 2)} AS median_price_zone,
    {_r('min(price)', 2)} AS min_price_zone,
    {_r('max(price)', 2)} AS max_price_zone,
    {_r('stddev_samp(price)', 2)} AS stddev_price_zone,
    {_r('avg(price_by_area)', 2)} AS avg_price_m2_zone,
    {_r('quantile_disc(price_by_area, 0.5)', 2)} AS median_price_m2_zone,
    {_r('avg(size)', 2)} AS avg_size_zone,
    {_r('quantile_disc(size, 0.5)', 2)} AS median_size_zone,
    count(*) AS properties_count_zone,
    count(DISTINCT property_type) AS property_types_count_zone,
    {_r('avg(CAST(has_parking_space AS BIGINT))', 2)} AS pct_parking_zone,
    {_r('avg(CAST(has_swimming_pool AS BIGINT))', 2)} AS pct_pool_zone,
    {_r('avg(CAST(has_terrace AS BIGINT))', 2)} AS pct_terrace_zone,
    {_r('avg(CAST(has_air_conditioning AS BIGINT))', 2)} AS pct_ac_zone,
    {_r('avg(CAST(has_garden AS BIGINT))', 2)} AS pct_garden_zone"""

_TYPE_MEASURES_SQL = f"""
    {_r('avg(price)', 2)} AS avg_price_type,
    {_r('quantile_disc(price, 0.5)', 2)} AS median_price_type,
    {_r('min(price)', 2)} AS min_price_type,
    {_r('max(price)', 2)} AS max_price_type,
    {_r('avg(price_by_area)', 2)} AS avg_price_m2_type,
    {_r('quantile_disc(price_by_area, 0.5)', 2)} AS median_price_m2_type,
    count(*) AS properties_count_type"""

ZONE_METRICS = f"""WITH {LISTING_LAYERS}
SELECT municipality, lat_zone, lng_zone,{_ZONE_MEASURES_SQL}
FROM feat GROUP BY municipality, lat_zone, lng_zone"""

TYPE_METRICS = f"""WITH {LISTING_LAYERS}
SELECT property_type, operation,{_TYPE_MEASURES_SQL}
FROM valid GROUP BY property_type, operation"""

ZONE_METRICS_PER_LISTING = f"""WITH {LISTING_LAYERS},
zones AS (SELECT municipality, lat_zone, lng_zone,{_ZONE_MEASURES_SQL}
  FROM feat GROUP BY municipality, lat_zone, lng_zone)
SELECT f.property_code, z.* EXCLUDE (municipality, lat_zone, lng_zone)
FROM feat f LEFT JOIN zones z
  ON f.municipality = z.municipality AND f.lat_zone = z.lat_zone AND f.lng_zone = z.lng_zone"""

TYPE_METRICS_PER_LISTING = f"""WITH {LISTING_LAYERS},
types AS (SELECT property_type, operation,{_TYPE_MEASURES_SQL}
  FROM valid GROUP BY property_type, operation)
SELECT v.property_code, t.* EXCLUDE (property_type, operation)
FROM valid v LEFT JOIN types t ON v.property_type = t.property_type AND v.operation = t.operation"""

ZONE_METRICS_BY_OPERATION = f"""WITH {LISTING_LAYERS}
SELECT municipality, lat_zone, lng_zone, operation, count(*) AS listings,
  {_r('avg(price)', 2)} AS avg_price, {_r('avg(price_by_area)', 2)} AS avg_price_m2
FROM feat GROUP BY municipality, lat_zone, lng_zone, operation"""

ZONE_PRICE_DEVIATIONS = f"WITH {ANALYSIS_LAYERS} SELECT property_code, avg_price_zone, price_deviation_zone_pct FROM frame"

ZONE_PRICE_M2_DEVIATIONS = f"""WITH {ANALYSIS_LAYERS}
SELECT property_code, avg_price_m2_zone,
  CASE WHEN avg_price_m2_zone > 0
    THEN {_r('(price_by_area - avg_price_m2_zone) / avg_price_m2_zone * 100', 2)} END AS price_m2_deviation_zone_pct
FROM frame"""

TYPE_PRICE_DEVIATIONS = f"""WITH {LISTING_LAYERS},
types AS (SELECT property_type, operation, {_r('avg(price)', 2)} AS avg_price_type
  FROM valid GROUP BY property_type, operation)
SELECT v.property_code, t.avg_price_type,
  CASE WHEN t.avg_price_type > 0
    THEN {_r('(v.price - t.avg_price_type) / t.avg_price_type * 100', 2)} END AS price_deviation_type_pct
FROM valid v LEFT JOIN types t ON v.property_type = t.property_type AND v.operation = t.operation"""

COMPETITIVENESS = f"WITH {ANALYSIS_LAYERS} SELECT property_code, competitiveness_index FROM frame"

CLASSIFICATION = f"""WITH {ANALYSIS_LAYERS}
SELECT property_code, premium_features_count, opportunity_classification FROM frame"""

ANALYSIS_FRAME = f"""WITH {ANALYSIS_LAYERS}
SELECT property_code, address, municipality, price, size, rooms, price_by_area, price_deviation_zone_pct,
  competitiveness_index, opportunity_classification, premium_features_count, avg_price_zone, avg_price_m2_zone
FROM frame"""

OPPORTUNITIES = f"""WITH {ANALYSIS_LAYERS}
SELECT property_code, price, avg_price_zone, premium_features_count
FROM frame WHERE opportunity_classification = 'Opportunity'"""

CLASS_DISTRIBUTION = f"""WITH {ANALYSIS_LAYERS}
SELECT opportunity_classification, count(*) AS listings,
  {_r('count(*) * 100.0 / sum(count(*)) OVER ()', 1)} AS pct
FROM frame GROUP BY opportunity_classification"""

MUNICIPALITY_SUMMARY = f"""WITH {ANALYSIS_LAYERS}
SELECT municipality,
  round_even(avg(price_deviation_zone_pct), 2) AS avg_price_deviation,
  count(property_code) AS property_count,
  round_even(avg(price), 2) AS avg_price
FROM frame WHERE municipality IS NOT NULL GROUP BY municipality"""

MUNICIPALITY_RANKING = f"""WITH {ANALYSIS_LAYERS},
s AS (SELECT municipality, round_even(avg(price_deviation_zone_pct), 2) AS avg_dev
  FROM frame WHERE municipality IS NOT NULL GROUP BY municipality)
SELECT CAST(row_number() OVER (ORDER BY avg_dev ASC NULLS LAST, municipality) AS INTEGER) AS rank,
  municipality, avg_dev, avg_dev < 0 AS below_market
FROM s"""

FEATURES_CROSSTAB = f"""WITH {ANALYSIS_LAYERS}
SELECT premium_features_count,
  count(*) FILTER (WHERE opportunity_classification = 'Market') AS "Market",
  count(*) FILTER (WHERE opportunity_classification = 'Opportunity') AS "Opportunity",
  count(*) FILTER (WHERE opportunity_classification = 'Overvalued') AS "Overvalued"
FROM frame WHERE premium_features_count IS NOT NULL GROUP BY premium_features_count"""

OPPORTUNITY_SHARE = f"""WITH {ANALYSIS_LAYERS}
SELECT CASE WHEN count(*) > 0 THEN
  {_r("count(*) FILTER (WHERE opportunity_classification = 'Opportunity') * 100.0 / count(*)", 1)} END
  AS opportunity_share
FROM frame"""

AVERAGE_DISCOUNT = f"""WITH {ANALYSIS_LAYERS}
SELECT {_r('avg(price_deviation_zone_pct)', 1)} AS average_discount
FROM frame WHERE opportunity_classification = 'Opportunity'"""

MODAL_FEATURE_COUNT = f"""WITH {ANALYSIS_LAYERS}
SELECT premium_features_count AS modal_features
FROM frame WHERE opportunity_classification = 'Opportunity' AND premium_features_count IS NOT NULL
GROUP BY premium_features_count ORDER BY count(*) DESC, premium_features_count LIMIT 1"""

TOP_MUNICIPALITY = f"""WITH {ANALYSIS_LAYERS}
SELECT municipality, count(*) AS opportunities
FROM frame WHERE opportunity_classification = 'Opportunity' AND municipality IS NOT NULL
GROUP BY municipality ORDER BY count(*) DESC, municipality LIMIT 1"""

TOP_OPPORTUNITIES = f"""WITH {ANALYSIS_LAYERS}
SELECT CAST(row_number() OVER (ORDER BY competitiveness_index DESC NULLS LAST, property_code) AS INTEGER) AS rank,
  property_code, address, price, price_deviation_zone_pct AS dev, premium_features_count AS features,
  opportunity_classification AS class
FROM frame WHERE opportunity_classification = 'Opportunity'
ORDER BY rank LIMIT 10"""

TOP_OPPORTUNITIES_REPORT = f"""WITH {ANALYSIS_LAYERS}
SELECT CAST(row_number() OVER (ORDER BY competitiveness_index DESC NULLS LAST, property_code) AS INTEGER) AS rank,
  address, municipality, price, size, price_deviation_zone_pct AS dev, competitiveness_index AS idx,
  premium_features_count AS features
FROM frame WHERE opportunity_classification = 'Opportunity'
ORDER BY rank LIMIT 10"""

INVESTMENT_SUMMARY = f"""WITH {ANALYSIS_LAYERS},
opp AS (SELECT * FROM frame WHERE opportunity_classification = 'Opportunity'),
modal AS (SELECT premium_features_count AS f FROM opp WHERE premium_features_count IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
top AS (SELECT municipality AS m, count(*) AS n FROM opp WHERE municipality IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE opportunity_classification = 'Opportunity') * 100.0 / count(*) END
    AS opportunity_share,
  avg(price_deviation_zone_pct) FILTER (WHERE opportunity_classification = 'Opportunity') AS average_discount,
  (SELECT f FROM modal) AS modal_features,
  (SELECT m FROM top) AS top_municipality,
  (SELECT n FROM top) AS top_count
FROM frame"""
