"""Reference SQL (DuckDB dialect) for the data-quality jobs."""

from __future__ import annotations

from tasador.plans.analysis_sql import LISTING_LAYERS

_PK = "(SELECT CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) FROM (SELECT property_code AS k, count(*) AS n FROM {t} GROUP BY 1))"
_UNIQUE = "(SELECT CAST(coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT) FROM (SELECT property_code AS k, count(*) AS n FROM {t} GROUP BY 1))"

NOT_NULL_FAILURES = f"""WITH {LISTING_LAYERS},
counts AS (SELECT
  count(*) FILTER (WHERE property_code IS NULL) AS property_code,
  count(*) FILTER (WHERE price IS NULL) AS price,
  0 AS is_valid_record,
  0 AS processed_at
  FROM cur)
SELECT column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM (UNPIVOT counts ON property_code, price, is_valid_record, processed_at INTO NAME column_name VALUE failures)"""

DUPLICATED_CODES = f"""WITH {LISTING_LAYERS}
SELECT property_code, count(*) AS occurrences FROM cur
WHERE property_code IS NOT NULL GROUP BY property_code HAVING count(*) > 1"""

PRIMARY_KEY_FAILURES = f"""WITH {LISTING_LAYERS},
r AS (
  SELECT 'base' AS layer, {_PK.format(t='base')} AS failures
  UNION ALL SELECT 'enriched', {_PK.format(t='valid')}
  UNION ALL SELECT 'mart', {_PK.format(t='valid')})
SELECT layer, failures, failures = 0 AS passed FROM r"""

DECLARED_CHECKS = f"""WITH {LISTING_LAYERS},
r AS (
  SELECT 'base' AS layer, 'primary_key' AS check_name, 'property_code' AS column_name, {_PK.format(t='base')} AS failures
  UNION ALL SELECT 'staging', 'unique', 'property_code', {_UNIQUE.format(t='cur')}
  UNION ALL SELECT 'staging', 'not_null', 'property_code', (SELECT count(*) FILTER (WHERE property_code IS NULL) FROM cur)
  UNION ALL SELECT 'staging', 'not_null', 'price', (SELECT count(*) FILTER (WHERE price IS NULL) FROM cur)
  UNION ALL SELECT 'staging', 'not_null', 'is_valid_record', 0
  UNION ALL SELECT 'staging', 'not_null', 'processed_at', 0
  UNION ALL SELECT 'enriched', 'primary_key', 'property_code', {_PK.format(t='valid')}
  UNION ALL SELECT 'mart', 'primary_key', 'property_code', {_PK.format(t='valid')})
SELECT layer, check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r"""

PRICES_OUT_OF_RANGE = f"""WITH {LISTING_LAYERS}
SELECT property_code, operation, price FROM cur
WHERE price IS NOT NULL AND (
  (operation = 'sale' AND (price < 10000 OR price > 20000000))
  OR (operation = 'rent' AND (price < 100 OR price > 50000)))"""

COORDINATES_OUT_OF_AREA = f"""WITH {LISTING_LAYERS}
SELECT property_code, latitude, longitude FROM cur
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND (latitude < 39.8 OR latitude > 40.9 OR longitude < -4.5 OR longitude > -2.9)"""

DAILY_QUALITY = """
SELECT CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS run_date,
  count(*) AS rows,
  count(*) FILTER (WHERE propertyCode IS NULL) AS null_code_rows,
  count(propertyCode) - count(DISTINCT propertyCode) AS repeated_rows,
  count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS null_price_rows,
  count(*) FILTER (WHERE NOT coalesce(
      (CASE WHEN isnan(price) THEN NULL ELSE price END) > 0
      AND (CASE WHEN isnan(size) THEN NULL ELSE size END) > 0
      AND (CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) IS NOT NULL
      AND (CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) IS NOT NULL, FALSE)) AS invalid_rows,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(extracted_at) > 24 * 3600 * 1000000::BIGINT) AS late_rows
FROM listing_extract GROUP BY 1"""

QUARANTINED = f"""WITH {LISTING_LAYERS}
SELECT property_code, reasons FROM (
  SELECT property_code,
    list_filter([
      CASE WHEN price IS NULL OR price <= 0 THEN 'price' END,
      CASE WHEN size IS NULL OR size <= 0 THEN 'size' END,
      CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'coordinates' END], lambda x: x IS NOT NULL) AS reasons
  FROM cur)
WHERE len(reasons) > 0"""
