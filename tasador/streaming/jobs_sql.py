"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs."""

from __future__ import annotations

LANDED_ELEMENTS = """WITH
pg AS (SELECT *, CAST(json_extract(body, '$.elementList') AS JSON[]) AS els
  FROM listing_pages WHERE http_status = 200 AND body IS NOT NULL),
elements AS (SELECT pg.page_id, pg.run_id, i AS item_index, els[i + 1] AS el FROM pg, unnest(range(len(els))) AS t(i))
SELECT page_id, run_id, CAST(item_index AS BIGINT) AS item_index,
  json_extract_string(el, '$.propertyCode') AS property_code,
  TRY_CAST(json_extract_string(el, '$.price') AS DOUBLE) AS price
FROM elements"""

CURRENT_STATE = """
SELECT property_code, price, status, extracted_at, loaded_at, updates FROM (
  SELECT propertyCode AS property_code, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, status,
    extracted_at, loaded_at, count(*) OVER (PARTITION BY propertyCode) AS updates,
    row_number() OVER (PARTITION BY propertyCode ORDER BY extracted_at DESC, page_num, item_index,
      CASE WHEN isnan(price) THEN NULL ELSE price END DESC NULLS LAST, status DESC NULLS LAST, loaded_at DESC NULLS LAST) AS rk
  FROM listing_extract WHERE propertyCode IS NOT NULL)
WHERE rk = 1"""

DAILY_MUNICIPALITY_STATS = """
SELECT municipality, CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
  count(DISTINCT propertyCode) AS codes,
  avg(CASE WHEN price > 0 AND NOT isnan(price) THEN price END) AS avg_price
FROM listing_extract
WHERE epoch_us(loaded_at) - epoch_us(extracted_at) <= 14 * 86400000000::BIGINT
GROUP BY 1, 2"""

RUN_COMPLETENESS = """
SELECT origin_location_name, extracted_at, count(*) AS rows, count(DISTINCT propertyCode) AS codes,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(extracted_at) > 24 * 3600000000::BIGINT) AS late_rows
FROM listing_extract GROUP BY 1, 2"""
