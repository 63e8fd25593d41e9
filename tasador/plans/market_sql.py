"""Reference SQL (DuckDB dialect) for the history and market jobs."""

from __future__ import annotations

from tasador.plans.analysis_sql import LISTING_LAYERS, TIE_BREAK, _r

_DAY = "CAST(extracted_at AT TIME ZONE 'UTC' AS DATE)"
_WEEK = "CAST(date_trunc('week', extracted_at AT TIME ZONE 'UTC') AS DATE)"
_MONTH = "CAST(date_trunc('month', extracted_at AT TIME ZONE 'UTC') AS DATE)"
_PPA = "CASE WHEN isnan(priceByArea) THEN NULL ELSE priceByArea END"
_PRICE = "CASE WHEN isnan(price) THEN NULL ELSE price END"

_APPEARANCES = f"""
appear AS (
  SELECT propertyCode AS property_code, extracted_at, {_PRICE} AS price FROM (
    SELECT *, row_number() OVER (PARTITION BY propertyCode, extracted_at
      ORDER BY page_num, item_index, loaded_at, {TIE_BREAK}) AS rk
    FROM listing_extract WHERE propertyCode IS NOT NULL)
  WHERE rk = 1
)"""

SNAPSHOT_CHANGES_LAST_TWO_DAYS = f"""WITH
days AS (SELECT DISTINCT {_DAY} AS d FROM listing_extract),
d2 AS (SELECT max(d) AS d FROM days),
d1 AS (SELECT max(d) AS d FROM days WHERE d < (SELECT d FROM d2)),
snap AS (
  SELECT {_DAY} AS d, propertyCode AS property_code, {_PRICE} AS price,
    row_number() OVER (PARTITION BY {_DAY}, propertyCode
      ORDER BY page_num, item_index, extracted_at, loaded_at, {TIE_BREAK}) AS rk
  FROM listing_extract WHERE propertyCode IS NOT NULL
),
a AS (SELECT property_code, price FROM snap WHERE rk = 1 AND d = (SELECT d FROM d1)),
b AS (SELECT property_code, price FROM snap WHERE rk = 1 AND d = (SELECT d FROM d2))
SELECT coalesce(a.property_code, b.property_code) AS property_code,
  CASE WHEN a.property_code IS NULL THEN 'new' WHEN b.property_code IS NULL THEN 'removed' ELSE 'price_changed' END AS change,
  a.price AS old_price, b.price AS new_price
FROM a FULL OUTER JOIN b ON a.property_code = b.property_code
WHERE a.property_code IS NULL OR b.property_code IS NULL OR a.price IS DISTINCT FROM b.price"""

PRICE_INTERVALS = f"""WITH {_APPEARANCES},
marked AS (
  SELECT *, lag(price) OVER (PARTITION BY property_code ORDER BY extracted_at) AS prev,
    row_number() OVER (PARTITION BY property_code ORDER BY extracted_at) AS pos
  FROM appear
),
starts AS (SELECT * FROM marked WHERE pos = 1 OR price IS DISTINCT FROM prev)
SELECT property_code, extracted_at AS valid_from,
  lead(extracted_at) OVER (PARTITION BY property_code ORDER BY extracted_at) AS valid_to,
  price,
  lead(extracted_at) OVER (PARTITION BY property_code ORDER BY extracted_at) IS NULL AS is_current
FROM starts"""

PRICE_DROPS = f"""WITH {_APPEARANCES},
marked AS (SELECT *, lag(price) OVER (PARTITION BY property_code ORDER BY extracted_at) AS old_price FROM appear)
SELECT property_code, extracted_at AS dropped_at, old_price, price AS new_price,
  {_r('(old_price - price) / old_price * 100', 2)} AS drop_pct
FROM marked WHERE old_price > 0 AND price > 0 AND price < old_price"""

TIME_ON_MARKET = f"""
SELECT propertyCode AS property_code, min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at,
  CAST(CAST(max(extracted_at) AT TIME ZONE 'UTC' AS DATE) - CAST(min(extracted_at) AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS days_listed,
  count(DISTINCT extracted_at) AS appearances
FROM listing_extract WHERE propertyCode IS NOT NULL GROUP BY propertyCode"""

_WEEKLY = f"""
wk AS (
  SELECT *, {_WEEK} AS week_start,
    row_number() OVER (PARTITION BY propertyCode, {_WEEK}
      ORDER BY extracted_at DESC, page_num, item_index, loaded_at, {TIE_BREAK}) AS rk
  FROM listing_extract
),
weekly AS (
  SELECT municipality, week_start, count(*) AS listings, avg({_PPA}) AS ppm
  FROM wk WHERE rk = 1 AND operation = 'sale' AND municipality IS NOT NULL AND {_PPA} > 0
  GROUP BY municipality, week_start
)"""

PRICE_TREND = f"""WITH {_WEEKLY},
s AS (SELECT municipality, week_start, listings, {_r('ppm', 2)} AS avg_ppm FROM weekly)
SELECT s.municipality, s.week_start, s.listings, s.avg_ppm, p.avg_ppm AS prev_avg_ppm,
  CASE WHEN p.avg_ppm IS NOT NULL THEN {_r('(s.avg_ppm - p.avg_ppm) / p.avg_ppm * 100', 2)} END AS change_pct
FROM s LEFT JOIN s p ON p.municipality = s.municipality AND p.week_start = s.week_start - INTERVAL 7 DAY"""

PRICE_ANOMALIES = f"""WITH {_WEEKLY},
stats AS (
  SELECT w.municipality, w.week_start, w.ppm,
    (SELECT count(*) FROM weekly h WHERE h.municipality = w.municipality
       AND h.week_start >= w.week_start - INTERVAL 56 DAY AND h.week_start < w.week_start) AS n,
    (SELECT avg(h.ppm) FROM weekly h WHERE h.municipality = w.municipality
       AND h.week_start >= w.week_start - INTERVAL 56 DAY AND h.week_start < w.week_start) AS mean,
    (SELECT stddev_samp(h.ppm) FROM weekly h WHERE h.municipality = w.municipality
       AND h.week_start >= w.week_start - INTERVAL 56 DAY AND h.week_start < w.week_start) AS sd
  FROM weekly w
)
SELECT municipality, week_start, ppm AS avg_ppm, (ppm - mean) / sd AS z
FROM stats WHERE n >= 4 AND sd > 0 AND abs((ppm - mean) / sd) > 3"""

EMERGING = f"""WITH
b AS (SELECT min(extracted_at) AS lo, max(extracted_at) AS hi FROM listing_extract),
rows AS (
  SELECT l.*, epoch_us(l.extracted_at) - epoch_us(b.lo) <= 56 * 86400000000::BIGINT AS early,
    epoch_us(b.hi) - epoch_us(l.extracted_at) <= 56 * 86400000000::BIGINT AS late
  FROM listing_extract l, b
  WHERE operation = 'sale' AND municipality IS NOT NULL AND {_PPA} > 0
),
tagged AS (
  SELECT *, 'early' AS win FROM rows WHERE early
  UNION ALL SELECT *, 'late' AS win FROM rows WHERE late
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY municipality, win, propertyCode
      ORDER BY extracted_at DESC, page_num, item_index, loaded_at, {TIE_BREAK}) AS rk FROM tagged)
  WHERE rk = 1
),
per AS (
  SELECT municipality,
    avg(priceByArea) FILTER (WHERE win = 'early') AS early_ppm,
    avg(priceByArea) FILTER (WHERE win = 'late') AS late_ppm,
    count(DISTINCT propertyCode) FILTER (WHERE win = 'early') AS ne,
    count(DISTINCT propertyCode) FILTER (WHERE win = 'late') AS nl
  FROM latest GROUP BY municipality
)
SELECT municipality, early_ppm, late_ppm, (late_ppm - early_ppm) / early_ppm * 100 AS growth_pct,
  CAST(row_number() OVER (ORDER BY (late_ppm - early_ppm) / early_ppm * 100 DESC, municipality) AS INTEGER) AS rank
FROM per WHERE ne >= 20 AND nl >= 20"""

RENTAL_YIELD = f"""WITH {LISTING_LAYERS},
r AS (
  SELECT municipality,
    count(*) FILTER (WHERE operation = 'rent') AS rent_listings,
    count(*) FILTER (WHERE operation = 'sale') AS sale_listings,
    avg(price_by_area) FILTER (WHERE operation = 'rent') AS rent_ppm,
    avg(price_by_area) FILTER (WHERE operation = 'sale') AS sale_ppm
  FROM valid WHERE municipality IS NOT NULL AND price_by_area > 0 GROUP BY municipality
)
SELECT *, 12.0::DOUBLE * rent_ppm / sale_ppm * 100 AS gross_yield_pct FROM r
WHERE rent_listings > 0 AND sale_listings > 0"""

ABSORPTION = f"""WITH
latest AS (
  SELECT propertyCode, municipality, {_MONTH} AS last_month FROM (
    SELECT *, row_number() OVER (PARTITION BY propertyCode
      ORDER BY extracted_at DESC, page_num, item_index, loaded_at, {TIE_BREAK}) AS rk
    FROM listing_extract WHERE propertyCode IS NOT NULL)
  WHERE rk = 1
),
months AS (SELECT DISTINCT propertyCode, {_MONTH} AS month_start FROM listing_extract WHERE propertyCode IS NOT NULL),
top AS (SELECT max({_MONTH}) AS m FROM listing_extract)
SELECT l.municipality, m.month_start, count(*) AS active,
  count(*) FILTER (WHERE m.month_start = l.last_month) AS removed,
  CASE WHEN count(*) FILTER (WHERE m.month_start = l.last_month) > 0
    THEN count(*) / count(*) FILTER (WHERE m.month_start = l.last_month) END AS months_of_supply
FROM months m JOIN latest l USING (propertyCode)
WHERE l.municipality IS NOT NULL AND m.month_start < (SELECT m FROM top)
GROUP BY l.municipality, m.month_start"""

MASKED = f"""WITH {LISTING_LAYERS}
SELECT property_code, sha256(contact_name) AS contact_hash,
  sha256(regexp_replace(phone_number_for_mobile_dialing, '[^0-9]', '', 'g')) AS phone_hash
FROM cur"""

CURRENT_LISTINGS = f"""WITH {LISTING_LAYERS},
seen AS (
  SELECT propertyCode AS property_code, min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at,
    count(DISTINCT extracted_at) AS times_seen
  FROM listing_extract WHERE propertyCode IS NOT NULL GROUP BY propertyCode
)
SELECT b.* EXCLUDE (rn), s.first_seen_at, s.last_seen_at, s.times_seen
FROM base b JOIN seen s USING (property_code)"""

PRICE_CUT_SHARE = f"""WITH
appear AS (
  SELECT propertyCode, extracted_at, municipality, operation, {_PRICE} AS price FROM (
    SELECT *, row_number() OVER (PARTITION BY propertyCode, extracted_at
      ORDER BY page_num, item_index, loaded_at, {TIE_BREAK}) AS rk
    FROM listing_extract WHERE propertyCode IS NOT NULL)
  WHERE rk = 1
),
marked AS (
  SELECT *, CASE WHEN lag(price) OVER (PARTITION BY propertyCode ORDER BY extracted_at) > 0 AND price > 0
    AND price < lag(price) OVER (PARTITION BY propertyCode ORDER BY extracted_at) THEN 1 ELSE 0 END AS cut
  FROM appear
),
per_listing AS (
  SELECT municipality, operation, {_WEEK} AS week_start, propertyCode, max(cut) AS cut
  FROM marked WHERE municipality IS NOT NULL AND operation IS NOT NULL GROUP BY ALL
)
SELECT municipality, operation, week_start, count(*) AS listings, CAST(sum(cut) AS BIGINT) AS price_cuts,
  {_r('sum(cut) * 100.0 / count(*)', 2)} AS cut_share_pct
FROM per_listing GROUP BY municipality, operation, week_start"""
