"""Reference SQL (DuckDB dialect) for the extraction jobs."""

from __future__ import annotations

from tasador.schema import BOOLEAN_COLUMNS, DOUBLE_COLUMNS, PAYLOAD_KEYS, WHOLE_NUMBER_COLUMNS


def _field(name: str) -> str:
    text = f"json_extract_string(el, '$.{name}')"
    if name in DOUBLE_COLUMNS:
        return f"TRY_CAST({text} AS DOUBLE) AS {name}"
    if name in WHOLE_NUMBER_COLUMNS:
        return f"CAST(TRY_CAST({text} AS DOUBLE) AS BIGINT) AS {name}"
    if name in BOOLEAN_COLUMNS:
        return f"TRY_CAST({text} AS BOOLEAN) AS {name}"
    return f"{text} AS {name}"


# Every listing object of every 200 page with a body, with its 0-based position.
_ELEMENTS = """
pg AS (
  SELECT *, CAST(json_extract(body, '$.elementList') AS JSON[]) AS els
  FROM listing_pages WHERE http_status = 200 AND body IS NOT NULL
),
elements AS (
  SELECT pg.* EXCLUDE (els), i AS item_index, els[i + 1] AS el
  FROM pg, unnest(range(len(els))) AS t(i)
)"""

_KEPT = """
pp AS (
  SELECT run_id, page_num,
    max(CASE WHEN http_status = 200 THEN 1 ELSE 0 END) AS ok,
    max(CASE WHEN page_num = 1 AND http_status = 200
      THEN CAST(TRY_CAST(json_extract_string(body, '$.totalPages') AS DOUBLE) AS BIGINT) END) AS tp
  FROM listing_pages GROUP BY run_id, page_num
),
marks AS (
  SELECT *, coalesce(max(tp) OVER (PARTITION BY run_id), 1) AS total,
    sum(ok) OVER (PARTITION BY run_id ORDER BY page_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS oks
  FROM pp WHERE page_num >= 1
),
kept AS (
  SELECT l.* FROM listing_pages l JOIN marks m USING (run_id, page_num)
  WHERE m.page_num <= m.total AND m.oks = m.page_num
)"""

KEPT_PAGES = f"WITH {_KEPT} SELECT run_id, search_location_id, page_num, body FROM kept"

PAGE_ELEMENTS = f"""WITH {_ELEMENTS}
SELECT page_id, run_id, page_num, CAST(item_index AS BIGINT) AS item_index,
  json_extract_string(el, '$.propertyCode') AS property_code,
  TRY_CAST(json_extract_string(el, '$.price') AS DOUBLE) AS price
FROM elements"""

LOCATION_ELEMENTS = f"""WITH {_ELEMENTS}
SELECT e.search_location_id, a.location_name AS origin_location_name, e.page_id, CAST(e.item_index AS BIGINT) AS item_index,
  json_extract_string(e.el, '$.propertyCode') AS property_code,
  json_extract_string(e.el, '$.contactName') AS contact_name
FROM elements e LEFT JOIN search_areas a ON e.search_location_id = a.location_id"""

PAGE_ROW_COUNTS = f"""WITH {_ELEMENTS},
per_page AS (SELECT run_id, search_location_id, page_num, CAST(coalesce(len(els), 0) AS BIGINT) AS page_rows FROM pg),
fields AS (
  SELECT run_id, count(DISTINCT k) AS run_fields
  FROM (SELECT run_id, unnest(json_keys(el)) AS k FROM elements) GROUP BY run_id
)
SELECT p.run_id, p.search_location_id, p.page_num, p.page_rows,
  CAST(sum(p.page_rows) OVER (PARTITION BY p.run_id) AS BIGINT) AS run_rows,
  CAST(coalesce(f.run_fields, 0) AS BIGINT) AS run_fields
FROM per_page p LEFT JOIN fields f USING (run_id)"""

EXPECTED_KEYS = "(VALUES " + ", ".join(f"('{k}')" for k in PAYLOAD_KEYS) + ") AS x(key_name)"

KEY_PRESENCE = f"""WITH {_ELEMENTS},
found AS (SELECT k AS key_name, count(*) AS n FROM (SELECT unnest(json_keys(el)) AS k FROM elements) GROUP BY k),
wanted AS (SELECT key_name FROM {EXPECTED_KEYS})
SELECT coalesce(f.key_name, w.key_name) AS key_name, CAST(coalesce(f.n, 0) AS BIGINT) AS elements_with_key,
  w.key_name IS NOT NULL AS expected
FROM found f FULL OUTER JOIN wanted w ON f.key_name = w.key_name"""

MISSING_PAGES = """WITH
landed AS (
  SELECT r.search_location_id, r.run_date, p.page_num, p.fetched_at, p.page_id, p.body
  FROM listing_pages p JOIN extract_runs r ON p.run_id = r.run_id
  WHERE p.http_status = 200 AND p.body IS NOT NULL
),
first_page AS (
  SELECT search_location_id, run_date,
    CAST(TRY_CAST(json_extract_string(body, '$.totalPages') AS DOUBLE) AS BIGINT) AS tp,
    row_number() OVER (PARTITION BY search_location_id, run_date ORDER BY fetched_at, page_id) AS rk
  FROM landed WHERE page_num = 1
),
groups AS (SELECT DISTINCT search_location_id, run_date FROM extract_runs),
wanted AS (
  SELECT g.search_location_id, g.run_date, CAST(unnest(range(1, greatest(coalesce(f.tp, 1), 1) + 1)) AS BIGINT) AS page_num
  FROM groups g LEFT JOIN (SELECT * FROM first_page WHERE rk = 1) f
    ON g.search_location_id = f.search_location_id AND g.run_date = f.run_date
)
SELECT w.* FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.search_location_id = w.search_location_id
  AND l.run_date = w.run_date AND l.page_num = w.page_num)"""

EXTRACTED_LISTINGS = f"""WITH {_KEPT},
pg AS (SELECT *, CAST(json_extract(body, '$.elementList') AS JSON[]) AS els FROM kept WHERE body IS NOT NULL),
elements AS (SELECT pg.* EXCLUDE (els), i AS item_index, els[i + 1] AS el FROM pg, unnest(range(len(els))) AS t(i))
SELECT {", ".join(_field(k) for k in PAYLOAD_KEYS)},
  a.location_name AS origin_location_name, e.run_id, e.page_num, CAST(e.item_index AS BIGINT) AS item_index
FROM elements e LEFT JOIN search_areas a ON e.search_location_id = a.location_id"""

# The newest landed response of each location's page answers a new search.
LIVE_LISTINGS = f"""WITH answers AS (
  SELECT * FROM listing_pages
  QUALIFY row_number() OVER (PARTITION BY search_location_id, page_num ORDER BY fetched_at DESC, page_id DESC) = 1
),
judged AS (
  SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok FROM answers
),
marks AS (
  SELECT *, coalesce(max(CASE WHEN page_num = 1 AND ok THEN CAST(TRY_CAST(json_extract_string(body, '$.totalPages') AS DOUBLE) AS BIGINT) END)
      OVER (PARTITION BY search_location_id), 1) AS total,
    sum(CAST(ok AS INT)) OVER (PARTITION BY search_location_id ORDER BY page_num) AS oks
  FROM judged WHERE page_num >= 1
),
pg AS (SELECT *, CAST(json_extract(body, '$.elementList') AS JSON[]) AS els FROM marks WHERE page_num <= total AND oks = page_num),
elements AS (SELECT pg.* EXCLUDE (els), i AS item_index, els[i + 1] AS el FROM pg, unnest(range(len(els))) AS t(i))
SELECT e.search_location_id, a.location_name AS origin_location_name, e.page_num, CAST(e.item_index AS BIGINT) AS item_index,
  {", ".join(_field(k) for k in PAYLOAD_KEYS)}
FROM elements e JOIN search_areas a ON e.search_location_id = a.location_id AND a.is_active"""
