"""Extraction jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tasador.plans import extraction as E
from tasador.plans import extraction_sql as Q
from tests.compare import assert_same, duck

CASES = [
    (E.paged_source, Q.KEPT_PAGES),
    (E.explode_pages, Q.PAGE_ELEMENTS),
    (E.union_locations, Q.LOCATION_ELEMENTS),
    (E.extraction_summary, Q.PAGE_ROW_COUNTS),
    (E.payload_schema_drift, Q.KEY_PRESENCE),
    (E.resume_extraction, Q.MISSING_PAGES),
    (E.extract_listings, Q.EXTRACTED_LISTINGS),
    (E.live_extraction, Q.LIVE_LISTINGS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference(spark, job, sql, tables, request):
    folder = request.getfixturevalue("sf001" if tables == "sf0.01" else "odd")
    assert_same(job(spark, folder), duck(folder, sql))
