"""Jobs that follow listings to their end, against their reference SQL."""

from __future__ import annotations

import pytest

from tasador.plans import outcomes as O
from tasador.plans import outcomes_sql as Q
from tests.compare import assert_same, duck

CASES = [(O.time_on_market_curve, Q.MARKET_SURVIVAL), (O.classification_backtest, Q.REPLAYED_CLASSES)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference(spark, job, sql, tables, request):
    folder = request.getfixturevalue("sf001" if tables == "sf0.01" else "odd")
    assert_same(job(spark, folder), duck(folder, sql))
