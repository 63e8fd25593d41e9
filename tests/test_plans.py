"""Physical plans: no Python in the hot path, no pairwise joins, pruned scans, early dedupe limit."""

from __future__ import annotations

import pytest

from tasador.operators import clean
from tasador.plans import analysis as A
from tasador.plans import market as M
from tasador.plans import quality as Q
from tasador.sources.tables import listing_extract

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().simpleString()


@pytest.mark.parametrize(
    "job",
    [A.enriched_listings, A.top_opportunities, A.zone_metrics, A.investment_summary, M.listing_history_intervals, M.zone_price_trend],
    ids=lambda j: j.__name__,
)
def test_no_python_or_pairwise_operators(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [op for op in FORBIDDEN if op in plan]


def test_dedupe_limits_each_key_before_the_shuffle(spark, sf0001):
    plan = _plan(clean.build_base(listing_extract(spark, sf0001)))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def _scanned_columns(df) -> list[str]:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return [line for line in df._jdf.queryExecution().explainString(mode).splitlines() if line.startswith("ReadSchema")]


def test_scans_read_only_needed_columns(spark, sf0001):
    assert any("description" in s for s in _scanned_columns(A.table_scan(spark, sf0001)))
    for job in (A.price_segment, M.masked_listings, A.top_opportunities, Q.check_not_null, Q.check_unique):
        schemas = _scanned_columns(job(spark, sf0001))
        assert schemas and not any("description" in s for s in schemas)


def test_windows_over_whole_tables_only_on_small_results(spark, sf0001):
    # Windows without a partition run on one task; they are allowed only
    # after a limit or over per-municipality / per-class results.
    plan = A.enriched_listings(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
