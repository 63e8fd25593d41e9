"""History and market jobs against their reference SQL; the upsert against a one-shot merge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tasador.operators import upsert
from tasador.plans import market as M
from tasador.plans import market_sql as Q
from tasador.sources.tables import listing_extract
from tests.compare import assert_same, duck

CASES = [
    (M.snapshot_changes, Q.SNAPSHOT_CHANGES_LAST_TWO_DAYS),
    (M.listing_history_intervals, Q.PRICE_INTERVALS),
    (M.price_drop_events, Q.PRICE_DROPS),
    (M.days_on_market, Q.TIME_ON_MARKET),
    (M.zone_price_trend, Q.PRICE_TREND),
    (M.emerging_zones, Q.EMERGING),
    (M.price_anomaly_alerts, Q.PRICE_ANOMALIES),
    (M.rental_yield_by_zone, Q.RENTAL_YIELD),
    (M.supply_absorption, Q.ABSORPTION),
    (M.masked_listings, Q.MASKED),
    (M.current_listings_upsert, Q.CURRENT_LISTINGS),
    (M.price_cut_share, Q.PRICE_CUT_SHARE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference(spark, job, sql, tables, request):
    folder = request.getfixturevalue("sf001" if tables == "sf0.01" else "odd")
    assert_same(job(spark, folder), duck(folder, sql))


def test_upsert_run_by_run_in_any_order_equals_one_merge(spark, odd, workdir):
    raw = listing_extract(spark, odd)
    days = [r[0] for r in raw.select(F.to_date("extracted_at").alias("d")).distinct().orderBy(F.desc("d")).collect()]
    groups = [days[i::4] for i in range(4)]
    path = f"{workdir}/current"
    for g in groups:
        upsert.merge_run(spark, path, raw.where(F.to_date("extracted_at").isin(g)))
    # Merging a batch again changes nothing.
    upsert.merge_run(spark, path, raw.where(F.to_date("extracted_at").isin(groups[0])))
    one_shot = f"{workdir}/one"
    upsert.merge_run(spark, one_shot, raw)
    a = upsert.current_table(spark, path)
    b = upsert.current_table(spark, one_shot)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_upsert_counts_rows_that_land_late(spark, tables, request, workdir):
    raw = listing_extract(spark, request.getfixturevalue(tables))
    late = F.coalesce(F.col("loaded_at") > F.col("extracted_at") + F.expr("interval 1 day"), F.lit(False))
    for batch in (raw.where(~late), raw.where(late), raw):
        upsert.merge_run(spark, f"{workdir}/late", batch)
    upsert.merge_run(spark, f"{workdir}/at_once", raw)
    a, b = (upsert.current_table(spark, f"{workdir}/{name}") for name in ("late", "at_once"))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_upsert_ignores_an_uncommitted_version(spark, sf0001, workdir):
    raw = listing_extract(spark, sf0001)
    path = f"{workdir}/current"
    upsert.merge_run(spark, path, raw.where("page_num = 1"))
    before = upsert.current_table(spark, path).collect()
    # A merge that died before its commit marker leaves a version folder only.
    raw.limit(3).write.parquet(f"{path}/version=1/state")
    assert sorted(upsert.current_table(spark, path).collect()) == sorted(before)
    assert upsert.merge_run(spark, path, raw) == 1
