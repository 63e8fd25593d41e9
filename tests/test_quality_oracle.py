"""Quality jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tasador.plans import quality as QJ
from tasador.plans import quality_sql as Q
from tasador.plans import refresh as RF
from tests.compare import assert_same, duck

CASES = [
    (QJ.check_not_null, Q.NOT_NULL_FAILURES),
    (QJ.check_unique, Q.DUPLICATED_CODES),
    (QJ.check_primary_key, Q.PRIMARY_KEY_FAILURES),
    (QJ.price_range_check, Q.PRICES_OUT_OF_RANGE),
    (QJ.coordinate_range_check, Q.COORDINATES_OUT_OF_AREA),
    (QJ.daily_quality_metrics, Q.DAILY_QUALITY),
    (QJ.invalid_listing_quarantine, Q.QUARANTINED),
    (RF.quality_report, Q.DECLARED_CHECKS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference(spark, job, sql, tables, request):
    folder = request.getfixturevalue("sf001" if tables == "sf0.01" else "odd")
    assert_same(job(spark, folder), duck(folder, sql))


def test_full_refresh_marks_failed_run_and_is_repeatable(spark, sf0001, workdir):
    raw = f"{sf0001}/listing_extract.parquet"
    first = RF.full_refresh_run(spark, raw, status_dir=workdir).collect()
    staging_1 = sorted(spark.table("listings_staging.properties").collect())
    second = RF.full_refresh_run(spark, raw, status_dir=workdir).collect()
    staging_2 = sorted(spark.table("listings_staging.properties").collect())
    assert sorted(first) == sorted(second)
    assert staging_1 == staging_2
    failed = {(r.layer, r.check_name, r.column_name) for r in first if not r.passed}
    assert failed
    status = RF.read_run_status(spark, workdir)
    assert status["status"] == "failed"
    assert sorted(status["failed_checks"]) == sorted(".".join(f) for f in failed)
    with pytest.raises(RF.ChecksFailed):
        RF.full_refresh_run(spark, raw, fail_on_check=True)
    assert spark.table("listings_mart.property_metrics").count() == spark.table("listings_enriched.properties").count()


def test_freshness_flags_old_extract(spark, sf0001):
    latest = QJ.freshness_check(spark, sf0001, check_ts=dt.datetime(2026, 7, 5, 8, 33)).collect()[0]
    assert latest.stale is False
    old = QJ.freshness_check(spark, sf0001, check_ts=dt.datetime(2026, 7, 7, 8, 33)).collect()[0]
    assert old.stale is True and old.age_hours > 26


def test_daily_history_replaces_rerun_day(spark, sf0001, workdir):
    path = f"{workdir}/history"
    first = QJ.daily_quality_metrics(spark, sf0001, history_path=path).count()
    again = QJ.daily_quality_metrics(spark, sf0001, history_path=path).count()
    assert first == again == spark.read.parquet(path).select("run_date").distinct().count()


def test_publish_table_replaces_a_folder_left_by_an_earlier_session(spark, sf0001):
    from tasador.sources.layers import publish_table, table_location

    location = table_location(spark, "leftover_ns", "t")
    # Stands in for the folder a previous process left behind.
    spark.range(3).write.mode("overwrite").parquet(location)
    publish_table(spark, spark.range(5), "leftover_ns", "t")
    assert spark.table("leftover_ns.t").count() == 5
    publish_table(spark, spark.range(7), "leftover_ns", "t")
    assert spark.table("leftover_ns.t").count() == 7
