"""Streaming jobs: final tables against reference SQL, and restarts without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tasador.streaming import jobs as J
from tasador.streaming import jobs_sql as Q
from tasador.streaming.common import KeyedTable, stream_parquet
from tests.compare import assert_same, duck

CASES = [
    (J.stream_land_listings, Q.LANDED_ELEMENTS),
    (J.stream_current_listings, Q.CURRENT_STATE),
    (J.stream_daily_municipality_stats, Q.DAILY_MUNICIPALITY_STATS),
    (J.stream_run_completeness, Q.RUN_COMPLETENESS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_final_table_matches_reference(spark, job, sql, tables, request):
    folder = request.getfixturevalue("sf001" if tables == "sf0.01" else "odd")
    assert_same(job(spark, folder), duck(folder, sql))


def _land_in_parts(spark, source, folder, parts, order_col):
    """Split a table into ``parts`` files landed one after another, in ``order_col`` order."""
    df = spark.read.parquet(source).withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part={i}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _copy_into(spark, src, landing, name):
    spark.read.parquet(src).coalesce(1).write.parquet(os.path.join(landing, name))


def test_land_listings_restart_writes_each_element_once(spark, sf001, workdir):
    parts = _land_in_parts(spark, os.path.join(sf001, "listing_pages.parquet"), f"{workdir}/parts", 3, "fetched_at")
    landing = f"{workdir}/landing"
    os.makedirs(landing)
    sink, ck = f"{workdir}/sink", f"{workdir}/ck"
    schema = spark.read.parquet(parts[0]).schema
    for i, p in enumerate(parts):
        _copy_into(spark, p, landing, f"batch{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        J.start_land_listings(stream, sink, ck).awaitTermination()
        # A restart with nothing new must not write anything again.
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        J.start_land_listings(stream, sink, ck).awaitTermination()
    got = spark.read.parquet(sink)
    expected = duck(sf001, Q.LANDED_ELEMENTS)
    assert got.count() == len(expected)
    assert got.groupBy("page_id", "item_index").count().where("count > 1").count() == 0


def test_current_listings_late_rows_never_overwrite_newer(spark, odd, workdir):
    parts = _land_in_parts(spark, os.path.join(odd, "listing_extract.parquet"), f"{workdir}/parts", 3, "loaded_at")
    landing = f"{workdir}/landing"
    os.makedirs(landing)
    table = KeyedTable(f"{workdir}/table", ["property_code"], compact_every=2)
    schema = spark.read.parquet(parts[0]).schema
    # Land the newest part first, then the older ones: arrival order must not matter.
    for i, p in enumerate(reversed(parts)):
        _copy_into(spark, p, landing, f"batch{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        J.start_current_listings(stream, table, f"{workdir}/ck").awaitTermination()
    assert_same(table.read(spark), duck(odd, Q.CURRENT_STATE))


def test_days_are_written_once_when_they_close(spark, odd, workdir):
    parts = _land_in_parts(spark, os.path.join(odd, "listing_extract.parquet"), f"{workdir}/parts", 4, "loaded_at")
    landing, seen = f"{workdir}/landing", {}
    os.makedirs(landing)
    days = J.ClosedDays(f"{workdir}/closed", KeyedTable(f"{workdir}/open", ["municipality", "day", "propertyCode"], compact_every=2))
    schema = spark.read.parquet(parts[0]).schema
    for i, p in enumerate(parts):
        _copy_into(spark, p, landing, f"batch{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        J.start_daily_municipality_stats(stream, days, f"{workdir}/ck").awaitTermination()
        closed = {(r.municipality, r.day): r for r in days.read(spark).collect()}
        newest = spark.read.parquet(p).agg(F.max("loaded_at")).first()[0]
        assert len(closed) == days.read(spark).count() > len(seen) and seen.items() <= closed.items()
        assert max(day for _, day in closed) < (newest - dt.timedelta(days=14)).date()
        seen = closed
    days.close(spark, dt.date.max, 1 << 40)
    assert_same(days.read(spark), duck(odd, Q.DAILY_MUNICIPALITY_STATS))


def test_stream_source_reads_single_file(spark, sf0001):
    df = stream_parquet(spark, os.path.join(sf0001, "search_areas.parquet"))
    assert df.isStreaming


def test_alerts_in_one_batch_equal_batch_opportunities(spark, odd):
    from tasador.plans import analysis
    from tasador.streaming.alerts import stream_opportunity_alerts

    alerts = stream_opportunity_alerts(spark, odd).select("property_code")
    batch = analysis.opportunities_only(spark, odd).select("property_code")
    assert alerts.exceptAll(batch).count() == 0 and batch.exceptAll(alerts).count() == 0


def test_alert_zone_state_matches_batch_averages_after_many_batches(spark, odd, workdir):
    from tasador.operators import clean
    from tasador.operators.benchmarks import with_geo_zone
    from tasador.sources.tables import listing_extract
    from tasador.streaming import alerts as A

    parts = _land_in_parts(spark, os.path.join(odd, "listing_extract.parquet"), f"{workdir}/parts", 3, "loaded_at")
    landing = f"{workdir}/landing"
    os.makedirs(landing)
    schema = spark.read.parquet(parts[0]).schema
    for i, p in enumerate(parts):
        _copy_into(spark, p, landing, f"batch{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        A.start_opportunity_alerts(stream, f"{workdir}/state").awaitTermination()
    zones = KeyedTable(f"{workdir}/state/zones", A.ZONE).read(spark).where("listings > 0")
    valid = with_geo_zone(clean.valid_listings(listing_extract(spark, odd))).where(F.col("municipality").isNotNull())
    expected = valid.groupBy(*A.ZONE).agg(F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("listings"))
    got = zones.select(*A.ZONE, "price_sum", "listings")
    assert got.count() == expected.count()
    diff = got.alias("g").join(expected.alias("e"), [F.col(f"g.{k}").eqNullSafe(F.col(f"e.{k}")) for k in A.ZONE], "full_outer").where(
        ~F.col("g.listings").eqNullSafe(F.col("e.listings")) | (F.abs(F.col("g.price_sum") - F.col("e.price_sum")) > 1e-6)
    )
    assert diff.count() == 0


def test_alert_batch_replay_is_idempotent(spark, sf0001, workdir):
    from tasador.streaming import alerts as A

    batch = spark.read.parquet(os.path.join(sf0001, "listing_extract.parquet"))
    codes = KeyedTable(f"{workdir}/codes", ["property_code"])
    zones = KeyedTable(f"{workdir}/zones", A.ZONE)
    A.process_batch(batch, 0, codes, zones, f"{workdir}/alerts")
    first = (sorted(zones.read(spark).collect()), sorted(spark.read.parquet(f"{workdir}/alerts").collect()))
    A.process_batch(batch, 0, codes, zones, f"{workdir}/alerts")
    second = (sorted(zones.read(spark).collect()), sorted(spark.read.parquet(f"{workdir}/alerts").collect()))
    assert first == second
