"""Sources and sinks: the search API reader, CSV snapshots, raw-table overwrite, unions."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tasador.operators import clean
from tasador.plans import extraction as E
from tasador.plans import refresh
from tasador.sources import api, files, layers, pages, versions
from tasador.sources.tables import listing_extract, listing_pages


def _write_pages(folder: str, location: str, sizes: list[int], total: int | None, drop_list_on: int | None = None):
    os.makedirs(os.path.join(folder, location), exist_ok=True)
    for n, size in enumerate(sizes, start=1):
        # Listing objects invented for the test.
        body = {"elementList": [{"propertyCode": f"{location}-{n}-{i}", "price": str(1000 + i)} for i in range(size)]}
        if total is not None and (n == 1 or n == 2):
            body["totalPages"] = total if n == 1 else total + 5
        if drop_list_on == n:
            body.pop("elementList")
        with open(os.path.join(folder, location, f"page_{n}.json"), "w", encoding="utf-8") as fh:
            json.dump(body, fh)


def _listings(spark, folder, locations):
    fetched = api.read_search_pages(spark, folder, locations, run_id=7, pause_seconds=0, readers=2)
    names = spark.createDataFrame([(x["location_id"], x["location_name"]) for x in locations], "search_location_id string, origin_location_name string")
    return E.extracted_listings(fetched, names)


def test_api_source_pages_through_all_pages(spark, workdir):
    _write_pages(workdir, "A", [40, 40, 5], total=3)
    rows = _listings(spark, workdir, [{"location_id": "A", "location_name": "Area A"}]).collect()
    assert len(rows) == 85
    assert {r.origin_location_name for r in rows} == {"Area A"}
    assert sorted({r.page_num for r in rows}) == [1, 2, 3]


def test_api_source_without_total_reads_first_page_only(spark, workdir):
    _write_pages(workdir, "B", [40, 40], total=None)
    assert _listings(spark, workdir, [{"location_id": "B", "location_name": "B"}]).count() == 40


def test_api_source_stops_at_failed_page(spark, workdir):
    _write_pages(workdir, "C", [40, 40, 40], total=3)
    with open(os.path.join(workdir, "C", "page_2.status"), "w") as fh:
        fh.write("500")
    rows = _listings(spark, workdir, [{"location_id": "C", "location_name": "C"}]).collect()
    assert {r.page_num for r in rows} == {1}


def test_api_source_page_without_list_gives_no_rows(spark, workdir):
    _write_pages(workdir, "D", [40, 40, 5], total=3, drop_list_on=2)
    assert _listings(spark, workdir, [{"location_id": "D", "location_name": "D"}]).count() == 45


def test_api_source_empty_location(spark, workdir):
    os.makedirs(os.path.join(workdir, "E"), exist_ok=True)
    assert _listings(spark, workdir, [{"location_id": "E", "location_name": "E"}]).count() == 0


def test_csv_snapshot_round_trip(spark, sf0001, workdir):
    raw = listing_extract(spark, sf0001)
    ts = dt.datetime(2026, 1, 5, 6, 0, 0)
    back = E.csv_snapshot(spark, sf0001, snapshot_root=workdir, run_ts=ts)
    assert os.path.isdir(os.path.join(workdir, "20260105_060000"))
    # Empty strings come back as NULL; everything else is exact.
    def norm(df):
        return df.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])
    assert norm(raw).exceptAll(norm(back)).count() == 0
    assert norm(back).exceptAll(norm(raw)).count() == 0
    later = dt.datetime(2026, 1, 6, 6, 0, 0)
    files.write_csv_snapshot(raw.limit(3), workdir, later)
    files.write_csv_snapshot(raw.limit(2), workdir, later)
    assert sorted(os.listdir(workdir)) == ["20260105_060000", "20260106_060000"]
    assert files.read_csv_snapshot(spark, os.path.join(workdir, "20260106_060000"), raw.schema).count() == 2
    assert back.count() == raw.count()


def test_load_overwrite_replaces_and_skips_empty(spark, sf0001, workdir):
    raw = listing_extract(spark, sf0001)
    path = os.path.join(workdir, "raw")
    assert files.load_overwrite(raw.limit(5), path)
    assert files.load_overwrite(raw, path)
    landed = versions.read(spark, path)
    assert landed.exceptAll(raw).count() == 0 and landed.count() == raw.count()
    assert not files.load_overwrite(raw.where("false"), path)
    assert versions.read(spark, path).count() == raw.count()
    files.load_overwrite(raw.limit(2), path)
    assert landed.count() == raw.count() and versions.read(spark, path).count() == 2  # earlier results stay readable


def test_failed_write_keeps_the_old_table(spark, sf0001, workdir):
    raw = listing_extract(spark, sf0001)
    path = os.path.join(workdir, "raw")
    files.load_overwrite(raw, path)
    broken = raw.withColumn("price", F.when(F.col("page_num") > 1, F.raise_error(F.lit("source failed"))).otherwise(F.col("price")))
    with pytest.raises(Exception, match="source failed"):
        files.load_overwrite(broken, path)
    assert versions.read(spark, path).count() == raw.count()


def test_commits_never_replace_each_other(spark, workdir, monkeypatch):
    assert versions.read(spark, workdir) is None
    for version in "abc":
        versions.commit(spark, workdir, version)
    assert versions.committed(spark, workdir) == "c"
    monkeypatch.setattr(versions, "_pointers", lambda *_: ["000000000001"])  # a writer that missed the later commits
    with pytest.raises(Exception, match="AlreadyExists"):
        versions.commit(spark, workdir, "late")
    monkeypatch.undo()
    assert versions.committed(spark, workdir) == "c"


def test_published_table_keeps_earlier_frames_readable(spark, sf0001):
    raw = listing_extract(spark, sf0001).select("propertyCode", "price")
    name = layers.publish_table(spark, raw, "layer_test", "listings")
    earlier = spark.table(name)
    layers.publish_table(spark, raw.limit(3), "layer_test", "listings")
    assert earlier.count() == raw.count() and spark.table(name).count() == 3


def test_landed_extract_reports_rows(spark, sf0001, workdir):
    table, snapshots = os.path.join(workdir, "table"), os.path.join(workdir, "snapshots")
    names = spark.createDataFrame([], "search_location_id string, origin_location_name string")
    extract = E.extracted_listings(listing_pages(spark, sf0001), names)
    when = dt.datetime(2026, 1, 5, 6)
    assert E.land_extract(extract.where("false"), table, snapshots, when).isEmpty() and not os.path.exists(table)
    report = E.land_extract(extract, table, snapshots, when).collect()
    assert {sum(r.page_rows for r in report)} == {r.total_rows for r in report} == {extract.count()}
    stored = spark.read.option("header", "true").csv(os.path.join(snapshots, "20260105_060000_page_rows"))
    assert stored.count() == len(report)


def test_union_extracts_aligns_by_name(spark):
    a = spark.createDataFrame([("1", 10.0)], "propertyCode string, price double")
    b = spark.createDataFrame([(20.0, "2", "x")], "price double, propertyCode string, contactName string")
    out = pages.union_extracts({"North": a, "South": b}).orderBy("propertyCode").collect()
    assert [(r.propertyCode, r.price, r.contactName, r.origin_location_name) for r in out] == [
        ("1", 10.0, None, "North"),
        ("2", 20.0, "x", "South"),
    ]


def test_records_to_table_has_union_of_keys(spark, sf001):
    table = E.records_to_table(spark, sf001)
    elements = pages.page_elements(spark.read.parquet(os.path.join(sf001, "listing_pages.parquet")), keep=("page_id",))
    keys = set()
    for r in elements.select("element").toLocalIterator():
        keys |= set(json.loads(r.element))
    assert set(table.columns) == keys | {"page_id", "item_index"}
    assert table.count() == elements.count()


def test_listing_fields_can_read_nested_paths(spark):
    # A listing object made up for the test, with the seller nested.
    body = json.dumps({"propertyCode": 7, "price": "12.5", "contactInfo": {"commercialName": "Agencia X", "phone1": {"n": "+00 1"}}})
    df = spark.createDataFrame([(1, body)], "page_id long, element string")
    row = pages.listing_fields(
        df, ("propertyCode", "price", "contactName", "phoneNumberForMobileDialing"),
        {"contactName": "$.contactInfo.commercialName", "phoneNumberForMobileDialing": "$.contactInfo.phone1.n"},
    ).first()
    assert (row.propertyCode, row.price, row.contactName, row.phoneNumberForMobileDialing) == ("7", 12.5, "Agencia X", "+00 1")


def test_restart_fetches_only_missing_pages(spark, workdir):
    import datetime as dt

    _write_pages(workdir, "R", [40, 40, 40, 7], total=4)
    locations = [{"location_id": "R", "location_name": "R"}]
    day = dt.date(2026, 3, 1)
    # Landed so far (made up for the test): pages 1 and 3 of run 1; page 2 failed.
    runs = spark.createDataFrame([(1, "R", day)], "run_id long, search_location_id string, run_date date")
    landed = api.read_search_pages(spark, workdir, locations, run_id=1, pause_seconds=0, only_pages={"R": [1, 3]})
    landed = landed.withColumn("page_id", F.col("page_num"))
    missing = E.pages_to_refetch(pages.missing_pages(runs, landed), day)
    assert missing == {"R": [2, 4]}
    refetched = api.read_search_pages(spark, workdir, locations, run_id=2, pause_seconds=0, only_pages=missing).collect()
    assert sorted(r.page_num for r in refetched) == [2, 4]


def test_readers_share_one_request_schedule(workdir, monkeypatch):
    for location in "ABCDE":
        _write_pages(workdir, location, [3, 3, 1], total=3)
    asked, fetch = [], api._fetch
    monkeypatch.setattr(api, "_fetch", lambda endpoint, location, name, page, *rest: (asked.append((time.time(), location, page)), fetch(endpoint, location, name, page, *rest))[1])
    options = {"endpoint": workdir, "locations": json.dumps([{"location_id": x, "location_name": x} for x in "ABCDE"]), "pause_seconds": "0.1", "readers": "3"}
    reader = api.ListingSearchReader(options)
    parts = reader.partitions()
    with ThreadPoolExecutor(len(parts)) as pool:
        rows = list(pool.map(lambda part: list(reader.read(part)), parts))
    assert len(parts) == 3 and sum(map(len, rows)) == 15
    assert sorted(a[1:] for a in asked) == [(x, page) for x in "ABCDE" for page in (1, 2, 3)]  # each page once
    times = sorted(a[0] for a in asked)
    assert min(b - a for a, b in zip(times, times[1:])) > 0.06  # a pause of 0.1 s, less what the machine delays


def test_live_extraction_through_the_source(spark, sf0001, workdir):
    active = [r.location_id for r in spark.read.parquet(f"{sf0001}/search_areas.parquet").where("is_active").collect()]
    saved, table, snapshots = (os.path.join(workdir, x) for x in ("saved", "table", "snapshots"))
    for n, location in enumerate(active[:3]):
        _write_pages(saved, location, [40, 2 + n], total=2)
    when = dt.datetime(2026, 3, 1, 6)
    found = E.live_extraction(spark, sf0001, saved, table, snapshots, when, pause_seconds=0.01)
    assert found.count() == 129 and versions.read(spark, table).exceptAll(found).isEmpty()
    assert {"20260301_060000", "20260301_060000_page_rows"} <= set(os.listdir(snapshots))
    os.makedirs(os.path.join(workdir, "nothing"))
    assert E.live_extraction(spark, sf0001, os.path.join(workdir, "nothing"), table, snapshots, when, pause_seconds=0.01).isEmpty()
    assert versions.read(spark, table).count() == 129


def test_layers_last_and_switch_together(spark, sf0001):
    raw_path = f"{sf0001}/listing_extract.parquet"
    names = layers.LayerNames("last_base", "last_staging", "last_enriched", "last_mart")
    assert refresh.current_release(spark, names) == {}
    published = refresh.publish_layers(spark, raw_path, names)
    earlier = refresh.current_release(spark, names)
    other = spark.newSession()
    base = clean.build_base(spark.read.parquet(raw_path))
    seen = other.table(published.base)
    assert seen.columns == base.columns and seen.count() == base.count()
    content = [F.xxhash64(*base.columns).alias("content")]
    assert spark.table(published.base).select(content).exceptAll(base.select(content)).isEmpty()
    refresh.publish_layers(spark, raw_path, names, run_ts=dt.datetime(2026, 7, 9))
    now = refresh.current_release(spark, names)
    assert {r[0] for df in now.values() for r in df.select("processed_at").distinct().collect()} == {dt.datetime(2026, 7, 9)}
    assert earlier["enriched"].count() == now["enriched"].count() == other.table(published.mart).count()
