"""Fetches tied on every ordering column: one of them is kept, the same one on every run."""

from __future__ import annotations

from pyspark.sql import functions as F

from tasador.operators import clean
from tasador.sources.tables import listing_extract

KEYS = ["propertyCode", "extracted_at", "page_num", "item_index", "loaded_at"]


def test_dedupe_keeps_one_of_the_latest_tied_rows(spark, odd_raw):
    raw = listing_extract(spark, odd_raw)
    kept = clean.dedupe_listings(raw).drop("rn")
    assert kept.groupBy("propertyCode").count().where("count > 1").count() == 0
    assert kept.count() == raw.select("propertyCode").distinct().count()
    # Every kept row is a real row, and one of the latest fetches of its code.
    assert kept.exceptAll(raw).count() == 0
    latest = raw.groupBy("propertyCode").agg(F.max("extracted_at").alias("m"))
    wrong = kept.join(latest, kept["propertyCode"].eqNullSafe(latest["propertyCode"])).where(F.col("extracted_at") != F.col("m"))
    assert wrong.count() == 0


def test_dedupe_choice_is_stable_across_runs_and_partitionings(spark, odd_raw):
    raw = listing_extract(spark, odd_raw)
    first = clean.dedupe_listings(raw)
    again = clean.dedupe_listings(raw.repartition(7))
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_odd_tables_do_hold_exact_ties(spark, odd_raw):
    raw = listing_extract(spark, odd_raw).dropDuplicates()
    assert raw.groupBy(*KEYS).count().where("count > 1").count() > 0
