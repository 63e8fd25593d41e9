"""Landed API pages: paging rule, listing objects and the flat raw table.

A page row is (page_id, run_id, search_location_id, page_num, fetched_at,
http_status, body).  A 200 body is a JSON object with ``totalPages`` and
``elementList``, an array of listing objects.  Everything here is a
DataFrame job over the page table, so pages are parsed in parallel and no
payload passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.schema import (
    BOOLEAN_COLUMNS,
    DOUBLE_COLUMNS,
    PAYLOAD_KEYS,
    PAYLOAD_LISTING_SCHEMA,
    WHOLE_NUMBER_COLUMNS,
)

# Listing objects are kept as JSON text, one string per element, so each
# can be parsed against any schema and its keys listed.
PAGE_SCHEMA = "struct<totalPages: string, elementList: array<string>>"


def ok_pages(pages: DataFrame) -> DataFrame:
    """Pages answered with status 200 and a body."""
    return pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())


def with_parsed_body(pages: DataFrame) -> DataFrame:
    """Add ``_page``: the body parsed into totalPages and raw element texts."""
    return pages.withColumn("_page", F.from_json("body", PAGE_SCHEMA))


def page_elements(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "run_id", "search_location_id", "page_num")) -> DataFrame:
    """One row per listing object of every 200 page: ``keep`` columns, item_index and the object's JSON text."""
    parsed = with_parsed_body(ok_pages(pages))
    return parsed.select(*keep, F.posexplode(F.col("_page.elementList")).alias("item_index", "element")).withColumn(
        "item_index", F.col("item_index").cast("long")
    )


def typed_field(element: Column, name: str) -> Column:
    """Field ``name`` of a parsed listing object under its raw table type.

    Numbers may arrive as JSON numbers or as numeric text; both are read.
    """
    value = element[name]
    if name in DOUBLE_COLUMNS:
        return value.try_cast("double").alias(name)
    if name in WHOLE_NUMBER_COLUMNS:
        return value.try_cast("double").cast("long").alias(name)
    if name in BOOLEAN_COLUMNS:
        return value.cast("boolean").alias(name)
    return value.alias(name)


def listing_fields(
    elements: DataFrame, columns: tuple[str, ...] = PAYLOAD_KEYS, paths: dict[str, str] | None = None
) -> DataFrame:
    """Parse the element JSON into the raw listing columns (absent or null keys give NULL).

    Columns are read from the object's top-level key of the same name;
    ``paths`` maps a column to a JSON path instead (for example
    ``{"contactName": "$.contactInfo.commercialName"}``) for payloads that
    nest it.
    """
    paths = paths or {}
    parsed = elements.withColumn("_l", F.from_json("element", PAYLOAD_LISTING_SCHEMA))
    others = [c for c in elements.columns if c != "element"]
    fields = []
    for c in columns:
        if c in paths:
            nested = F.struct(F.get_json_object("element", paths[c]).alias(c))
            fields.append(typed_field(nested, c))
        else:
            fields.append(typed_field(F.col("_l"), c))
    return parsed.select(*others, *fields)


def kept_pages(pages: DataFrame) -> DataFrame:
    """Pages a paging pass yields: 1 .. totalPages, stopping before the first missing or failed page.

    totalPages comes from page 1's body (1 if absent or page 1 failed);
    later pages' values are ignored.  A run has few pages, so the
    per-run window is small; runs are spread over all tasks.
    """
    per_page = pages.groupBy("run_id", "page_num").agg(
        F.max(F.when(F.col("http_status") == 200, F.lit(1)).otherwise(F.lit(0))).alias("_ok"),
        F.max(F.when((F.col("page_num") == 1) & (F.col("http_status") == 200), F.from_json("body", PAGE_SCHEMA)["totalPages"])).alias("_tp"),
    )
    by_run = Window.partitionBy("run_id")
    run_order = by_run.orderBy("page_num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.coalesce(F.max(F.col("_tp").try_cast("double").cast("long")).over(by_run), F.lit(1))
    marked = (
        per_page.where(F.col("page_num") >= 1)
        .withColumn("_total", total)
        .withColumn("_oks", F.sum("_ok").over(run_order))
    )
    keep = marked.where((F.col("page_num") <= F.col("_total")) & (F.col("_oks") == F.col("page_num"))).select("run_id", "page_num")
    tie = [F.col(c) for c in ("fetched_at", "page_id") if c in pages.columns]
    ranked = pages.withColumn(
        "_pick",
        F.row_number().over(
            Window.partitionBy("run_id", "page_num").orderBy(F.when(F.col("http_status") == 200, 0).otherwise(1), *tie)
        ),
    ).where(F.col("_pick") == 1).drop("_pick")
    return ranked.join(keep, ["run_id", "page_num"], "left_semi")


def latest_answers(pages: DataFrame) -> DataFrame:
    """Of each search location's page, the response fetched last (ties: greatest page_id), as one run per location.

    Lets landed pages answer a new search.  A body that is no JSON object
    counts as a failure, as it does when it comes from the API.
    """
    tie = [F.desc(c) for c in ("fetched_at", "page_id") if c in pages.columns]
    newest = Window.partitionBy("search_location_id", "page_num").orderBy(*tie)
    answers = pages.withColumn("_newest", F.row_number().over(newest)).where("_newest = 1").drop("_newest", "run_id")
    is_object = F.coalesce(F.json_object_keys("body").isNotNull(), F.lit(False))
    return answers.withColumn("http_status", F.when((F.col("http_status") != 200) | is_object, F.col("http_status"))).withColumn("run_id", F.col("search_location_id"))


def page_row_counts(pages: DataFrame) -> DataFrame:
    """Listings per fetched page, run totals and distinct fields per run."""
    ok = with_parsed_body(ok_pages(pages))
    per_page = ok.select(
        "run_id",
        "search_location_id",
        "page_num",
        F.coalesce(F.size(F.col("_page.elementList")), F.lit(0)).cast("long").alias("page_rows"),
        F.col("_page.elementList").alias("_els"),
    )
    fields = (
        per_page.select("run_id", F.explode("_els").alias("_el"))
        .select("run_id", F.explode(F.json_object_keys("_el")).alias("_key"))
        .groupBy("run_id")
        .agg(F.countDistinct("_key").alias("run_fields"))
    )
    by_run = Window.partitionBy("run_id")
    counted = per_page.drop("_els").withColumn("run_rows", F.sum("page_rows").over(by_run))
    return counted.join(fields, "run_id", "left").select(
        "run_id",
        "search_location_id",
        "page_num",
        "page_rows",
        "run_rows",
        F.coalesce(F.col("run_fields"), F.lit(0)).cast("long").alias("run_fields"),
    )


def key_presence(pages: DataFrame, expected: tuple[str, ...] = PAYLOAD_KEYS) -> DataFrame:
    """Top-level keys of the listing objects against the expected keys.

    One row per key found in any element and per expected key found in
    none: key_name, elements_with_key and expected.
    """
    elements = page_elements(pages, keep=())
    found = (
        elements.select(F.explode(F.json_object_keys("element")).alias("key_name"))
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("elements_with_key"))
    )
    spark = pages.sparkSession
    wanted = spark.createDataFrame([(k,) for k in expected], "key_name string")
    return (
        found.join(wanted.withColumn("expected", F.lit(True)), "key_name", "full_outer")
        .select(
            "key_name",
            F.coalesce(F.col("elements_with_key"), F.lit(0)).cast("long").alias("elements_with_key"),
            F.coalesce(F.col("expected"), F.lit(False)).alias("expected"),
        )
    )


def missing_pages(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages each (search location, run date) still lacks after its attempts.

    A page is landed when some attempt has it with status 200 and a body.
    The expected count is totalPages of the earliest-fetched landed page 1
    of the group, or 1.
    """
    groups = runs.select("run_id", "search_location_id", "run_date")
    landed = ok_pages(pages).join(groups.drop("search_location_id"), "run_id").select(
        "search_location_id", "run_date", "page_num", "fetched_at", "page_id", "body"
    )
    first_page = Window.partitionBy("search_location_id", "run_date").orderBy("fetched_at", "page_id")
    expected = (
        landed.where(F.col("page_num") == 1)
        .withColumn("_r", F.row_number().over(first_page))
        .where("_r = 1")
        .select(
            "search_location_id",
            "run_date",
            F.from_json("body", PAGE_SCHEMA)["totalPages"].try_cast("double").cast("long").alias("_tp"),
        )
    )
    all_groups = groups.select("search_location_id", "run_date").distinct()
    wanted = (
        all_groups.join(expected, ["search_location_id", "run_date"], "left")
        .select(
            "search_location_id",
            "run_date",
            F.explode(F.sequence(F.lit(1).cast("long"), F.greatest(F.coalesce("_tp", F.lit(1)), F.lit(1)).cast("long"))).alias(
                "page_num"
            ),
        )
    )
    have = landed.select("search_location_id", "run_date", "page_num")
    return wanted.join(have, ["search_location_id", "run_date", "page_num"], "left_anti")


def union_extracts(extracts: dict[str, DataFrame]) -> DataFrame:
    """Concatenate per-location extracts, aligning fields by name and tagging each with its location name.

    Extracts with different fields are aligned by name; missing fields
    become NULL; duplicates are kept.
    """
    out = None
    for name, df in extracts.items():
        tagged = df.withColumn("origin_location_name", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no extracts to union")
    return out
