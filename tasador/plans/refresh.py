"""The daily full refresh: raw -> base -> staging -> enriched -> mart -> checks.

One Spark application replaces the chain of scheduled tasks: each layer
is published before the next reads it, the checks run only once the mart
is visible, and the run is marked failed when any check fails.  The run
time defaults to the newest extract time, so a rerun on the same input
gives the same tables.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.config import DEFAULT, ValuationConfig
from tasador.operators import clean
from tasador.operators.quality import declared_checks
from tasador.operators.scoring import enrich
from tasador.sources import versions
from tasador.sources.layers import LayerNames, point_table, publish_mart_view, publish_query, write_version
from tasador.sources.tables import table_path


class ChecksFailed(RuntimeError):
    """Raised when a declared data check fails and the caller asked to fail the run."""


@dataclass(frozen=True)
class PublishedLayers:
    base: str
    staging: str
    enriched: str
    mart: str


def publish_layers(
    spark: SparkSession,
    raw_path: str,
    names: LayerNames = LayerNames(),
    run_ts: dt.datetime | None = None,
    cfg: ValuationConfig = DEFAULT,
    release_path: str | None = None,
) -> PublishedLayers:
    """Build every layer from the raw listings at ``raw_path``, then publish them together; returns the published names.

    Both tables are written in full before any reader can see them.  Then one
    commit makes them the current release (see ``current_release``), and the
    catalog's tables and views follow within moments.
    """
    raw = spark.read.parquet(raw_path)
    staging = write_version(spark, clean.build_staging(raw, run_ts), names.staging, names.table)
    enriched = write_version(spark, enrich(spark.read.parquet(staging), cfg), names.enriched, names.table)
    versions.commit(spark, release_path or _release_path(spark, names), json.dumps({"staging": staging, "enriched": enriched}))
    return PublishedLayers(
        publish_query(spark, clean.base_query(f"parquet.`{raw_path}`", raw.columns), names.base, names.table),
        point_table(spark, names.staging, names.table, staging),
        table := point_table(spark, names.enriched, names.table, enriched),
        publish_mart_view(spark, table, names.mart, cfg.mart_name),
    )


def _release_path(spark: SparkSession, names: LayerNames) -> str:
    return "/".join([spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), f"{names.staging}_release"])


def current_release(spark: SparkSession, names: LayerNames = LayerNames(), release_path: str | None = None) -> dict[str, DataFrame]:
    """The staging and enriched tables of one and the same run, the last that finished; empty before the first."""
    release = versions.committed(spark, release_path or _release_path(spark, names))
    return {layer: spark.read.parquet(path) for layer, path in json.loads(release or "{}").items()}


def run_checks(spark: SparkSession, layers: PublishedLayers) -> DataFrame:
    """Every declared check over the published layers."""
    return declared_checks(spark.table(layers.base), spark.table(layers.staging), spark.table(layers.enriched), spark.table(layers.mart))


def full_refresh_run(
    spark: SparkSession,
    raw_path: str,
    names: LayerNames = LayerNames(),
    run_ts: dt.datetime | None = None,
    status_dir: str | None = None,
    fail_on_check: bool = False,
    cfg: ValuationConfig = DEFAULT,
) -> DataFrame:
    """Rebuild all layers, then run the checks and record the run's status.

    The check results are small (one row per check) and are collected to
    decide the run's status.  The status (succeeded or failed, with the
    failed checks) is written as JSON under ``status_dir`` (default: the
    warehouse folder); with ``fail_on_check`` a failed check also raises.
    """
    layers = publish_layers(spark, raw_path, names, run_ts, cfg)
    checks = run_checks(spark, layers)
    rows = checks.collect()
    results = spark.createDataFrame(rows, checks.schema)
    failed = [r for r in rows if not r["passed"]]
    status = {
        "status": "failed" if failed else "succeeded",
        "failed_checks": [f"{r['layer']}.{r['check_name']}.{r['column_name']}" for r in failed],
        "layers": json.dumps(layers.__dict__),
        "finished_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
    }
    folder = status_dir or "/".join([spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "listings_runs", "latest"])
    spark.createDataFrame([status], "status string, failed_checks array<string>, layers string, finished_at timestamp").coalesce(
        1
    ).write.mode("overwrite").json(folder)
    if failed and fail_on_check:
        raise ChecksFailed(", ".join(f"{r['layer']}.{r['check_name']}({r['column_name']})={r['failures']}" for r in failed))
    return results


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rebuild of every layer from the raw listings, then every declared check."""
    return full_refresh_run(spark, table_path(tables_dir, "listing_extract"))


def read_run_status(spark: SparkSession, status_dir: str) -> dict:
    """The status a run recorded under ``status_dir``."""
    return spark.read.json(status_dir).first().asDict()


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared check, run once the mart is published; the run's status is recorded."""
    return full_refresh_run(spark, table_path(tables_dir, "listing_extract"))


def materialize_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish base as a view and staging and enriched as rebuilt tables; report each layer's rows."""
    layers = publish_layers(spark, table_path(tables_dir, "listing_extract"))
    out = None
    for layer, name, kind in (
        ("base", layers.base, "view"),
        ("staging", layers.staging, "table"),
        ("enriched", layers.enriched, "table"),
        ("mart", layers.mart, "view"),
    ):
        part = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("published_as"), F.lit(kind).alias("kind"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def mart_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart view: every enriched column under the public mart name."""
    layers = publish_layers(spark, table_path(tables_dir, "listing_extract"))
    return spark.table(layers.mart)
