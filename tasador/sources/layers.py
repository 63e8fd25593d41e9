"""Publishing layers: views and fully replaced tables, each in its own namespace.

base is a view (recomputed by every reader), staging and enriched are
tables rewritten in full on every run, and the mart is a view over the
enriched table under its public name.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class LayerNames:
    base: str = "listings_base"
    staging: str = "listings_staging"
    enriched: str = "listings_enriched"
    mart: str = "listings_mart"
    table: str = "properties"


def publish_query(spark: SparkSession, query: str, namespace: str, name: str) -> str:
    """Publish SQL text as the lasting view ``namespace.name``, which other sessions read too."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query}")
    return f"{namespace}.{name}"


def table_location(spark: SparkSession, namespace: str, name: str) -> str:
    """Folder of a published table: ``<warehouse>/<namespace>.db/<name>``."""
    return "/".join([spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), f"{namespace}.db", name])


def write_version(spark: SparkSession, df: DataFrame, namespace: str, name: str, location: str | None = None) -> str:
    """Write ``df`` as a new version of ``namespace.name``, which nobody reads yet; returns its folder."""
    path = f"{location or table_location(spark, namespace, name)}/version={uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def point_table(spark: SparkSession, namespace: str, name: str, path: str) -> str:
    """Let the table ``namespace.name`` read the version at ``path``.

    A table with the same columns is moved in one step of the catalog, so
    readers find it at every moment; only changed columns need a new table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    qualified = f"{namespace}.{name}"
    if spark.catalog.tableExists(qualified) and spark.table(qualified).dtypes == spark.read.parquet(path).dtypes:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.catalog.refreshTable(qualified)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")  # the table is external: its files stay
        spark.catalog.createTable(qualified, path=path, source="parquet")
    return qualified


def publish_table(spark: SparkSession, df: DataFrame, namespace: str, name: str, location: str | None = None) -> str:
    """Fully replace the table ``namespace.name`` with ``df`` (Parquet at an explicit location).

    A write that fails leaves the old table as it was, and frames that were
    read from it stay readable.  Folders of earlier versions stay until the
    warehouse's owner removes them.
    """
    return point_table(spark, namespace, name, write_version(spark, df, namespace, name, location))


def publish_mart_view(spark: SparkSession, source_table: str, namespace: str, name: str) -> str:
    """Expose every column of ``source_table`` under the public mart name, as a view."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    qualified = f"{namespace}.{name}"
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS SELECT * FROM {source_table}")
    return qualified
