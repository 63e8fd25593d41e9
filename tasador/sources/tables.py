"""Scans of the landed source tables.

Tables are Parquet, one folder or file per table under a tables folder.
Scans are lazy: Catalyst prunes columns and pushes filters into the
Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table: ``<name>.parquet`` when present, else the folder ``<name>``."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    return path if os.path.exists(path) or "://" in tables_dir else os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a named table in full, every row and column as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def listing_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw listings table."""
    return read_table(spark, tables_dir, "listing_extract")


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed API pages."""
    return read_table(spark, tables_dir, "listing_pages")


def search_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured search locations."""
    return read_table(spark, tables_dir, "search_areas")


def extract_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per extraction attempt."""
    return read_table(spark, tables_dir, "extract_runs")
