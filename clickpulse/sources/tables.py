"""Reads of the shop's Parquet tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Callers list the
columns they need; the projection and any later filter reach the Parquet scan
(``ReadSchema`` / ``PushedFilters``), so a two-column query never reads the
other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def shop_events(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Landed interaction events (the largest table)."""
    return read_table(spark, base, "shop_events", columns)


def event_messages(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Raw records of the event topic."""
    return read_table(spark, base, "event_messages", columns)


def kpi_writes(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Write log of the KPI sink."""
    return read_table(spark, base, "kpi_writes", columns)


def catalog(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "catalog", columns)


def shoppers(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "shoppers", columns)
