"""Catalog sinks: session temporary views and warehouse tables over report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_DB = "ecommerce_dw"


def register_views(reports: dict[str, DataFrame]) -> list[str]:
    """Expose each report to SQL in this session as tmp_<name>."""
    names = []
    for name, df in reports.items():
        view = f"tmp_{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names


def register_tables(spark: SparkSession, locations: dict[str, str], database: str = WAREHOUSE_DB) -> list[str]:
    """Create ``database`` if absent and (re)register ads_<name> over each Parquet folder.

    Tables are external: dropping the old definition leaves files alone, and
    the new one points at the folder already written, so nothing is copied.
    The session's current database is not changed.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    tables = []
    for name, path in locations.items():
        table = f"`{database}`.`ads_{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(f"{database}.ads_{name}", path=path, source="parquet")
        tables.append(f"ads_{name}")
    return tables
