"""Durable storage of the cleaned log as a date-partitioned Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.schema import BUY, CLEAN_COLUMNS


def write_by_date(df: DataFrame, path: str, extra_partitions: tuple = ()) -> None:
    """Replace exactly the event_date partitions present in ``df``; keep the others.

    A rebalance on event_date lets adaptive execution split large dates and merge
    small ones, so each date gets a few well-sized files instead of one file per
    task and date.
    """
    (
        df.hint("rebalance", "event_date", *extra_partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", *extra_partitions)
        .parquet(path)
    )


def store_clean_log(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Write the cleaned log partitioned by event_date, replacing only its dates.

    Returns one row per date written, counted from the table afterwards. Only the
    partitions of those dates are read for it.
    """
    clean = clean.select(*CLEAN_COLUMNS)
    dates = [r.event_date for r in clean.select("event_date").distinct().collect()]
    write_by_date(clean, path)
    return (
        spark.read.schema(clean.schema)
        .parquet(path)
        .where(F.col("event_date").isin(dates))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("behavior") == BUY).alias("buy_rows"),
        )
        .orderBy("event_date")
    )


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored cleaned log with its twelve columns."""
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)
