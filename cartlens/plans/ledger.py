"""A ledger of daily sales whose published rows never change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions import measures as M
from cartlens.operators.validate import accepted_records
from cartlens.plans.ingest import _exists
from cartlens.sources.landed import delivered_records, first_deliveries

LEDGER_SCHEMA = "event_date date, is_adjustment boolean, records bigint, pv bigint, orders bigint, gmv double, booked_on date"


def bookings(log_lines: DataFrame, landing_files: DataFrame, wait_days: int = 2) -> DataFrame:
    """Accepted records per event_date and the date on which they are booked: the day's
    closing date, ``wait_days`` after it, or the date of their arrival if that is later."""
    deliveries = first_deliveries(landing_files)
    records = accepted_records(delivered_records(log_lines, deliveries), keep=("file_name", "line_no"))
    # a few dates per file are left before the join
    dates = records.groupBy("file_name", "event_date").agg(
        M.events().alias("records"), M.pv().alias("pv"), M.orders().alias("orders"),
        M.gmv_exact().alias("amount"), F.sum(M.large_amount()).alias("large"),
    )
    arrival, closing = F.to_date("landed_at"), F.date_add("event_date", wait_days)
    dated = dates.join(deliveries, "file_name").withColumn("booked_on", F.greatest(arrival, closing))
    return dated.groupBy("event_date", (F.col("booked_on") > closing).alias("is_adjustment"), "booked_on").agg(
        F.sum("records").alias("records"), F.sum("pv").alias("pv"), F.sum("orders").alias("orders"),
        M.to_money(F.sum("amount"), F.sum("large")).alias("gmv"),
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def close_daily_sales(
    spark: SparkSession,
    log_lines: DataFrame,
    landing_files: DataFrame,
    path: str,
    wait_days: int = 2,
    until: dt.date | None = None,
) -> DataFrame:
    """Append the bookings of every date up to ``until`` that the ledger at ``path`` lacks,
    and return the whole ledger.

    ``until`` is the last date whose deliveries have all landed; without it, everything is
    booked, which is right once no more deliveries come. A booking date is one partition and
    appears as a whole, so after a stop the next run goes on with those that are missing.
    """
    due = bookings(log_lines, landing_files, wait_days)
    if until is not None:
        due = due.where(F.col("booked_on") <= F.lit(until))
    booked = [r.booked_on for r in read_ledger(spark, path).select("booked_on").distinct().collect()]
    if booked:
        due = due.where(~F.col("booked_on").isin(booked))
    (
        due.repartition("booked_on")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("booked_on")
        .parquet(path)
    )
    columns = ["event_date", "booked_on", "is_adjustment", "records", "pv", "orders", "gmv"]
    return read_ledger(spark, path).select(*columns).orderBy("event_date", "booked_on")
