"""Distinct shoppers of the last days, from one stored summary per day.

A day's summary is a sketch of its shoppers. Sketches of several days merge into one of
all their shoppers, each counted once, so a new day costs its own rows and a few summaries,
never the earlier log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.approx import THETA_LOG_SIZE

SPANS = (7, 28)


def add_summaries(clean: DataFrame, path: str, batch: str) -> None:
    """Store a summary of each day in ``clean`` (new rows only) in the table at ``path``.

    Rows of a day may come in several batches; their summaries add up. Running a batch again
    under its name replaces what it stored, so a stop in between does no harm.
    """
    summaries = clean.groupBy("event_date").agg(F.theta_sketch_agg("user_id", THETA_LOG_SIZE).alias("shoppers"))
    (
        summaries.withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def rolling_visitors(spark: SparkSession, path: str, spans: Sequence[int] = SPANS) -> DataFrame:
    """Per event_date in the stored summaries: estimated distinct shoppers of the last days,
    that day included, as ``uv_<n>d_estimate`` for each n in ``spans``."""
    schema = "event_date date, shoppers binary, batch string"
    stored = spark.read.schema(schema).parquet(path).groupBy("event_date")
    days = stored.agg(F.theta_union_agg("shoppers", THETA_LOG_SIZE).alias("shoppers"))
    # each day's summary counts for itself and the following days, where these have rows
    ages = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age")
    parts = days.select(F.col("event_date").alias("day"), "shoppers", ages)
    parts = parts.select(F.date_add("day", F.col("age")).alias("event_date"), "age", "shoppers")
    union = lambda n: F.theta_union_agg(F.when(F.col("age") < n, F.col("shoppers")), THETA_LOG_SIZE)
    rows = parts.join(days.select("event_date"), "event_date").groupBy("event_date")
    return rows.agg(*(F.theta_sketch_estimate(union(n)).cast("double").alias(f"uv_{n}d_estimate") for n in spans)).orderBy("event_date")
