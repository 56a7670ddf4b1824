"""How late the records of landed files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.measures import ratio_half_up
from cartlens.operators.validate import accepted_records
from cartlens.sources.landed import delivered_records, first_deliveries


def arrival_completeness(log_lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per event_date and days of delay: accepted records that arrived so late, and the
    share of the day's records that had arrived by then. A record arrives with the first
    delivery of its file."""
    deliveries = first_deliveries(landing_files)
    records = accepted_records(delivered_records(log_lines, deliveries), keep=("file_name", "line_no"))
    # a few dates per file are left before the join
    dates = records.groupBy("file_name", "event_date").agg(F.count(F.lit(1)).alias("n"))
    delay = F.date_diff(F.to_date("landed_at"), F.col("event_date"))
    delays = (
        dates.join(deliveries, "file_name")
        .groupBy("event_date", delay.alias("delay_days"))
        .agg(F.sum("n").alias("records"))
    )
    day = Window.partitionBy("event_date")
    landed = F.sum("records").over(day.orderBy("delay_days"))
    share = delays.withColumn("landed", landed).withColumn("total", F.sum("records").over(day))
    return share.select(
        "event_date", "delay_days", "records", ratio_half_up(F.col("landed"), F.col("total"), 4).alias("landed_share")
    ).orderBy("event_date", "delay_days")
