"""Reconciliation of the delivery manifest with the landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_deliveries(landing_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, first landing, declared vs actual record lines.

    Line counts come from one aggregate over the lines (map-side combined, one
    row per file); both join sides then have one row per file.
    """
    manifest = landing_files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.min_by("declared_rows", "batch_id").alias("declared_rows"),
    )
    actual = log_lines.groupBy("file_name").agg(
        F.count_if(F.col("line_no") != 1).alias("actual_rows")
    )
    status = (
        F.when(F.col("actual_rows").isNull(), F.lit("missing"))
        .when(F.col("declared_rows").isNull(), F.lit("unknown"))
        .when(F.col("declared_rows") != F.col("actual_rows"), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return (
        manifest.join(actual, "file_name", "left")
        .select(
            "file_name",
            "deliveries",
            F.col("first_landed_at").cast("timestamp_ntz").alias("first_landed_at"),
            "declared_rows",
            "actual_rows",
            status.alias("status"),
        )
        .orderBy("file_name")
    )
