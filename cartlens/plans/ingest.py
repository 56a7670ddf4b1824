"""Ingest of landed CSV deliveries into the cleaned, date-partitioned table.

Deliveries are applied in batches. Each batch is identified by a key (the
lowest delivery batch_id it applies), and everything it writes lives in
partitions carrying that key: accepted rows under (event_date, ingest_batch),
quarantined lines and the progress record under ingest_batch. Rewriting a
batch therefore replaces exactly its own output, so a batch interrupted at any
point can simply be run again: no file is lost or applied twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.validate import (
    ACCEPTED_COLUMNS,
    QUARANTINE_COLUMNS,
    accepted_records,
    rejected_records,
)
from cartlens.plans.storage import write_by_date
from cartlens.sources.landed import delivered_records, first_deliveries


class IngestPaths:
    """Locations of the accepted table, the quarantine and the progress log."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.table = f"{root}/accepted"
        self.quarantine = f"{root}/quarantine"
        self.progress = f"{root}/progress"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


_PROGRESS_SCHEMA = "file_name string, batch_id long, ingest_batch long"


def applied_files(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """(file_name, batch_id, ingest_batch) of every file applied so far."""
    if not _exists(spark, paths.progress):
        return spark.createDataFrame([], _PROGRESS_SCHEMA)
    return spark.read.schema(_PROGRESS_SCHEMA).parquet(paths.progress)


def pending_deliveries(spark: SparkSession, deliveries: DataFrame, paths: IngestPaths, key: int | None = None) -> DataFrame:
    """First delivery of each file in ``deliveries`` not applied by another batch."""
    done = applied_files(spark, paths)
    if key is not None:
        done = done.where(F.col("ingest_batch") != F.lit(key))
    return first_deliveries(deliveries).join(done.select("file_name"), "file_name", "left_anti")


def apply_deliveries(
    spark: SparkSession,
    log_lines: DataFrame,
    pending: DataFrame,
    paths: IngestPaths,
    key: int,
) -> None:
    """Parse, validate and write the records of ``pending`` files as batch ``key``."""
    pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
    records = delivered_records(log_lines, pending)
    records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tag = F.lit(key).cast("long").alias("ingest_batch")
        accepted = accepted_records(records).select(*ACCEPTED_COLUMNS, tag)
        write_by_date(accepted, paths.table, extra_partitions=("ingest_batch",))
        (
            rejected_records(records)
            .select(*QUARANTINE_COLUMNS, tag)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_batch")
            .parquet(paths.quarantine)
        )
        (
            pending.select("file_name", "batch_id", tag)
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_batch")
            .parquet(paths.progress)
        )
    finally:
        records.unpersist()
        pending.unpersist()


def ingest_landed_csv(
    spark: SparkSession,
    log_lines: DataFrame,
    landing_files: DataFrame,
    root: str,
) -> DataFrame:
    """Apply every delivered file not yet applied, then return the accepted table.

    Run it again after new deliveries land, or after a stop: files already
    applied are skipped, and an interrupted batch is rewritten in place.
    """
    paths = IngestPaths(root)
    pending = pending_deliveries(spark, landing_files, paths)
    key = pending.agg(F.min("batch_id")).first()[0]
    if key is not None:
        # Re-derive the pending set excluding only other batches' files, so a
        # rerun of an interrupted batch sees the same files again.
        pending = pending_deliveries(spark, landing_files, paths, key=key)
        apply_deliveries(spark, log_lines, pending, paths, key)
    return read_accepted(spark, paths)


def read_accepted(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    if not _exists(spark, paths.table):
        return spark.createDataFrame([], _accepted_schema())
    return spark.read.schema(_accepted_schema()).parquet(paths.table).select(*ACCEPTED_COLUMNS)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    if not _exists(spark, paths.quarantine):
        return spark.createDataFrame([], "file_name string, line_no bigint, line string, reason string")
    return spark.read.parquet(paths.quarantine).select(*QUARANTINE_COLUMNS)


def _accepted_schema() -> str:
    return (
        "file_name string, line_no bigint, event_time string, user_id string, item_id string, "
        "category string, behavior string, province string, price double, quantity int, "
        "event_ts timestamp, event_date date, event_hour int, pay_amount double"
    )
