"""Streaming jobs driven by the delivery manifest: each micro-batch holds
newly landed deliveries, whose lines are read from the landed-lines table.

Every micro-batch is applied with the resumable ingest of ``plans.ingest``,
keyed by the lowest delivery batch_id it holds, so a replayed micro-batch
rewrites exactly its own output. Jobs built on top (daily refresh, watermarked
windows) derive their tables from what was ingested, again idempotently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions import measures as M
from cartlens.plans.ingest import (
    IngestPaths,
    _accepted_schema,
    _exists,
    applied_files,
    apply_deliveries,
    pending_deliveries,
    read_accepted,
)
from cartlens.streaming import snapshots as S

WATERMARK_DELAY = "INTERVAL 24 HOURS"


def _ingest_batch(spark: SparkSession, log_lines: DataFrame, batch: DataFrame, paths: IngestPaths):
    """Apply a micro-batch of deliveries; returns (key, its newly applied files) or None."""
    key = batch.agg(F.min("batch_id")).first()[0]
    if key is None:
        return None
    pending = pending_deliveries(spark, batch, paths, key=key)
    apply_deliveries(spark, log_lines, pending, paths, key)
    # read back from the progress log, which spares working them out anew
    applied = applied_files(spark, paths).where(F.col("ingest_batch") == F.lit(key))
    return key, applied.select("file_name", "batch_id")


def _batch_rows(spark: SparkSession, paths: IngestPaths, key: int) -> DataFrame:
    """Accepted rows written by batch ``key`` (partition pruning on ingest_batch)."""
    stored = spark.read.schema(f"{_accepted_schema()}, ingest_batch long").parquet(paths.table)
    return stored.where(F.col("ingest_batch") == F.lit(key))


def _start(stream: DataFrame, apply, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _await(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# Landed ingest --------------------------------------------------------------

def start_landed_ingest(
    deliveries: DataFrame, log_lines: DataFrame, root: str, available_now: bool = True
) -> StreamingQuery:
    """Ingest deliveries as they arrive into <root>/accepted and <root>/quarantine."""
    paths = IngestPaths(f"{root}/ingest")

    def apply(batch: DataFrame, epoch: int) -> None:
        _ingest_batch(batch.sparkSession, log_lines, batch, paths)

    return _start(deliveries, apply, f"{root}/checkpoint", "landed_ingest", available_now)


def landed_ingest(spark, deliveries, log_lines, root) -> DataFrame:
    _await(start_landed_ingest(deliveries, log_lines, root))
    return read_accepted(spark, IngestPaths(f"{root}/ingest"))


# Incremental daily report ----------------------------------------------------

_DAILY_SUMS = ["events", "pv", "orders", "amount", "amount_n", "large", "users"]
_DAILY_SCHEMA = (
    "event_date date, batch_id long, events long, pv long, orders long, amount decimal(38,9), "
    "amount_n long, large double, users long, ingest_batch long"
)
_PAIRS_SCHEMA = "user_id string, batch_id long, event_date date, ingest_batch long"


def _latest_totals(upserts: DataFrame) -> DataFrame:
    """The last row of each date: every delivery that touches a date adds records to it,
    so that is the row with the most events."""
    last = F.max_by(F.struct(*_DAILY_SUMS), "events").alias("last")
    return upserts.groupBy("event_date").agg(last).select("event_date", "last.*")


def start_daily_refresh(
    deliveries: DataFrame, log_lines: DataFrame, root: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the daily report current as deliveries land.

    Each delivery upserts the totals of the dates that it touches: its own accepted rows
    are added to the row before. A micro-batch works out the upserts of all its deliveries
    at once and stores them under its key, so a replayed one rewrites its own. Distinct
    shoppers stay exact through a table of (event_date, user_id) pairs, each stored once,
    with the delivery that first had it: a micro-batch counts only its pairs missing from
    that table, reading just the dates it touched.
    """
    paths = IngestPaths(f"{root}/ingest")
    pairs_path, totals_path = f"{root}/pairs", f"{root}/daily_totals"

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        applied = _ingest_batch(spark, log_lines, batch, paths)
        if applied is None or not _exists(spark, paths.table):
            return
        key, pending = applied
        tag = F.lit(key).cast("long").alias("ingest_batch")
        rows = _batch_rows(spark, paths, key).join(pending.select("file_name", "batch_id"), "file_name")
        sums = rows.groupBy("event_date", "batch_id").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(M.is_pv()).alias("pv"),
            F.count_if(M.is_buy()).alias("orders"),
            F.sum(M.amount()).cast("decimal(38,9)").alias("amount"),
            F.count(M.amount()).alias("amount_n"),
            F.sum(M.large_amount()).alias("large"),
        ).persist()
        try:
            dates = [r[0] for r in sums.select("event_date").distinct().collect()]
            new_pairs = rows.groupBy("event_date", "user_id").agg(F.min("batch_id").alias("batch_id"))
            if _exists(spark, pairs_path):
                seen = (
                    spark.read.schema(_PAIRS_SCHEMA).parquet(pairs_path)
                    .where(F.col("event_date").isin(dates) & (F.col("ingest_batch") != F.lit(key)))
                    .select("event_date", "user_id")
                )
                new_pairs = new_pairs.join(seen, ["event_date", "user_id"], "left_anti")
            (
                new_pairs.select("event_date", "user_id", "batch_id", tag)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("event_date", "ingest_batch")
                .parquet(pairs_path)
            )
            users = (
                spark.read.schema(_PAIRS_SCHEMA).parquet(pairs_path)
                .where(F.col("event_date").isin(dates) & (F.col("ingest_batch") == F.lit(key)))
                .groupBy("event_date", "batch_id").agg(F.count(F.lit(1)).alias("users"))
            )
            totals = sums.join(users, ["event_date", "batch_id"], "left").fillna(0, "users")
            if _exists(spark, totals_path):
                stored = spark.read.schema(_DAILY_SCHEMA).parquet(totals_path)
                before = _latest_totals(stored.where(F.col("event_date").isin(dates) & (F.col("ingest_batch") != F.lit(key))))
                totals = totals.unionByName(before.withColumn("batch_id", F.lit(None).cast("long")))
            so_far = Window.partitionBy("event_date").orderBy(F.asc_nulls_first("batch_id"))
            (
                totals.select("event_date", "batch_id", *[F.sum(c).over(so_far).alias(c) for c in _DAILY_SUMS], tag)
                .where(F.col("batch_id").isNotNull())
                .coalesce(1)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("ingest_batch")
                .parquet(totals_path)
            )
        finally:
            sums.unpersist()

    return _start(deliveries, apply, f"{root}/checkpoint", "daily_refresh", available_now)


def daily_table(spark: SparkSession, root: str, after: int | None = None) -> DataFrame:
    """The daily report as of the latest applied delivery, or as it was after delivery ``after``."""
    if _exists(spark, f"{root}/daily_totals"):
        upserts = spark.read.schema(_DAILY_SCHEMA).parquet(f"{root}/daily_totals")
    else:
        upserts = spark.createDataFrame([], _DAILY_SCHEMA)
    if after is not None:
        upserts = upserts.where(F.col("batch_id") <= after)
    return _latest_totals(upserts).select(
        "event_date",
        "events",
        "pv",
        F.col("users").alias("uv"),
        "orders",
        F.when(F.col("amount_n") > 0, M.to_money(F.col("amount"), F.col("large"))).alias("gmv"),
    ).orderBy("event_date")


def incremental_daily_refresh(spark, deliveries, log_lines, root) -> DataFrame:
    _await(start_daily_refresh(deliveries, log_lines, root))
    return daily_table(spark, root)


# Watermarks of deliveries ---------------------------------------------------

def delivery_watermarks(rows: DataFrame, marks_path: str, key: int) -> DataFrame:
    """Per delivery in ``rows`` (accepted records with their batch_id): its greatest
    event_ts (max_ts), the watermark in force for it, NULL for the very first one, and
    the watermark that it leaves behind (reached).

    The watermark trails the greatest event_ts of all earlier deliveries by
    ``WATERMARK_DELAY``; those of earlier batches are read from ``marks_path``.
    """
    spark = rows.sparkSession
    prior = None
    if _exists(spark, marks_path):
        stored = spark.read.schema("batch_id long, max_ts timestamp, ingest_batch long").parquet(marks_path)
        earlier_batches = stored.where(F.col("ingest_batch") != F.lit(key))
        prior = earlier_batches.agg(F.max("max_ts")).first()[0]
    # Deliveries of one micro-batch are few (bounded by the trigger), so a
    # single ordered window over them is small.
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    mark = lambda w: F.greatest(F.max("max_ts").over(w), F.lit(prior).cast("timestamp")) - F.expr(WATERMARK_DELAY)
    per_delivery = rows.groupBy("batch_id").agg(F.max("event_ts").alias("max_ts"))
    return per_delivery.select("batch_id", "max_ts", mark(earlier).alias("watermark"), mark(so_far).alias("reached"))


def save_delivery_times(marks: DataFrame, marks_path: str, key: int) -> None:
    """Store the greatest event_ts of each delivery, for the watermarks of later batches."""
    (
        marks.select("batch_id", "max_ts", F.lit(key).cast("long").alias("ingest_batch"))
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_batch")
        .parquet(marks_path)
    )


# Watermarked hourly windows ------------------------------------------------

_WINDOW_SUMS = ["pv", "orders", "amount", "amount_n", "large", "kept", "dropped"]
_WINDOW_SCHEMA = (
    "window_start timestamp, pv long, orders long, amount decimal(38,9), amount_n long, "
    "large double, kept long, dropped long"
)


def start_watermarked_windows(
    deliveries: DataFrame, log_lines: DataFrame, root: str, available_now: bool = True
) -> StreamingQuery:
    """Hourly windows over landed records with a 24-hour event-time watermark.

    The watermark for a delivery is the greatest event_ts accepted from all
    earlier deliveries minus 24 hours. A record whose window ends at or before
    it is dropped and counted as dropped; the others add to their window.
    """
    paths = IngestPaths(f"{root}/ingest")
    marks_path = f"{root}/delivery_max"
    totals_path = f"{root}/totals"
    versions = S.VersionLog(totals_path)

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        applied = _ingest_batch(spark, log_lines, batch, paths)
        if applied is None or not _exists(spark, paths.table):
            return
        key, pending = applied
        rows = _batch_rows(spark, paths, key).join(
            pending.select("file_name", "batch_id"), "file_name"
        )
        marks = delivery_watermarks(rows, marks_path, key)
        start = F.date_trunc("hour", F.col("event_ts"))
        late = F.col("watermark").isNotNull() & (
            start + F.expr("INTERVAL 1 HOUR") <= F.col("watermark")
        )
        judged = rows.join(F.broadcast(marks), "batch_id").select(
            start.alias("window_start"),
            F.when(~late, M.is_pv()).otherwise(False).cast("long").alias("pv"),
            F.when(~late, M.is_buy()).otherwise(False).cast("long").alias("orders"),
            F.when(~late, M.amount()).cast("decimal(38,9)").alias("amount"),
            (F.when(~late, M.amount()).isNotNull()).cast("long").alias("amount_n"),
            F.when(~late, M.large_amount()).alias("large"),
            (~late).cast("long").alias("kept"),
            late.cast("long").alias("dropped"),
        )
        delta = judged.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in _WINDOW_SUMS])
        prev = S.latest_before(spark, totals_path, epoch)
        merged = delta if prev is None else S.read_version(spark, totals_path, prev).unionByName(delta)
        versions.write(
            merged.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in _WINDOW_SUMS]).coalesce(1),
            epoch,
        )
        save_delivery_times(marks, marks_path, key)

    return _start(deliveries, apply, f"{root}/checkpoint", "watermarked_windows", available_now)


def watermarked_windows_table(spark: SparkSession, root: str) -> DataFrame:
    t = S.read_latest(spark, f"{root}/totals", _WINDOW_SCHEMA)
    return (
        t.where(F.col("kept") > 0)
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "pv",
            "orders",
            F.when(F.col("amount_n") > 0, M.to_money(F.col("amount"), F.col("large"))).alias("gmv"),
            "dropped",
        )
        .orderBy("window_start")
    )


def watermarked_windows(spark, deliveries, log_lines, root) -> DataFrame:
    _await(start_watermarked_windows(deliveries, log_lines, root))
    return watermarked_windows_table(spark, root)
