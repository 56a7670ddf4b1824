"""Purchases matched with the shopper's recent views of the same item, as both land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.plans.ingest import IngestPaths, _exists
from cartlens.schema import BUY, PV
from cartlens.streaming import landed as L
from cartlens.streaming import snapshots as S

# Spark also drops records exactly at the watermark; the extra second keeps those 72 hours old.
LATENESS = "259201 seconds"
_FEED_SCHEMA = "user_id string, item_id string, behavior string, event_ts timestamp, pay_amount double"
_MATCHES_SCHEMA = "user_id string, item_id string, view_ts timestamp, buy_ts timestamp, pay_amount double"


def start_feed(deliveries: DataFrame, log_lines: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Ingest deliveries as they arrive and publish their views and purchases in <root>/feed.

    The files of a micro-batch are written aside and appear by one rename, and a replayed
    micro-batch that was published before adds nothing. So a stream that reads the feed
    sees each record once, and never only part of a delivery.
    """
    paths = IngestPaths(f"{root}/ingest")

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        published = f"{root}/feed/batch-{epoch}"
        if _exists(spark, published):
            return
        applied = L._ingest_batch(spark, log_lines, batch, paths)
        if applied is None or not _exists(spark, paths.table):
            return
        rows = L._batch_rows(spark, paths, applied[0]).where(F.col("behavior").isin(PV, BUY))
        aside = f"{root}/unpublished/batch-{epoch}"
        rows.select("user_id", "item_id", "behavior", "event_ts", "pay_amount").write.mode("overwrite").parquet(aside)
        source, fs = S._fs(spark, aside)
        if not fs.rename(source, S._fs(spark, published)[0]):
            raise OSError(f"could not publish {published}")

    spark = deliveries.sparkSession
    for folder in ("feed", "unpublished"):
        path, fs = S._fs(spark, f"{root}/{folder}")
        fs.mkdirs(path)
    return L._start(deliveries, apply, f"{root}/feed_checkpoint", "viewed_purchases_feed", available_now)


def match_views(events: DataFrame, within_hours: int = 24) -> DataFrame:
    """Each purchase with each view of the same item by the same shopper at most
    ``within_hours`` before it. ``events`` may be a stream or a table.

    In a stream, views are kept until no purchase in time can follow, and purchases until
    no view in time can precede; records over 72 hours late may go unmatched.
    """
    key = ["user_id", "item_id"]
    views = events.where(F.col("behavior") == PV).select(*key, F.col("event_ts").alias("view_ts"))
    buys = events.where(F.col("behavior") == BUY).select(*key, F.col("event_ts").alias("buy_ts"), "pay_amount")
    v = views.withWatermark("view_ts", LATENESS).alias("v")
    b = buys.withWatermark("buy_ts", LATENESS).alias("b")
    near = F.expr(
        "v.user_id = b.user_id AND v.item_id = b.item_id AND view_ts <= buy_ts "
        f"AND view_ts >= buy_ts - INTERVAL {int(within_hours)} HOURS"
    )
    return v.join(b, near).select("b.user_id", "b.item_id", "view_ts", "buy_ts", "pay_amount")


def start_matching(spark: SparkSession, root: str, within_hours: int = 24, available_now: bool = True) -> StreamingQuery:
    """Match the feed's views and purchases into <root>/matches, each match once.

    A trigger takes all that was published since the last one: to take fewer files would
    split a delivery, and its own later records could make its earlier ones seem late.
    """
    events = spark.readStream.schema(_FEED_SCHEMA).option("recursiveFileLookup", True).parquet(f"{root}/feed")
    writer = match_views(events, within_hours).writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(f"{root}/matches")


def viewed_purchases(
    spark: SparkSession, deliveries: DataFrame, log_lines: DataFrame, root: str, within_hours: int = 24
) -> DataFrame:
    """Process all deliveries that have arrived; returns every match found so far."""
    L._await(start_feed(deliveries, log_lines, root))
    L._await(start_matching(spark, root, within_hours))
    return spark.read.schema(_MATCHES_SCHEMA).parquet(f"{root}/matches")
