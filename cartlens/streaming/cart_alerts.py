"""Alerts for items that stay in a shopper's cart without being bought, raised as
deliveries land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.plans.ingest import IngestPaths, _exists
from cartlens.schema import BUY, CART
from cartlens.streaming import landed as L
from cartlens.streaming import snapshots as S

_ALERTS_SCHEMA = "user_id string, item_id string, cart_ts timestamp, alert_batch_id long"


def start_cart_alerts(
    deliveries: DataFrame, log_lines: DataFrame, root: str, wait_hours: int = 24, available_now: bool = True
) -> StreamingQuery:
    """Raise an alert once an item has been in a cart for ``wait_hours``.

    Buying the item or putting it in the cart again before then prevents the alert.
    An alert is raised by the first delivery whose watermark reaches the end of the
    wait. From then on, records that could prevent it are dropped as late, so no alert
    is ever withdrawn.

    The state holds cart adds and purchases whose wait isn't over, once per second,
    shopper and item, so even a busy pair keeps a bounded number of rows. Each
    micro-batch derives its alerts and the next state from the state before it, and a
    replayed one rewrites the same alerts.
    """
    paths = IngestPaths(f"{root}/ingest")
    marks_path, alerts_path, open_path = f"{root}/delivery_max", f"{root}/alerts", f"{root}/open"
    states = S.VersionLog(open_path)
    event = ["user_id", "item_id", "event_ts", "behavior"]
    due = F.col("event_ts") + F.make_dt_interval(hours=F.lit(wait_hours))

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        applied = L._ingest_batch(spark, log_lines, batch, paths)
        if applied is None or not _exists(spark, paths.table):
            return
        key, pending = applied
        rows = L._batch_rows(spark, paths, key).join(pending.select("file_name", "batch_id"), "file_name")
        marks = L.delivery_watermarks(rows, marks_path, key)
        in_time = F.col("watermark").isNull() | (F.col("event_ts") >= F.col("watermark"))
        kept = rows.where(F.col("behavior").isin(CART, BUY)).join(F.broadcast(marks), "batch_id").where(in_time)
        events = kept.select(event)
        before = S.latest_before(spark, open_path, epoch)
        if before is not None:
            events = events.unionByName(S.read_version(spark, open_path, before))

        # A cart add sorts before a purchase of the same second, so the next row is the
        # first that may prevent its alert.
        following = Window.partitionBy("user_id", "item_id").orderBy("event_ts", F.col("behavior") == BUY)
        reached = F.sort_array(F.collect_list(F.struct("batch_id", "reached"))).alias("marks")
        passed = F.filter("marks", lambda m: m["reached"] >= F.col("due"))
        judged = (
            events.distinct()
            .withColumn("next_ts", F.lead("event_ts").over(following))
            .withColumn("due", due)
            .join(F.broadcast(marks.agg(reached)))  # one row
            .select(*event, "next_ts", "due", F.get(passed, F.lit(0))["batch_id"].alias("passed_by"))
            .persist()
        )
        try:
            left_alone = F.col("next_ts").isNull() | (F.col("next_ts") >= F.col("due"))
            (
                judged.where((F.col("behavior") == CART) & left_alone & F.col("passed_by").isNotNull())
                .select(
                    "user_id", "item_id", F.col("event_ts").alias("cart_ts"),
                    F.col("passed_by").alias("alert_batch_id"), F.lit(key).cast("long").alias("ingest_batch"),
                )
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("ingest_batch")
                .parquet(alerts_path)
            )
            states.write(judged.where(F.col("passed_by").isNull()).select(event), epoch)
        finally:
            judged.unpersist()
        L.save_delivery_times(marks, marks_path, key)

    return L._start(deliveries, apply, f"{root}/checkpoint", "cart_alerts", available_now)


def alerts_table(spark: SparkSession, root: str) -> DataFrame:
    """All alerts raised so far."""
    if not _exists(spark, f"{root}/alerts"):
        return spark.createDataFrame([], _ALERTS_SCHEMA)
    schema = f"{_ALERTS_SCHEMA}, ingest_batch long"
    return spark.read.schema(schema).parquet(f"{root}/alerts").drop("ingest_batch")


def cart_alerts(spark: SparkSession, deliveries: DataFrame, log_lines: DataFrame, root: str, wait_hours: int = 24) -> DataFrame:
    """Process all deliveries that have arrived; returns every alert raised so far."""
    L._await(start_cart_alerts(deliveries, log_lines, root, wait_hours))
    return alerts_table(spark, root)
