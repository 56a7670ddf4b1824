"""History of each item's category, corrected as deliveries land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.plans.ingest import IngestPaths, _exists
from cartlens.streaming import landed as L
from cartlens.streaming import snapshots as S

_HISTORY_SCHEMA = "item_id string, category string, valid_from date, valid_to date"
_COUNTS_SCHEMA = "item_id string, event_date date, category string, batch_id long, records long, ingest_batch long"
_CORRECTIONS_SCHEMA = "item_id string, event_date date, batch_id long, category string, ingest_batch long"


def category_periods(counts: DataFrame) -> DataFrame:
    """Unbroken periods of one category per item, from record counts
    (item_id, event_date, category, records; several rows per group add up).

    On each date the category of most records counts, the lowest by code point among
    equals; dates without records keep the one before. The last period has no valid_to.
    """
    totals = counts.groupBy("item_id", "event_date", "category").agg(F.sum("records").alias("records"))
    most = F.min(F.struct(-F.col("records"), F.col("category")))["category"]
    return _periods(totals.groupBy("item_id", "event_date").agg(most.alias("category")))


def _periods(days: DataFrame) -> DataFrame:
    """Unbroken periods of one category per item, from its category on each date with records."""
    by_date = Window.partitionBy("item_id").orderBy("event_date")
    changed = F.col("before").isNull() | (F.col("before") != F.col("category"))
    return (
        days.withColumn("before", F.lag("category").over(by_date))
        .where(changed)
        .select(
            "item_id", "category", F.col("event_date").alias("valid_from"),
            F.date_sub(F.lead("event_date").over(by_date), 1).alias("valid_to"),
        )
    )


def day_corrections(counts: DataFrame) -> DataFrame:
    """The deliveries that gave an item another category on a date, from record counts
    (item_id, event_date, category, batch_id, records), and that category.

    Counts only grow, so the most records that any category had so far belong to the one
    that leads after the delivery.
    """
    so_far = Window.partitionBy("item_id", "event_date", "category").orderBy("batch_id")
    by_delivery = Window.partitionBy("item_id", "event_date").orderBy("batch_id")
    leading = F.min(F.struct(-F.col("so_far"), F.col("category"))).over(by_delivery)["category"]
    return (
        counts.withColumn("so_far", F.sum("records").over(so_far))
        .select("item_id", "event_date", "batch_id", leading.alias("category"))
        .distinct()
        .withColumn("before", F.lag("category").over(by_delivery))
        .where(F.col("before").isNull() | (F.col("before") != F.col("category")))
        .drop("before")
    )


def start_category_history(
    deliveries: DataFrame, log_lines: DataFrame, root: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the category history current as deliveries land.

    A micro-batch stores its record counts per item, date, category and delivery under its
    own key, works out the periods of the items it names anew and takes over those of all
    others from the version before. Late records thus split, join or move past periods, and
    a replayed micro-batch rewrites the same version. What each single delivery corrected
    is stored too, so the history can be read as it was after any of them.
    """
    paths = IngestPaths(f"{root}/ingest")
    counts_path, corrections_path, history_path = f"{root}/counts", f"{root}/corrections", f"{root}/history"
    versions = S.VersionLog(history_path)

    def store(rows: DataFrame, path: str, key: int) -> None:
        (
            rows.withColumn("ingest_batch", F.lit(key).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_batch")
            .parquet(path)
        )

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        applied = L._ingest_batch(spark, log_lines, batch, paths)
        if applied is None or not _exists(spark, paths.table):
            return
        key, pending = applied
        rows = L._batch_rows(spark, paths, key).join(pending.select("file_name", "batch_id"), "file_name")
        store(rows.groupBy("item_id", "event_date", "category", "batch_id").agg(F.count("*").alias("records")), counts_path, key)

        counts = spark.read.schema(_COUNTS_SCHEMA).parquet(counts_path)
        new = counts.where(F.col("ingest_batch") == F.lit(key))
        days = new.select("item_id", "event_date").distinct()
        corrections = day_corrections(counts.join(days, ["item_id", "event_date"], "left_semi"))
        deliveries_of_batch = new.select("batch_id").distinct()
        store(corrections.join(F.broadcast(deliveries_of_batch), "batch_id", "left_semi"), corrections_path, key)

        named = new.select("item_id").distinct()
        history = category_periods(counts.join(named, "item_id", "left_semi"))
        before = S.latest_before(spark, history_path, epoch)
        if before is not None:
            others = S.read_version(spark, history_path, before).join(named, "item_id", "left_anti")
            history = history.unionByName(others)
        versions.write(history, epoch)

    return L._start(deliveries, apply, f"{root}/checkpoint", "category_history", available_now)


def item_category_history(spark: SparkSession, deliveries: DataFrame, log_lines: DataFrame, root: str) -> DataFrame:
    """Process all deliveries that have arrived; returns the history as it stands then."""
    L._await(start_category_history(deliveries, log_lines, root))
    return S.read_latest(spark, f"{root}/history", _HISTORY_SCHEMA)


def history_after(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The history as it was after delivery ``batch_id``."""
    corrections = spark.read.schema(_CORRECTIONS_SCHEMA).parquet(f"{root}/corrections")
    days = corrections.where(F.col("batch_id") <= batch_id).groupBy("item_id", "event_date")
    return _periods(days.agg(F.max_by("category", "batch_id").alias("category")))
