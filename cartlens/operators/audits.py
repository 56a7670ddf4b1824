"""Data-quality audits of the behaviour log: repeated events, per-column
quality, items carrying several categories and unknown behaviour codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import measures as M
from cartlens.functions import timeparse as tp
from cartlens.schema import KNOWN_BEHAVIORS, LOG_COLUMNS


def duplicate_event_audit(log: DataFrame) -> DataFrame:
    """Distinct raw rows that occur at least twice, with their number of copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, as a copy
    check needs. Partial aggregation collapses copies before the shuffle.
    """
    return (
        log.groupBy(*LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _text_missing(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def log_quality_summary(log: DataFrame) -> DataFrame:
    """Per log column: total rows, missing values, format violations, distinct values.

    The log is unpivoted to (column, value) pairs inside the scan stage and
    aggregated by (column, value) with map-side combining, then rolled up per
    column: one pass, no per-column scans and no multi-distinct expansion.
    """
    price_missing = F.col("price").isNull() | F.isnan("price")
    checks = {
        "event_time": (
            _text_missing("event_time"),
            tp.strict_timestamp("event_time").isNull(),
            F.col("event_time"),
        ),
        "user_id": (_text_missing("user_id"), F.lit(False), F.col("user_id")),
        "item_id": (_text_missing("item_id"), F.lit(False), F.col("item_id")),
        "category": (_text_missing("category"), F.lit(False), F.col("category")),
        "behavior": (
            _text_missing("behavior"),
            ~F.col("behavior").isin(KNOWN_BEHAVIORS),
            F.col("behavior"),
        ),
        "province": (_text_missing("province"), F.lit(False), F.col("province")),
        # Adding 0.0 folds -0.0 into 0.0 so equal prices count once.
        "price": (price_missing, F.col("price") < 0, (F.col("price") + F.lit(0.0)).cast("string")),
        "quantity": (F.col("quantity").isNull(), F.col("quantity") <= 0, F.col("quantity").cast("string")),
    }
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(pos).alias("pos"),
                missing.alias("missing"),
                (~missing & invalid).alias("invalid"),
                F.when(~missing, value).alias("value"),
            )
            for pos, (name, (missing, invalid, value)) in enumerate(checks.items())
        ]
    )
    per_value = (
        log.select(F.inline(cells))
        .groupBy("column_name", "pos", "value", "missing", "invalid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    summary = (
        per_value.groupBy("column_name", "pos")
        .agg(
            F.sum("n").alias("total_rows"),
            F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("missing"),
            F.sum(F.when(F.col("invalid"), F.col("n")).otherwise(0)).alias("invalid"),
            F.count_if(~F.col("missing")).alias("distinct_values"),
        )
    )
    # An empty log still has one row per column.
    names = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos")) for i, c in enumerate(checks)])
    columns = log.sparkSession.range(1).select(F.inline(names))
    counts = ["total_rows", "missing", "invalid", "distinct_values"]
    return (
        columns.join(summary.drop("pos"), "column_name", "left")
        .orderBy("pos")
        .select("column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    )


def item_category_conflicts(clean: DataFrame) -> DataFrame:
    """Items whose rows carry two or more distinct categories.

    (item, category) pairs are deduplicated first, so collecting an item's
    categories only gathers its distinct values, never its raw rows.
    """
    pairs = clean.groupBy("item_id", "category").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("category_count"),
            F.array_sort(F.collect_list("category")).alias("categories"),
            F.sum("n").alias("event_count"),
        )
        .where(F.col("category_count") >= 2)
    )


def unknown_behavior_codes(clean: DataFrame) -> DataFrame:
    """Behaviour values outside the four exact codes that survive cleaning."""
    return (
        clean.where(~F.col("behavior").isin(KNOWN_BEHAVIORS))
        .groupBy("behavior")
        .agg(M.events().alias("event_count"), M.uv().alias("user_count"))
        .orderBy(F.desc("event_count"), F.asc("behavior"))
    )
