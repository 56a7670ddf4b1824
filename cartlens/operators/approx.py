"""Approximate reports: distinct shoppers and heavy purchase items, by Spark's sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import measures as M
from cartlens.schema import BUY

# Relative standard deviation of the HyperLogLog++ sketch of the whole log.
UV_RSD = 0.01
# Theta sketches of groups keep 2**14 hashes: exact for smaller groups, 0.8% standard
# error for larger ones.
THETA_LOG_SIZE = 14


def uv_estimate():
    """Estimated distinct shoppers of a group of any size."""
    return F.theta_sketch_estimate(F.theta_sketch_agg("user_id", THETA_LOG_SIZE)).cast("double")


def approx_uv_overall(clean: DataFrame) -> DataFrame:
    estimate = F.approx_count_distinct("user_id", UV_RSD).cast("double")
    return clean.agg(M.events().alias("total_events"), estimate.alias("uv_estimate"))


def approx_uv_daily(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("event_date")
        .agg(M.events().alias("events"), M.pv().alias("pv"), uv_estimate().alias("uv_estimate"))
        .orderBy("event_date")
    )


def approx_uv_category(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("category")
        .agg(M.pv().alias("pv"), uv_estimate().alias("uv_estimate"))
        .orderBy(F.desc("pv"), F.asc("category"))
    )


def approx_uv_province(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("province")
        .agg(M.pv().alias("pv"), M.orders().alias("orders"), uv_estimate().alias("uv_estimate"))
        .orderBy(F.desc("pv"), F.asc("province"))
    )


def approx_uv_daily_province(clean: DataFrame) -> DataFrame:
    return clean.groupBy("event_date", "province").agg(uv_estimate().alias("uv_estimate")).orderBy("event_date", "province")


def approx_heavy_items(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of purchase rows, with estimated counts.

    One frequent-items sketch follows 35 / share items; its counts are off by less
    than a tenth of ``share`` of the purchase rows, so every item at or above ``share``
    passes the cut at 0.9 of it, and none below half of it does.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    top = F.expr(f"approx_top_k(item_id, {math.ceil(2 / share)}, {math.ceil(35 / share)})")
    buys = clean.where(F.col("behavior") == BUY).agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    return (
        buys.select("total", F.inline("top"))
        .where(F.col("count") >= F.col("total") * (0.9 * share))
        .select(F.col("item").alias("item_id"), F.col("count").cast("double").alias("buy_rows_estimate"))
        .orderBy(F.desc("buy_rows_estimate"), F.asc("item_id"))
    )
