"""The behaviour reports: overall totals, daily, category, province, hourly,
top items and behaviour mix, plus finer grains and a combined grouping-sets
result.

Every report is one aggregate over the cleaned log. Additive measures are
computed with partial (map-side) aggregation; the exact distinct-shopper count
uses Spark's two-stage distinct aggregation, which first deduplicates
(group, shopper) pairs so a hot group never lands in a single task with all of
its raw rows. Sorts are total, with the group key as the last tie-breaker, so
a report yields the same rows under any partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import measures as M
from cartlens.functions.labels import behavior_label
from cartlens.schema import BUY, DEFAULT_TOP_N, KNOWN_BEHAVIORS


def report_overall(clean: DataFrame, zero_rate: float | None = None) -> DataFrame:
    """One row: total_events, pv, uv, buy_events, sales_volume, gmv, buy_conversion_rate.

    The rate is purchase rows per page view, rounded half-up to 4 places; NULL
    without views unless ``zero_rate`` gives a value for that case.
    """
    totals = clean.agg(
        M.events().alias("total_events"),
        M.pv().alias("pv"),
        M.uv().alias("uv"),
        M.orders().alias("buy_events"),
        M.sales_volume().alias("sales_volume"),
        M.gmv().alias("gmv"),
    )
    rate = M.ratio_half_up(F.col("buy_events"), F.col("pv"), 4)
    if zero_rate is not None:
        rate = F.when(F.col("pv") == 0, F.lit(float(zero_rate))).otherwise(rate)
    return totals.withColumn("buy_conversion_rate", rate)


def report_daily(clean: DataFrame) -> DataFrame:
    """Per event_date: events, pv, uv, orders, gmv, ascending by date."""
    return (
        clean.groupBy("event_date")
        .agg(
            M.events().alias("events"),
            M.pv().alias("pv"),
            M.uv().alias("uv"),
            M.orders().alias("orders"),
            M.gmv().alias("gmv"),
        )
        .orderBy("event_date")
    )


def report_category(clean: DataFrame) -> DataFrame:
    """Per category: pv, uv, sales_volume, gmv and units-per-view conversion."""
    return (
        clean.groupBy("category")
        .agg(
            M.pv().alias("pv"),
            M.uv().alias("uv"),
            M.sales_volume().alias("sales_volume"),
            M.gmv().alias("gmv"),
        )
        .withColumn(
            "category_conversion_rate",
            M.ratio_half_up(F.col("sales_volume"), F.col("pv"), 4),
        )
        .orderBy(F.desc("gmv"), F.desc("pv"), F.asc("category"))
    )


def report_province(clean: DataFrame) -> DataFrame:
    """Per province: uv, pv, orders, gmv, by gmv descending."""
    return (
        clean.groupBy("province")
        .agg(
            M.uv().alias("uv"),
            M.pv().alias("pv"),
            M.orders().alias("orders"),
            M.gmv().alias("gmv"),
        )
        .orderBy(F.desc("gmv"), F.asc("province"))
    )


def report_hourly(clean: DataFrame) -> DataFrame:
    """Per hour of day pooled over all days: pv, orders, gmv."""
    return (
        clean.groupBy("event_hour")
        .agg(M.pv().alias("pv"), M.orders().alias("orders"), M.gmv().alias("gmv"))
        .orderBy("event_hour")
    )


def check_top_n(top_n: int) -> int:
    if top_n is None or int(top_n) < 0:
        raise ValueError(f"top_n must be a non-negative integer, got {top_n!r}")
    return int(top_n)


def item_sales(clean: DataFrame) -> DataFrame:
    """Purchases per (item_id, category): sales_volume and gmv."""
    return (
        clean.where(F.col("behavior") == BUY)
        .groupBy("item_id", "category")
        .agg(M.units().alias("sales_volume"), M.gmv().alias("gmv"))
    )


def top_items_order() -> list:
    return [F.desc("gmv"), F.desc("sales_volume"), F.asc("item_id"), F.asc("category")]


def report_top_items(clean: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The first top_n (item_id, category) pairs among purchases by gmv, then units.

    Planned as a distributed top-k (each partition keeps its own top_n before
    the final merge), so no task sees all groups.
    """
    n = check_top_n(top_n)
    return item_sales(clean).orderBy(*top_items_order()).limit(n)


def behavior_counts(clean: DataFrame) -> DataFrame:
    """(behavior, behavior_count) for the four known codes that have rows."""
    return (
        clean.where(F.col("behavior").isin(KNOWN_BEHAVIORS))
        .groupBy("behavior")
        .agg(M.events().alias("behavior_count"))
    )


def behavior_order() -> list:
    return [F.desc("behavior_count"), F.asc("behavior")]


def report_behavior(clean: DataFrame) -> DataFrame:
    """Rows per known behaviour, labelled with Chinese names; unknown codes left out."""
    return (
        behavior_counts(clean)
        .orderBy(*behavior_order())
        .select(behavior_label(F.col("behavior")).alias("behavior_name"), "behavior_count")
    )


# Finer grains -------------------------------------------------------------

def report_daily_category(clean: DataFrame) -> DataFrame:
    """Per (event_date, category): events, pv, uv, orders, sales_volume, gmv."""
    return (
        clean.groupBy("event_date", "category")
        .agg(
            M.events().alias("events"),
            M.pv().alias("pv"),
            M.uv().alias("uv"),
            M.orders().alias("orders"),
            M.sales_volume().alias("sales_volume"),
            M.gmv().alias("gmv"),
        )
        .orderBy(F.asc("event_date"), F.desc("gmv"), F.asc("category"))
    )


def report_daily_province(clean: DataFrame) -> DataFrame:
    """Per (event_date, province): uv, pv, orders, gmv."""
    return (
        clean.groupBy("event_date", "province")
        .agg(
            M.uv().alias("uv"),
            M.pv().alias("pv"),
            M.orders().alias("orders"),
            M.gmv().alias("gmv"),
        )
        .orderBy(F.asc("event_date"), F.desc("gmv"), F.asc("province"))
    )


def report_province_category(clean: DataFrame) -> DataFrame:
    """Per (province, category): uv, pv, orders, sales_volume, gmv."""
    return (
        clean.groupBy("province", "category")
        .agg(
            M.uv().alias("uv"),
            M.pv().alias("pv"),
            M.orders().alias("orders"),
            M.sales_volume().alias("sales_volume"),
            M.gmv().alias("gmv"),
        )
        .orderBy(F.asc("province"), F.desc("gmv"), F.asc("category"))
    )


def report_day_hour(clean: DataFrame) -> DataFrame:
    """Per (event_date, event_hour): events, pv, orders, gmv."""
    return (
        clean.groupBy("event_date", "event_hour")
        .agg(
            M.events().alias("events"),
            M.pv().alias("pv"),
            M.orders().alias("orders"),
            M.gmv().alias("gmv"),
        )
        .orderBy("event_date", "event_hour")
    )


# Combined grains ----------------------------------------------------------

_GRAIN_KEYS = ["event_date", "category", "province", "event_hour"]
_GRAINS = ["daily", "category", "province", "hourly"]


# Rows that one task takes when a report first works through each shopper's rows.
SHOPPER_ROWS = 250_000


def by_shopper(rows: DataFrame) -> DataFrame:
    """``rows`` with each shopper's rows in one partition, over as many partitions as their
    number needs, so that a task's memory doesn't grow with the log."""
    return rows.repartition(max(1, math.ceil(rows.count() / SHOPPER_ROWS)), "user_id")


def reports_grouping_sets(clean: DataFrame) -> DataFrame:
    """Overall, daily, category, province and hourly measures in one result.

    Rows are dealt out by shopper and added up per group and shopper first, which needs no
    further shuffle. Each group then has one row per shopper, so uv is exact per group and
    never summed across groups. The overall row is there even for empty input.
    """
    needed = clean.select("user_id", *_GRAIN_KEYS, "behavior", "quantity", "price")
    types = dict(needed.dtypes)
    groups = [
        F.struct(F.lit(name).alias("grain"), *[
            (F.col(k) if k == key else F.lit(None).cast(types[k])).alias(k) for k in _GRAIN_KEYS
        ])
        for name, key in [("overall", None), *zip(_GRAINS, _GRAIN_KEYS)]
    ]
    rows = by_shopper(needed).select("user_id", "behavior", "quantity", "price", F.explode(F.array(*groups)).alias("of"))
    keys = ["grain", *_GRAIN_KEYS]
    per_shopper = rows.groupBy("user_id", *[F.col(f"of.{k}").alias(k) for k in keys]).agg(
        M.events().alias("events"),
        M.pv().alias("pv"),
        M.orders().alias("orders"),
        M.sales_volume().alias("sales_volume"),
        M.gmv_exact().alias("amount"),
        F.sum(M.large_amount()).alias("large"),
    )
    zero = clean.sparkSession.range(1).select(
        F.lit("overall").alias("grain"), *[F.lit(0).cast("long").alias(c) for c in ("events", "pv", "orders")]
    )
    return per_shopper.unionByName(zero, allowMissingColumns=True).groupBy(*keys).agg(
        F.sum("events").alias("events"),
        F.sum("pv").alias("pv"),
        F.count("user_id").alias("uv"),
        F.sum("orders").alias("orders"),
        F.sum("sales_volume").alias("sales_volume"),
        M.to_money(F.sum("amount"), F.sum("large")).alias("gmv"),
    )


# Standard reports from the combined grains ----------------------------------

def _grain(combined: DataFrame, name: str) -> DataFrame:
    return combined.where(F.col("grain") == name)


def overall_from_grains(combined: DataFrame, zero_rate: float | None = None) -> DataFrame:
    rate = M.ratio_half_up(F.col("buy_events"), F.col("pv"), 4)
    if zero_rate is not None:
        rate = F.when(F.col("pv") == 0, F.lit(float(zero_rate))).otherwise(rate)
    return _grain(combined, "overall").select(
        F.col("events").alias("total_events"),
        "pv",
        "uv",
        F.col("orders").alias("buy_events"),
        "sales_volume",
        "gmv",
    ).withColumn("buy_conversion_rate", rate)


def daily_from_grains(combined: DataFrame) -> DataFrame:
    return (
        _grain(combined, "daily")
        .select("event_date", "events", "pv", "uv", "orders", "gmv")
        .orderBy("event_date")
    )


def category_from_grains(combined: DataFrame) -> DataFrame:
    return (
        _grain(combined, "category")
        .select("category", "pv", "uv", "sales_volume", "gmv")
        .withColumn(
            "category_conversion_rate",
            M.ratio_half_up(F.col("sales_volume"), F.col("pv"), 4),
        )
        .orderBy(F.desc("gmv"), F.desc("pv"), F.asc("category"))
    )


def province_from_grains(combined: DataFrame) -> DataFrame:
    return (
        _grain(combined, "province")
        .select("province", "uv", "pv", "orders", "gmv")
        .orderBy(F.desc("gmv"), F.asc("province"))
    )


def hourly_from_grains(combined: DataFrame) -> DataFrame:
    return (
        _grain(combined, "hourly")
        .select("event_hour", "pv", "orders", "gmv")
        .orderBy("event_hour")
    )
