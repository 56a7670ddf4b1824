"""Datasets behind the report charts: daily trend, category comparison, top
provinces, hourly profile, top items and behaviour share.

Each chart is derived from its report, so a job that has already built the
reports derives the charts without touching the log again; the ``chart_*``
functions build the report from a cleaned log first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.labels import (
    behavior_label,
    item_label,
    percent_label,
    whole_number_label,
)
from cartlens.operators import reports as R


def daily_trend(daily: DataFrame) -> DataFrame:
    return daily.select("event_date", "pv", "orders", "gmv").orderBy("event_date")


def category_gmv(category: DataFrame) -> DataFrame:
    """Every category's gmv ascending (NULL first) with a whole-number label."""
    return category.select(
        "category", "gmv", whole_number_label(F.col("gmv")).alias("gmv_label")
    ).orderBy(F.asc_nulls_first("gmv"), F.asc("category"))


def province_top(province: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows of the province report, with whole-number labels."""
    return (
        province.orderBy(F.desc("gmv"), F.asc("province"))
        .limit(n)
        .select("province", "gmv", whole_number_label(F.col("gmv")).alias("gmv_label"))
    )


def hourly_axis(hourly: DataFrame) -> DataFrame:
    """pv and orders on a complete 0-23 hour axis; 0 for empty hours."""
    spark = hourly.sparkSession
    axis = spark.range(24).select(F.col("id").cast("int").alias("event_hour"))
    # The hourly report has at most 24 rows, so broadcasting it is bounded.
    return (
        axis.join(F.broadcast(hourly.select("event_hour", "pv", "orders")), "event_hour", "left")
        .select(
            "event_hour",
            F.coalesce("pv", F.lit(0)).cast("long").alias("pv"),
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        )
        .orderBy("event_hour")
    )


def top_items_labels(top_items: DataFrame) -> DataFrame:
    """Top item/category pairs labelled item（category）, ascending by gmv."""
    return (
        top_items.orderBy(F.asc_nulls_first("gmv"), F.asc("item_id"), F.asc("category"))
        .select(
            item_label(F.col("item_id"), F.col("category")).alias("item_label"),
            "gmv",
            whole_number_label(F.col("gmv")).alias("gmv_label"),
        )
    )


def behavior_share(counts: DataFrame) -> DataFrame:
    """Label (behavior, behavior_count) rows and add their percentage shares.

    The share's denominator is a window over the whole table, which holds at
    most the four known behaviour codes, so the single window partition is bounded.
    """
    total = F.sum("behavior_count").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .orderBy(*R.behavior_order())
        .select(
            behavior_label(F.col("behavior")).alias("behavior_name"),
            "behavior_count",
            (F.col("behavior_count") * 100.0 / F.col("_total")).alias("share_pct"),
            percent_label(F.col("behavior_count"), F.col("_total")).alias("share_label"),
        )
    )


def chart_daily_trend(clean: DataFrame) -> DataFrame:
    return daily_trend(R.report_daily(clean))


def chart_category_gmv(clean: DataFrame) -> DataFrame:
    return category_gmv(R.report_category(clean))


def chart_province_top(clean: DataFrame, n: int = 10) -> DataFrame:
    return province_top(R.report_province(clean), n)


def chart_hourly(clean: DataFrame) -> DataFrame:
    return hourly_axis(R.report_hourly(clean))


def chart_top_items(clean: DataFrame, top_n: int = 10) -> DataFrame:
    return top_items_labels(R.report_top_items(clean, top_n))


def chart_behavior_share(clean: DataFrame) -> DataFrame:
    return behavior_share(R.behavior_counts(clean))
