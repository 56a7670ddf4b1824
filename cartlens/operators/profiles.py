"""Shopper and category profiles: per-shopper summaries, behaviour funnels and
per-category best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import measures as M
from cartlens.operators.reports import check_top_n, item_sales
from cartlens.schema import BUY, CART, DEFAULT_TOP_N, FAV, PV


def user_behavior_summary(clean: DataFrame) -> DataFrame:
    """One row per shopper: activity by behaviour, units, money, active span."""
    return clean.groupBy("user_id").agg(
        M.events().alias("events"),
        F.count_if(F.col("behavior") == PV).alias("pv"),
        F.count_if(F.col("behavior") == FAV).alias("fav"),
        F.count_if(F.col("behavior") == CART).alias("cart"),
        F.count_if(F.col("behavior") == BUY).alias("buy"),
        M.sales_volume().alias("sales_volume"),
        M.gmv().alias("gmv"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_distinct("event_date").alias("active_days"),
    )


_STAGES = [("pv", PV), ("fav", FAV), ("cart", CART), ("buy", BUY)]


def category_funnel(clean: DataFrame) -> DataFrame:
    """Per category: events and distinct shoppers at each behaviour stage.

    Two aggregation steps instead of four distinct counts: first per
    (category, shopper) with map-side combining, then per category. This avoids
    the row expansion Spark uses for several distinct aggregates at once.
    """
    per_user = clean.groupBy("category", "user_id").agg(
        *[F.count_if(F.col("behavior") == code).alias(f"{name}_n") for name, code in _STAGES]
    )
    funnel = per_user.groupBy("category").agg(
        *[F.sum(f"{name}_n").alias(f"{name}_events") for name, _ in _STAGES],
        *[F.count_if(F.col(f"{name}_n") > 0).alias(f"{name}_users") for name, _ in _STAGES],
    )
    return funnel.withColumn(
        "view_to_buy_rate", M.ratio_half_up(F.col("buy_users"), F.col("pv_users"), 4)
    ).orderBy(F.desc("pv_events"), F.asc("category"))


def top_items_per_category(clean: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The first top_n items by gmv within each category, with their rank.

    Ranking filters on row_number, which Spark plans with a partial per-group
    limit before the shuffle, so a category holding most of the items still
    reaches the final ranking task as at most top_n rows per map partition.
    """
    n = check_top_n(top_n)
    w = Window.partitionBy("category").orderBy(
        F.desc_nulls_last("gmv"), F.desc_nulls_last("sales_volume"), F.asc("item_id")
    )
    return (
        item_sales(clean)
        .withColumn("item_rank", F.row_number().over(w))
        .where(F.col("item_rank") <= n)
        .select("category", "item_rank", "item_id", "sales_volume", "gmv")
    )
