"""Reports for planning: why sales changed, which buyers to address, and what will sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import measures as M
from cartlens.operators.duckdb_sql import CLEAN_CTE
from cartlens.runtime import work_dir

# Buckets of equal size in which shoppers' values are ordered.
BUCKETS = 1000
# How much less a day counts for a forecast than the day after it, how much more it counts
# for its own day of the week, and how many days back count at all.
FADING = 0.93
SAME_WEEKDAY = 3.0
MEMORY_DAYS = 56


def explain_gmv_change(clean: DataFrame, end_date: dt.date | None = None) -> DataFrame:
    """Per category, how merchandise value changed from one week to the next, and how much
    of that comes from the number of visitors, from purchases per visitor and from the value
    of a purchase. The later week ends on ``end_date``, by default the log's last day. The
    parts are NULL for a category without purchases in the earlier week."""
    end = F.lit(end_date or clean.agg(F.max("event_date")).first()[0]).cast("date")
    age = F.date_diff(end, F.col("event_date"))
    weeks = clean.where(age.between(0, 13)).groupBy("category", (age < 7).alias("later"))
    exact = F.coalesce(M.gmv_exact().cast("double"), F.lit(0.0)) + F.coalesce(F.sum(M.large_amount()), F.lit(0.0))
    totals = weeks.agg(M.uv().alias("v"), M.orders().alias("o"), exact.alias("g"), F.coalesce(M.gmv(), F.lit(0.0)).alias("gmv"))

    def of(later: bool, measure: str):
        return F.coalesce(F.max(F.when(F.col("later") == later, F.col(measure))), F.lit(0))

    both = totals.groupBy("category").agg(*(of(n == 1, m).alias(f"{m}{n}") for m in ("v", "o", "g", "gmv") for n in (0, 1)))
    v0, v1, o0, o1, g0, g1 = (F.col(c) for c in ("v0", "v1", "o0", "o1", "g0", "g1"))
    part = lambda value: F.when(o0 > 0, F.round(value, 2))
    return both.select(
        "category",
        F.col("gmv0").alias("gmv_before"),
        F.col("gmv1").alias("gmv_after"),
        part(g0 * (v1 - v0) / v0).alias("visitor_effect"),
        part(g0 * (o1 / o0 - v1 / v0)).alias("conversion_effect"),
        part(g1 - g0 * o1 / o0).alias("order_value_effect"),
    )


EXPLAIN_GMV_CHANGE_SQL = CLEAN_CTE + """
, weeks AS (SELECT category, (SELECT max(event_date) FROM clean) - event_date < 7 AS later, user_id, behavior, amount
            FROM clean WHERE (SELECT max(event_date) FROM clean) - event_date < 14),
totals AS (SELECT category,
                  count(DISTINCT user_id) FILTER (NOT later) AS v0, count(DISTINCT user_id) FILTER (later) AS v1,
                  count(*) FILTER (behavior = 'buy' AND NOT later) AS o0, count(*) FILTER (behavior = 'buy' AND later) AS o1,
                  coalesce(sum(amount) FILTER (NOT later), 0) AS g0, coalesce(sum(amount) FILTER (later), 0) AS g1
           FROM weeks GROUP BY category)
SELECT category, CAST(round(g0, 2) AS DOUBLE), CAST(round(g1, 2) AS DOUBLE),
       CASE WHEN o0 > 0 THEN round(CAST(g0 AS DOUBLE) * (v1 - v0) / v0, 2) END,
       CASE WHEN o0 > 0 THEN round(CAST(g0 AS DOUBLE) * (o1 / o0 - v1 / v0), 2) END,
       CASE WHEN o0 > 0 THEN round(CAST(g1 AS DOUBLE) - CAST(g0 AS DOUBLE) * o1 / o0, 2) END
FROM totals
"""


def _score_bounds(values: DataFrame, measures: list[str]) -> dict[str, list[float]]:
    """For each measure, the lowest values with at least 1/5, 2/5, 3/5 and 4/5 of all rows
    below them. Values are counted first and then ordered in buckets, so neither a frequent
    value nor the number of rows weighs on one task."""
    stacked = F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures)))
    counts = values.select(stacked).groupBy("measure", "value").agg(F.count("*").alias("n"))
    cuts = counts.groupBy("measure").agg(F.percentile_approx("value", [k / BUCKETS for k in range(1, BUCKETS)]).alias("cuts"))
    # three rows of cuts, and at most BUCKETS rows of totals for each
    bucket = F.aggregate("cuts", F.lit(0), lambda n, cut: n + (cut < F.col("value")).cast("int"))
    placed = counts.join(F.broadcast(cuts), "measure").select("measure", "value", "n", bucket.alias("bucket"))
    lower = Window.partitionBy("measure").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("measure", "bucket").agg(F.sum("n").alias("size"))
    before = before.withColumn("before", F.coalesce(F.sum("size").over(lower), F.lit(0)))
    before = before.withColumn("total", F.sum("size").over(Window.partitionBy("measure"))).drop("size")
    within = Window.partitionBy("measure", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = placed.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0))).join(F.broadcast(before), ["measure", "bucket"])
    worse = (F.col("before") + F.col("within")) * 5
    bounds = [F.min(F.when(worse >= F.col("total") * k, F.col("value"))) for k in range(1, 5)]
    rows = below.groupBy("measure").agg(F.array(*bounds).alias("bounds")).collect()
    return {r.measure: [b for b in r.bounds if b is not None] for r in rows}


def score_shoppers_rfm(clean: DataFrame) -> DataFrame:
    """Every buyer's last purchase, orders and merchandise value, each with a score from 1 to
    5: one more than the whole fifths of all buyers who are strictly worse. Equal values have
    equal scores; an unknown merchandise value is lower than any other."""
    spark = clean.sparkSession
    buyers = clean.where(M.is_buy()).groupBy("user_id")
    buyers = buyers.agg(F.max("event_date").alias("last_buy_date"), M.orders().alias("orders"), M.gmv().alias("gmv"))
    path = work_dir(spark, "buyers")
    buyers.write.parquet(path)
    buyers = spark.read.schema(buyers.schema).parquet(path)
    ranked = {
        "recency_score": F.unix_date("last_buy_date"),
        "frequency_score": F.col("orders"),
        "monetary_score": F.coalesce("gmv", F.lit(float("-inf"))),
    }
    bounds = _score_bounds(buyers.select(*(value.alias(name) for name, value in ranked.items())), list(ranked))
    scores = [
        sum(((value >= F.lit(bound)).cast("int") for bound in bounds.get(name, [])), F.lit(1)).alias(name)
        for name, value in ranked.items()
    ]
    return buyers.select("user_id", "last_buy_date", "orders", "gmv", *scores)


SCORE_SHOPPERS_RFM_SQL = CLEAN_CTE + """
, buyers AS (SELECT user_id, max(event_date) AS last_buy_date, count(*) AS orders, CAST(round(sum(amount), 2) AS DOUBLE) AS gmv
             FROM clean WHERE behavior = 'buy' GROUP BY user_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_buy_date) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY gmv NULLS FIRST) - 1) // count(*) OVER ()
FROM buyers
"""


def _daily_demand(clean: DataFrame) -> DataFrame:
    """Units bought per category and day, days without purchases included."""
    days = clean.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).first()
    bought = clean.where(M.is_buy()).groupBy("category", "event_date").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    every = F.explode(F.sequence(F.lit(days.first).cast("date"), F.lit(days.last).cast("date")))
    grid = bought.select("category").distinct().withColumn("event_date", every)
    return grid.join(bought, ["category", "event_date"], "left").fillna(0, ["units"])


def _forecast(demand: DataFrame, last: dt.date | None, horizon_days: int) -> DataFrame:
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("ahead")
    age = F.date_diff(F.lit(last).cast("date"), F.col("event_date"))
    past = demand.where(age.between(0, MEMORY_DAYS - 1)).select("category", "units", age.alias("age"), ahead)
    weekday = F.when((F.col("age") + F.col("ahead")) % 7 == 0, SAME_WEEKDAY).otherwise(1.0)
    # a day's returns can outweigh its purchases; no demand is lower than none
    past = past.withColumn("units", F.greatest("units", F.lit(0)).cast("double")).withColumn("weight", F.pow(F.lit(FADING), "age") * weekday)
    day = Window.partitionBy("category", "ahead")
    share = F.sum("weight").over(day.orderBy("units", "age")) / F.sum("weight").over(day)
    past = past.withColumn("share", share)
    past = past.withColumn("low", F.max(F.when(F.col("share") - F.col("weight") / F.sum("weight").over(day) <= 0.1, F.col("units"))).over(day))
    past = past.withColumn("high", F.min(F.when(F.col("share") >= 0.9 - 1e-9, F.col("units"))).over(day))
    usual = F.least(F.greatest("units", "low"), "high")
    expected = F.sum(usual * F.col("weight")) / F.sum("weight")
    found = past.groupBy("category", "ahead").agg(expected.alias("expected"), F.first("low").alias("low_units"), F.first("high").alias("high_units"))
    return found.select(
        "category",
        F.date_add(F.lit(last).cast("date"), F.col("ahead")).alias("forecast_date"),
        F.least(F.greatest("expected", "low_units"), "high_units").alias("expected_units"),
        "low_units",
        "high_units",
    )


def forecast_category_demand(clean: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Units that each category will sell on each of the days after the log's last one, with
    a range that should hold the real number in 80 % of cases.

    Both come from the category's own past days. Recent days and those of the same weekday
    weigh more; the range leaves out a tenth of the weight on each side, and days beyond it
    count as its ends, so that one bulk order doesn't raise the forecast for weeks."""
    return _forecast(_daily_demand(clean), clean.agg(F.max("event_date")).first()[0], horizon_days)


def forecast_errors(clean: DataFrame, horizon_days: int = 7) -> DataFrame:
    """How good forecasts of the log's last days are, made without these days: mean absolute
    error, that of repeating the week before, and the share of days within the range."""
    demand = _daily_demand(clean)
    end = clean.agg(F.max("event_date")).first()[0]
    start = end and end - dt.timedelta(days=horizon_days)
    forecast = _forecast(demand, start, horizon_days).withColumnRenamed("forecast_date", "event_date")
    # the last whole week before the days that are forecast, repeated as often as needed
    weeks = F.ceil(F.date_diff("event_date", F.lit(start).cast("date")) / 7) * 7
    earlier = demand.select("category", F.col("event_date").alias("same_day"), F.col("units").alias("repeated"))
    judged = forecast.join(demand, ["category", "event_date"]).withColumn("same_day", F.date_sub("event_date", weeks.cast("int")))
    judged = judged.join(earlier, ["category", "same_day"])
    return judged.agg(
        F.avg(F.abs(F.col("units") - F.col("expected_units"))).alias("mean_error"),
        F.avg(F.abs(F.col("units") - F.col("repeated"))).alias("mean_error_of_repeating"),
        F.avg(F.col("units").between(F.col("low_units"), F.col("high_units")).cast("int")).alias("share_in_range"),
    )
