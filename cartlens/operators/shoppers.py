"""Reports that follow shoppers through time: daily funnel, repeat purchases, retention,
visits and abandoned carts, plus sales by price band.

Reports that need the order of a shopper's events first merge rows of the same second,
so that the rows ordered together for one shopper are bounded by the seconds of the
period and not by how often an account fires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import measures as M
from cartlens.functions.numbers import large_money, money
from cartlens.operators.duckdb_sql import CLEAN_CTE
from cartlens.operators.reports import by_shopper
from cartlens.schema import BUY, CART, PV

# Lower bounds of the price bands.
PRICE_BOUNDS = (0.0, 10.0, 20.0, 50.0, 100.0, 200.0, 500.0, 1000.0)


def conversion_funnel_daily(clean: DataFrame) -> DataFrame:
    """Per event_date: shoppers who viewed, of those who then added to the cart, and of
    those who then bought, with the rates between the stages. Equal times count as
    following; each day stands alone."""
    steps = clean.select(
        "event_date", "user_id", "event_ts", F.when(F.col("behavior").isin(PV, CART, BUY), F.col("behavior")).alias("step")
    ).distinct()
    day = Window.partitionBy("event_date", "user_id")

    def first(step: str, since: str | None = None):
        reached = F.col("step") == step
        return F.min(F.when(reached if since is None else reached & (F.col("event_ts") >= F.col(since)), F.col("event_ts")))

    reached = (
        steps.withColumn("viewed", first(PV).over(day))
        .withColumn("carted", first(CART, "viewed").over(day))
        .groupBy("event_date", "user_id")
        .agg(F.first("viewed").alias("viewed"), F.first("carted").alias("carted"), first(BUY, "carted").alias("bought"))
    )
    users = reached.groupBy("event_date").agg(
        F.count("viewed").alias("view_users"), F.count("carted").alias("cart_users"), F.count("bought").alias("buy_users")
    )
    return users.select(
        "*",
        M.ratio_half_up(F.col("cart_users"), F.col("view_users"), 4).alias("view_to_cart_rate"),
        M.ratio_half_up(F.col("buy_users"), F.col("cart_users"), 4).alias("cart_to_buy_rate"),
        M.ratio_half_up(F.col("buy_users"), F.col("view_users"), 4).alias("view_to_buy_rate"),
    ).orderBy("event_date")


CONVERSION_FUNNEL_DAILY_SQL = CLEAN_CTE + """
, views AS (SELECT event_date, user_id, min(event_ts) AS ts FROM clean WHERE behavior = 'pv' GROUP BY ALL),
carts AS (SELECT c.event_date, c.user_id, min(c.event_ts) AS ts FROM clean c JOIN views v USING (event_date, user_id)
          WHERE c.behavior = 'cart' AND c.event_ts >= v.ts GROUP BY ALL),
buys AS (SELECT DISTINCT b.event_date, b.user_id FROM clean b JOIN carts c USING (event_date, user_id)
         WHERE b.behavior = 'buy' AND b.event_ts >= c.ts),
n AS (SELECT event_date,
        (SELECT count(*) FROM views v WHERE v.event_date = d.event_date) AS v,
        (SELECT count(*) FROM carts c WHERE c.event_date = d.event_date) AS c,
        (SELECT count(*) FROM buys b WHERE b.event_date = d.event_date) AS b
      FROM (SELECT DISTINCT event_date FROM clean) d)
SELECT event_date, v, c, b,
       CASE WHEN v > 0 THEN ((c * 20000 + v) // (2 * v)) / 10000.0 END,
       CASE WHEN c > 0 THEN ((b * 20000 + c) // (2 * c)) / 10000.0 END,
       CASE WHEN v > 0 THEN ((b * 20000 + v) // (2 * v)) / 10000.0 END
FROM n ORDER BY event_date
"""


def repeat_buyers(clean: DataFrame) -> DataFrame:
    """Per category: shoppers who bought in it, and those who did so on two or more days."""
    days = clean.where(M.is_buy()).select("category", "user_id", "event_date").distinct()
    buyers = days.groupBy("category", "user_id").agg(F.count(F.lit(1)).alias("days"))
    return (
        buyers.groupBy("category")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("days") > 1).alias("repeat_buyers"))
        .withColumn("repeat_rate", M.ratio_half_up(F.col("repeat_buyers"), F.col("buyers"), 4))
        .orderBy("category")
    )


REPEAT_BUYERS_SQL = CLEAN_CTE + """
, b AS (SELECT category, user_id, min(event_date) < max(event_date) AS again
        FROM clean WHERE behavior = 'buy' GROUP BY ALL)
SELECT category, count(*) AS n, count(*) FILTER (again) AS r, ((r * 20000 + n) // (2 * n)) / 10000.0
FROM b GROUP BY category
"""


def price_bands(clean: DataFrame, bounds: Sequence[float] = PRICE_BOUNDS) -> DataFrame:
    """Units and merchandise value of purchases per band of the unit price. A band begins
    at its bound; prices that are missing, NaN or below the first bound form one band
    without bounds. ``bounds`` must ascend."""
    bounds = [float(b) for b in bounds]
    if not bounds or any(a >= b for a, b in zip(bounds, bounds[1:])):
        raise ValueError("bounds must ascend and not be empty")
    price, band = F.col("price"), F.when(F.isnan("price"), F.lit(None).cast("double"))
    for bound in reversed(bounds):
        band = band.when(price >= bound, F.lit(bound))
    following = F.lit(None).cast("double")
    for bound, upper in zip(bounds, bounds[1:]):
        following = F.when(F.col("band_from") == bound, F.lit(upper)).otherwise(following)
    sales = clean.where(M.is_buy()).groupBy(band.alias("band_from")).agg(M.units().alias("sales_volume"), M.gmv().alias("gmv"))
    return sales.select("band_from", following.alias("band_to"), "sales_volume", "gmv").orderBy("band_from")


PRICE_BANDS_SQL = CLEAN_CTE + """
, bands AS (SELECT * FROM (VALUES (0, 10), (10, 20), (20, 50), (50, 100), (100, 200), (200, 500),
                                  (500, 1000), (1000, NULL)) t(low, high))
SELECT CAST(low AS DOUBLE), CAST(high AS DOUBLE), CAST(sum(quantity) AS BIGINT), CAST(round(sum(amount), 2) AS DOUBLE)
FROM clean LEFT JOIN bands ON NOT isnan(price) AND price >= low AND (high IS NULL OR price < high)
WHERE behavior = 'buy' GROUP BY low, high
"""


def abandoned_carts(clean: DataFrame) -> DataFrame:
    """Items that shoppers put in the cart and didn't buy at that time or later: the last
    such cart event, their number, and their value (price times quantity, exact)."""
    seconds = (
        clean.where(F.col("behavior").isin(CART, BUY))
        .groupBy("user_id", "item_id", "event_ts")
        .agg(
            F.bool_or(M.is_buy()).alias("bought"),
            F.count_if(F.col("behavior") == CART).alias("adds"),
            F.sum(F.when(F.col("behavior") == CART, money(F.col("price")) * F.col("quantity"))).alias("value"),
            F.sum(F.when(F.col("behavior") == CART, large_money(F.col("price")) * F.col("quantity"))).alias("large"),
        )
    )
    pair = Window.partitionBy("user_id", "item_id")
    last_buy = F.max(F.when(F.col("bought"), F.col("event_ts"))).over(pair)
    return (
        seconds.withColumn("last_buy", last_buy)
        .where(F.col("last_buy").isNull() | (F.col("event_ts") > F.col("last_buy")))
        .groupBy("user_id", "item_id")
        .agg(
            F.max("event_ts").alias("last_cart_ts"),
            F.sum("adds").alias("cart_adds"),
            M.to_money(F.sum("value"), F.sum("large")).alias("cart_value"),
        )
    )


ABANDONED_CARTS_SQL = CLEAN_CTE + """
SELECT user_id, item_id, CAST(max(event_ts) AS TIMESTAMP), count(*),
       CAST(round(sum(CASE WHEN NOT isnan(price) THEN TRY_CAST(price AS DECIMAL(20,6)) * quantity END), 2) AS DOUBLE)
FROM clean c
WHERE behavior = 'cart' AND NOT EXISTS (
  SELECT 1 FROM clean b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
                          AND b.event_ts >= c.event_ts)
GROUP BY user_id, item_id
"""


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Of the shoppers first seen on cohort_date, how many were active day_number days
    later. Days on which none of them came back have no row."""
    days = clean.select("user_id", "event_date").distinct()
    days = days.withColumn("cohort_date", F.min("event_date").over(Window.partitionBy("user_id")))
    active = days.groupBy("cohort_date", F.date_diff("event_date", "cohort_date").alias("day_number")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # every shopper of a cohort is active on its first day
    size = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return (
        active.select("cohort_date", "day_number", size.alias("cohort_users"), "active_users")
        .withColumn("retention_rate", M.ratio_half_up(F.col("active_users"), F.col("cohort_users"), 4))
        .orderBy("cohort_date", "day_number")
    )


COHORT_RETENTION_SQL = CLEAN_CTE + """
, firsts AS (SELECT user_id, min(event_date) AS cohort FROM clean GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort)
SELECT cohort, CAST(event_date - cohort AS INTEGER) AS day, n, count(DISTINCT user_id) AS a,
       ((a * 20000 + n) // (2 * n)) / 10000.0
FROM clean JOIN firsts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, day, n ORDER BY cohort, day
"""


def sessionize_log(clean: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """One row per visit: a shopper's events with no gap of more than ``gap_minutes``."""
    rows = by_shopper(clean.select("user_id", "event_ts", "behavior", "price", "quantity"))
    seconds = rows.groupBy("user_id", "event_ts").agg(
        M.events().alias("events"), M.pv().alias("pv"), M.orders().alias("orders"), M.gmv_exact().alias("amount"),
        F.sum(M.large_amount()).alias("large"),
    )
    by_time = Window.partitionBy("user_id").orderBy("event_ts")
    gap = F.unix_micros("event_ts") - F.unix_micros(F.lag("event_ts").over(by_time))
    return (
        seconds.withColumn("opens", (gap > int(gap_minutes * 60_000_000)).cast("int"))
        .withColumn("visit", F.coalesce(F.sum("opens").over(by_time), F.lit(0)))
        .groupBy("user_id", "visit")
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("pv").alias("pv"),
            F.sum("orders").alias("orders"),
            M.to_money(F.sum("amount"), F.sum("large")).alias("gmv"),
        )
        .drop("visit")
    )


SESSIONIZE_LOG_SQL = CLEAN_CTE + """
, marked AS (SELECT *, row_number() OVER w AS k,
                    event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE AS opens
             FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)),
visits AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY k) AS visit FROM marked)
SELECT user_id, CAST(min(event_ts) AS TIMESTAMP), CAST(max(event_ts) AS TIMESTAMP), count(*),
       count(*) FILTER (behavior = 'pv'), count(*) FILTER (behavior = 'buy'), CAST(round(sum(amount), 2) AS DOUBLE)
FROM visits GROUP BY user_id, visit
"""
