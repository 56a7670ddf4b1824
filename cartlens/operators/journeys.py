"""How shoppers come to buy: the time it takes, the steps on the way, the price they saw,
and the order in which they buy from categories."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import measures as M
from cartlens.functions.numbers import large_money, money
from cartlens.operators.duckdb_sql import CLEAN_CTE
from cartlens.schema import BUY, CART, FAV, KNOWN_BEHAVIORS, PV


def time_to_purchase(clean: DataFrame) -> DataFrame:
    """Per category and number of full days since a shopper first viewed it: how many
    shoppers still hadn't bought from it before (at_risk), bought on that day, or had only
    been observed so far (open_cases), and the share that hadn't bought by then.

    Those who haven't bought yet count for as long as they were observed, so recent
    shoppers don't make buying look rarer than it is (a Kaplan-Meier curve).
    """
    case = ["user_id", "category"]
    steps = clean.where(F.col("behavior").isin(PV, BUY)).select(*case, "event_ts", "behavior").distinct()
    started = steps.withColumn("start", F.min(F.when(F.col("behavior") == PV, F.col("event_ts"))).over(Window.partitionBy(*case)))
    bought = F.min(F.when((F.col("behavior") == BUY) & (F.col("event_ts") >= F.col("start")), F.col("event_ts")))
    cases = started.where("start IS NOT NULL").groupBy(*case, "start").agg(bought.alias("bought"))
    end = F.broadcast(clean.agg(F.max("event_ts").alias("log_end")))  # one row
    span = F.unix_micros(F.coalesce("bought", "log_end")) - F.unix_micros("start")
    days = cases.join(end).groupBy("category", F.floor(span / 86_400_000_000).cast("int").alias("day_number")).agg(
        F.count("bought").alias("purchases"), F.count_if(F.col("bought").isNull()).alias("open_cases")
    )
    # from here on there is a row for each category and day
    by_day = Window.partitionBy("category").orderBy("day_number")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = days.withColumn("at_risk", F.sum(F.col("purchases") + F.col("open_cases")).over(later))
    shares = F.collect_list(1 - F.col("purchases") / F.col("at_risk")).over(by_day)
    product = F.aggregate(shares, F.lit(1.0), lambda a, b: a * b)
    return days.select("category", "day_number", "at_risk", "purchases", "open_cases", product.alias("not_bought_share"))


TIME_TO_PURCHASE_SQL = CLEAN_CTE + """
, starts AS (SELECT user_id, category, min(event_ts) AS s FROM clean WHERE behavior = 'pv' GROUP BY ALL),
ends AS (SELECT s.user_id, s.category, s, min(b.event_ts) AS e
         FROM starts s LEFT JOIN clean b ON b.user_id = s.user_id AND b.category = s.category
                                        AND b.behavior = 'buy' AND b.event_ts >= s.s GROUP BY ALL),
cases AS (SELECT category, e IS NOT NULL AS sold,
                 CAST(floor(epoch(coalesce(e, (SELECT max(event_ts) FROM clean)) - s) / 86400) AS INTEGER) AS day
          FROM ends),
days AS (SELECT category, day, count(*) FILTER (sold) AS p, count(*) FILTER (NOT sold) AS o FROM cases GROUP BY ALL),
risk AS (SELECT *, sum(p + o) OVER (PARTITION BY category ORDER BY day DESC) AS r FROM days)
SELECT category, day, CAST(r AS BIGINT), p, o, product(1 - p / r) OVER (PARTITION BY category ORDER BY day)
FROM risk
"""


def _sale_chance(steps: np.ndarray, start: np.ndarray) -> float:
    """The chance that a walk ends in a sale. Row k of ``steps`` has the shares of what
    follows behaviour k: each behaviour, then a sale; the rest end unsold."""
    count = len(steps)
    chances = np.linalg.solve(np.eye(count) - steps[:, :count], steps[:, count])
    return float(start[:count] @ chances + start[count])


def purchase_attribution(clean: DataFrame) -> DataFrame:
    """How much views, favourites and cart adds contribute to purchases.

    A shopper's steps towards an item form a path that ends in a purchase or not. From the
    shares of what follows each step, ``removal_effect`` tells by how much the chance of a
    sale falls if nobody got past that step. Purchases are divided in proportion to it;
    those without a step before them are listed as 'none'.
    """
    pair, kinds = ["user_id", "item_id"], [PV, FAV, CART]
    order = F.array_position(F.array(*map(F.lit, KNOWN_BEHAVIORS)), F.col("behavior"))
    # rows of the same second and kind follow each other, so their number is enough
    rows = clean.where(F.col("behavior").isin(KNOWN_BEHAVIORS)).groupBy(*pair, "event_ts", "behavior").agg(F.count("*").alias("n"))
    by_time = Window.partitionBy(*pair).orderBy("event_ts", order)
    before, after = F.lag("behavior").over(by_time), F.lead("behavior").over(by_time)
    rows = rows.select("behavior", "n", before.alias("before"), after.alias("after"))
    begins = F.col("before").isNull() | (F.col("before") == BUY)
    step = lambda a, b, n: F.struct(a.alias("from"), b.alias("to"), n.cast("long").alias("n"))
    none, this = F.lit(None).cast("string"), F.col("behavior")
    found = F.when(
        this == BUY, F.array(step(none, this, F.col("n") - F.when(begins, 0).otherwise(1)))
    ).otherwise(
        F.array(
            step(F.lit("start"), this, F.when(begins, 1).otherwise(0)),
            step(this, this, F.col("n") - 1),
            step(this, F.coalesce("after", F.lit("end")), F.lit(1)),
        )
    )
    counts = rows.select(F.inline(found)).groupBy("from", "to").agg(F.sum("n").alias("n")).collect()  # 17 rows at most
    count = {(r["from"], r["to"]): r["n"] for r in counts}

    table = np.array([[count.get((a, b), 0) for b in [*kinds, BUY, "end"]] for a in [*kinds, "start"]], float)
    table /= np.maximum(table.sum(1, keepdims=True), 1)
    steps, start = table[:3], table[3]
    whole = _sale_chance(steps, start)
    effects = []
    for k in range(len(kinds)):
        ended = steps.copy()
        ended[k] = 0
        effects.append(1 - _sale_chance(ended, start) / whole if whole else None)
    sold = sum(count.get((kind, BUY), 0) for kind in kinds)
    total = sum(e or 0.0 for e in effects)
    out = [(kind, e, sold * e / total if total else 0.0) for kind, e in zip(kinds, effects, strict=True)]
    out.append(("none", None, float(count.get((None, BUY), 0))))
    return clean.sparkSession.createDataFrame(out, "behavior string, removal_effect double, purchases double")


def price_seen_before_purchase(clean: DataFrame) -> DataFrame:
    """Each purchase with the price that the shopper last saw for the item, and the change
    from it: below 0 means cheaper than seen."""
    pair = ["user_id", "item_id"]
    priced = (F.col("behavior") == PV) & F.col("price").isNotNull() & ~F.isnan("price")
    seen = clean.where(priced).groupBy(*pair, "event_ts").agg(F.min("price").alias("price"))
    seen = seen.select(*pair, "event_ts", F.lit(False).alias("bought"), "price", F.struct("event_ts", "price").alias("seen"))
    buys = clean.where(M.is_buy()).select(*pair, "event_ts", F.lit(True).alias("bought"), "price", F.lit(None).cast(seen.schema["seen"].dataType).alias("seen"))
    # one sort of views and purchases together finds the latest view without pairing them
    by_time = Window.partitionBy(*pair).orderBy("event_ts", "bought").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = seen.unionByName(buys).withColumn("seen", F.last("seen", ignorenulls=True).over(by_time)).where("bought")
    paid, last_seen = F.col("price"), F.col("seen.price")
    large = lambda price: F.coalesce(large_money(price), F.lit(0.0))
    change = M.to_money(money(paid) - money(last_seen), large(paid) - large(last_seen))
    return rows.select(
        *pair,
        F.col("event_ts").alias("buy_ts"),
        F.col("price").alias("paid_price"),
        F.col("seen.event_ts").alias("seen_ts"),
        F.col("seen.price").alias("seen_price"),
        change.alias("price_change"),
    )


PRICE_SEEN_SQL = CLEAN_CTE + """
, views AS (SELECT user_id, item_id, event_ts, min(price) AS price FROM clean
            WHERE behavior = 'pv' AND NOT isnan(price) GROUP BY ALL)
SELECT b.user_id, b.item_id, CAST(b.event_ts AS TIMESTAMP), b.price, CAST(v.event_ts AS TIMESTAMP), v.price,
       CASE WHEN NOT isnan(b.price)
            THEN CAST(round(CAST(b.price AS DECIMAL(20,6)) - CAST(v.price AS DECIMAL(20,6)), 2) AS DOUBLE) END
FROM (SELECT * FROM clean WHERE behavior = 'buy') b
ASOF LEFT JOIN views v ON b.user_id = v.user_id AND b.item_id = v.item_id AND b.event_ts >= v.event_ts
"""


def frequent_purchase_sequences(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Orders of categories in which at least ``min_share`` of all buyers, and two, bought.

    Each category of a sequence is bought later than the one before; other purchases may
    lie between. Sequences grow by one category at a time, among the shoppers who have the
    part before it (PrefixSpan).
    """
    if not 0 <= min_share <= 1:
        raise ValueError("min_share must be between 0 and 1")
    times = clean.where(M.is_buy()).groupBy("user_id", "event_ts").agg(F.collect_set("category").alias("bought"))
    histories = times.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("event_ts", "bought")))["bought"].alias("sequence"))
    histories = histories.persist()
    try:
        buyers = histories.count()
        least = max(2, math.ceil(round(min_share * buyers, 6)))
        # half a shopper less, so that rounding never asks for one more
        miner = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(buyers, 1)), maxPatternLength=2**31 - 1)
        found = miner.findFrequentSequentialPatterns(histories)
    finally:
        histories.unpersist()
    single = found.where((F.col("freq") >= least) & F.forall("sequence", lambda bought: F.size(bought) == 1))
    return single.select(
        F.flatten("sequence").alias("sequence"),
        F.col("freq").alias("shoppers"),
        M.ratio_half_up(F.col("freq"), F.lit(buyers), 4).alias("share"),
    )
