"""Items that the same shoppers buy, for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import measures as M
from cartlens.operators.duckdb_sql import CLEAN_CTE


def items_bought_together(clean: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Pairs of items that at least ``min_buyers`` shoppers bought both of, on any days,
    with the buyers of each and the lift: how much more often than chance.

    Items with fewer buyers are left out before pairs are formed. The shopper with the
    most items is not paired up: a pair counts only if somebody else has it too, so it is
    enough to look up the others' pairs among this shopper's items. That keeps one
    reseller's account from dominating the work.
    """
    bought = clean.where(M.is_buy()).select("user_id", "item_id").distinct()
    buyers = bought.groupBy("item_id").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= min_buyers)
    items = bought.join(buyers, "item_id")
    sizes = items.groupBy("user_id").agg(F.count("*").alias("n"))
    largest = F.broadcast(sizes.agg(F.max_by("user_id", F.struct("n", "user_id")).alias("user_id")))

    paired = items.join(largest, "user_id", "left_anti") if min_buyers > 1 else items
    both = paired.alias("a").join(paired.alias("b"), "user_id").where("a.item_id < b.item_id")
    pairs = both.groupBy(
        F.col("a.item_id").alias("item_a"),
        F.col("b.item_id").alias("item_b"),
        F.col("a.buyers").alias("buyers_a"),
        F.col("b.buyers").alias("buyers_b"),
    ).agg(F.count("*").alias("buyers_both"))
    if min_buyers > 1:
        owned = items.join(largest, "user_id", "left_semi")
        for side in ("a", "b"):
            has = owned.select(F.col("item_id").alias(f"item_{side}"), F.lit(1).alias(f"has_{side}"))
            pairs = pairs.join(has, f"item_{side}", "left")
        one_more = F.coalesce(F.col("has_a") * F.col("has_b"), F.lit(0))
        pairs = pairs.withColumn("buyers_both", F.col("buyers_both") + one_more)
    shoppers = bought.agg(F.count_distinct("user_id")).scalar()
    return pairs.where(F.col("buyers_both") >= min_buyers).select(
        "item_a",
        "item_b",
        "buyers_both",
        "buyers_a",
        "buyers_b",
        (F.col("buyers_both") * shoppers / (F.col("buyers_a") * F.col("buyers_b"))).alias("lift"),
    )


ITEMS_BOUGHT_TOGETHER_SQL = CLEAN_CTE + """
, bought AS (SELECT DISTINCT user_id, item_id FROM clean WHERE behavior = 'buy'),
buyers AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
pairs AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n
          FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id < b.item_id
          GROUP BY ALL HAVING count(*) >= 2)
SELECT item_a, item_b, p.n, x.n, y.n,
       p.n * (SELECT count(DISTINCT user_id) FROM bought) / (x.n * y.n)
FROM pairs p JOIN buyers x ON x.item_id = item_a JOIN buyers y ON y.item_id = item_b
"""
