"""Baskets and conformed logs on small made-up rows with results worked out by hand."""

from cartlens.operators.baskets import items_bought_together
from cartlens.operators.conform import conform_log
from cartlens.schema import LOG_SCHEMA

TIME = "2024-03-05 10:00:00"


def log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def buys(spark, baskets):
    rows = [(TIME, user, item, "c", "buy", "p", 1.0, 1) for user, items in baskets.items() for item in items]
    return log(spark, rows)


def test_pairs_count_shoppers_once(spark):
    # u1 has the most items, and buys "a" twice
    clean = buys(spark, {"u1": ["a", "a", "b", "c", "d"], "u2": ["a", "b"], "u3": ["b", "c", "a"], "u4": ["z"]})
    got = {tuple(r) for r in items_bought_together(clean).collect()}
    assert got == {("a", "b", 3, 3, 3, 3 * 4 / 9), ("a", "c", 2, 3, 2, 2 * 4 / 6), ("b", "c", 2, 3, 2, 2 * 4 / 6)}


def test_a_single_buyer_can_be_enough(spark):
    got = items_bought_together(buys(spark, {"u1": ["b", "a"], "u2": ["a"]}), min_buyers=1).collect()
    assert [tuple(r) for r in got] == [("a", "b", 1, 2, 1, 1.0)]


def test_no_purchases_no_pairs(spark):
    assert items_bought_together(log(spark, [])).collect() == []


def test_spellings_and_repeats_merge(spark):
    nan = float("nan")
    rows = [
        (TIME, "u", "i", "Café", " BUY\u3000", "广东省", nan, None),
        (f" {TIME}", "u", "i", "CAFe\u0301", "buy", "广东", nan, None),
        (TIME, "v", "i", "Café", "Pv", "北京市", 1.0, 1),
        (TIME, "w", "i", "toys", "pv", "省", 1.0, 1),  # no province is left
        (TIME, "w", "i", " ", "pv", "北京", 1.0, 1),
        (TIME, "x", "i", "toys", "pv", "北京", 1.0, 1),
        (TIME, "x", "i", "Toys", "pv", "上海", 1.0, 1),
    ]
    got = {(r.user_id, r.category, r.behavior, r.province, r.quantity) for r in conform_log(log(spark, rows)).collect()}
    assert got == {
        ("u", "Café", "buy", "广东", None),
        ("v", "Café", "pv", "北京", 1),
        ("x", "Toys", "pv", "北京", 1),  # as frequent as "toys", and lower
        ("x", "Toys", "pv", "上海", 1),
    }
    assert conform_log(log(spark, rows)).count() == 4
