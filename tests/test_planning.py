"""Forecasts, buyer scores and the sales ledger, on logs built by each test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cartlens.operators import planning
from cartlens.operators.prepare import clean_log
from cartlens.plans.ledger import close_daily_sales, read_ledger
from cartlens.schema import LOG_COLUMNS, LOG_SCHEMA

START = dt.datetime(2024, 3, 4, 12)


def clean(spark, rows):
    """``rows``: (days since the start, user, category, behaviour, price, quantity)."""
    return clean_log(
        spark.createDataFrame([(f"{START + dt.timedelta(days=d)}", u, "i", c, b, "P", p, q) for d, u, c, b, p, q in rows], LOG_SCHEMA)
    )


def test_forecast_follows_weekdays_and_ignores_a_bulk_order(spark):
    rng = random.Random(5)
    level = lambda day: 30 if day % 7 == 5 else 10
    rows = [(d, "u", "shoes", "buy", 1.0, level(d) + rng.randint(-2, 2)) for d in range(42)]
    rows += [(20, "u", "shoes", "buy", 1.0, 9999), (3, "u", "rare", "buy", 1.0, None), (41, "u", "seen", "pv", 1.0, 1)]
    log = clean(spark, rows)
    got = planning.forecast_category_demand(log).orderBy("category", "forecast_date").collect()
    assert [(r.category, (r.forecast_date - START.date()).days) for r in got] == [(c, d) for c in ("rare", "shoes") for d in range(42, 49)]
    assert all(0 <= r.low_units <= r.expected_units <= r.high_units for r in got)
    assert all(r.high_units == 0 for r in got[:7])
    shoes = [r.expected_units for r in got[7:]]
    assert max(shoes) == shoes[5] and 8 < min(shoes) < 14 and max(shoes) < 33


def test_forecast_beats_repeating_the_week_before(spark):
    rng = random.Random(6)
    rows = [(d, "u", c, "buy", 1.0, rng.randint(5, 40)) for d in range(42) for c in "abcdefgh"]
    errors = planning.forecast_errors(clean(spark, rows)).first()
    assert errors.mean_error < errors.mean_error_of_repeating
    assert 0.65 < errors.share_in_range < 0.95


def test_empty_log(spark):
    log = clean(spark, [])
    for report in (planning.explain_gmv_change, planning.score_shoppers_rfm, planning.forecast_category_demand):
        assert report(log).collect() == []


def test_scores_compare_with_all_buyers(spark):
    rng = random.Random(7)
    rows = []
    for user in range(3000):
        # a third of all buyers are alike, and some amounts are unknown
        amount = 5.0 if user % 3 == 0 else rng.choice([None, round(rng.uniform(-5, 500), 2)])
        rows += [(rng.randint(0, 20), f"u{user}", "c", "buy", amount, 1)] * (1 if user % 3 == 0 else rng.randint(1, 9))
    got = planning.score_shoppers_rfm(clean(spark, rows)).collect()
    for value, score in (("last_buy_date", "recency_score"), ("orders", "frequency_score"), ("gmv", "monetary_score")):
        order = sorted((r[value] is not None, r[value] or 0) if value == "gmv" else r[value] for r in got)
        first = {v: i for i, v in reversed(list(enumerate(order)))}
        for r in got:
            key = (r[value] is not None, r[value] or 0) if value == "gmv" else r[value]
            assert r[score] == 1 + 5 * first[key] // len(got)


def test_ledger_goes_on_after_a_stop_and_keeps_booked_rows(spark, tmp_path):
    header = ",".join(LOG_COLUMNS)
    record = lambda day, behavior: f"2024-03-{day:02d} 10:00:00,u,i,c,{behavior},p,2.5,2"
    files = {
        "a": (1, dt.datetime(2024, 3, 1, 12), [record(1, "buy"), record(1, "pv"), "junk"]),
        "b": (2, dt.datetime(2024, 3, 3, 23), [record(1, "buy"), record(3, "pv")]),
        "c": (3, dt.datetime(2024, 3, 4, 1), [record(1, "buy"), record(3, "buy")]),
        "d": (4, dt.datetime(2024, 3, 9, 1), [record(1, "pv")]),
    }
    lines = [(name, n, line) for name, (_, _, rows) in files.items() for n, line in enumerate([header, *rows], 1)]
    lines = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    landed = [(batch, name, "x", at, None) for name, (batch, at, _) in files.items()] + [(5, "a", "x", dt.datetime(2024, 3, 9), None)]
    schema = "batch_id bigint, file_name string, collector string, landed_at timestamp, declared_rows bigint"
    landed = spark.createDataFrame(landed, schema)
    day = lambda n: dt.date(2024, 3, n)
    want = [
        (day(1), day(3), False, 3, 1, 2, 10.0),
        (day(1), day(4), True, 1, 0, 1, 5.0),
        (day(1), day(9), True, 1, 1, 0, 0.0),
        (day(3), day(5), False, 2, 1, 1, 5.0),
    ]
    path = str(tmp_path / "ledger")
    early = landed.where(F.col("landed_at") < "2024-03-05")
    assert [tuple(r) for r in close_daily_sales(spark, lines, early, path, until=day(4)).collect()] == want[:2]
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "ledger").glob("booked_on=*/*.parquet")}
    for _ in range(2):
        assert [tuple(r) for r in close_daily_sales(spark, lines, landed, path).collect()] == want
    assert all(p.stat().st_mtime_ns == at for p, at in before.items())
    assert read_ledger(spark, str(tmp_path / "none")).count() == 0
