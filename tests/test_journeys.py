"""Journeys to a purchase, recommendations, rolling visitors and unusual hours, on small
logs built by each test."""

import datetime as dt
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartlens.operators import journeys
from cartlens.operators.prepare import clean_log
from cartlens.operators.unusual import unusual_hours
from cartlens.plans.rolling import add_summaries, rolling_visitors
from cartlens.schema import LOG_SCHEMA

START = dt.datetime(2024, 3, 1)


def clean(spark, events):
    """``events``: (hours since the start, user, item, category, behaviour, price)."""
    rows = [
        (f"{START + dt.timedelta(hours=h):%Y-%m-%d %H:%M:%S}", u, i, c, b, "P", p, 1) for h, u, i, c, b, p in events
    ]
    return clean_log(spark.createDataFrame(rows, LOG_SCHEMA))


def test_time_to_purchase_by_hand(spark):
    # bought after 0, 1 and 1 days; two cases are still open after 1 and 3 days
    events = [(0, "a", "i", "c", "pv", 1.0), (5, "a", "i", "c", "buy", 1.0)]
    events += [(0, u, "i", "c", "pv", 1.0) for u in "bcd"] + [(25, "b", "i", "c", "buy", 1.0), (47, "c", "i", "c", "buy", 1.0)]
    events += [(48, "e", "i", "c", "pv", 1.0), (72, "f", "i", "other", "buy", 1.0)]
    got = [tuple(r) for r in journeys.time_to_purchase(clean(spark, events)).orderBy("day_number").collect()]
    assert [r[:5] for r in got] == [("c", 0, 5, 1, 0), ("c", 1, 4, 2, 1), ("c", 3, 1, 0, 1)]
    assert [r[5] for r in got] == pytest.approx([0.8, 0.4, 0.4])


def walks(paths, removed=None):
    """The chance of a sale by following a long walk's shares step by step."""
    nexts = defaultdict(Counter)
    for path, sold in paths:
        for a, b in zip(["start", *path], [*path, "sale" if sold else "end"]):
            nexts[a][b] += 1
    at, done = {"start": 1.0}, 0.0
    for _ in range(2000):
        after = defaultdict(float)
        for a, chance in at.items():
            for b, n in nexts[a].items():
                after[b] += chance * n / nexts[a].total()
        done += after.pop("sale", 0)
        after.pop("end", 0)
        after.pop(removed, 0)
        at = after
    return done


def test_attribution_matches_walks(spark):
    rng = random.Random(3)
    events, paths, direct = [], [], 0
    for user in range(60):
        path = []
        for hour in range(rng.randint(1, 9)):
            b = rng.choice(["pv", "pv", "pv", "fav", "cart", "buy"])
            events.append((hour, f"u{user}", "hot", "c", b, 1.0))
            if b != "buy":
                path.append(b)
                continue
            if path:
                paths.append((path, True))
            direct += not path
            path = []
        if path:
            paths.append((path, False))
    got = {r.behavior: r for r in journeys.purchase_attribution(clean(spark, events + events[:0])).collect()}
    whole = walks(paths)
    effects = {b: 1 - walks(paths, b) / whole for b in ("pv", "fav", "cart")}
    sold = sum(s for _, s in paths)
    for b, effect in effects.items():
        assert got[b].removal_effect == pytest.approx(effect, abs=1e-9)
        assert got[b].purchases == pytest.approx(sold * effect / sum(effects.values()))
    assert got["none"].removal_effect is None and got["none"].purchases == direct
    assert sum(r.purchases for r in got.values()) == pytest.approx(sum(e[4] == "buy" for e in events))


def test_attribution_of_repeats_and_without_sales(spark):
    events = [(0, "a", "i", "c", "pv", 1.0)] * 3 + [(0, "a", "i", "c", "buy", 1.0)] * 2
    got = {r.behavior: r.purchases for r in journeys.purchase_attribution(clean(spark, events)).collect()}
    assert got == {"pv": 1.0, "fav": 0.0, "cart": 0.0, "none": 1.0}
    for events in ([], [(0, "a", "i", "c", "pv", 1.0)]):
        rows = journeys.purchase_attribution(clean(spark, events)).collect()
        assert sorted(tuple(r) for r in rows) == [("cart", None, 0.0), ("fav", None, 0.0), ("none", None, 0.0), ("pv", None, 0.0)]


def test_last_seen_price(spark):
    nan = float("nan")
    events = [(0, "a", "i", "c", "pv", 10.0), (1, "a", "i", "d", "pv", 9.0), (1, "a", "i", "d", "pv", 8.0), (2, "a", "i", "c", "pv", nan)]
    events += [(1, "a", "i", "c", "buy", 7.5)] * 2 + [(3, "a", "j", "c", "buy", 5.0), (0, "a", "i", "c", "buy", nan), (9, "a", "i", "c", "pv", 1.0)]
    got = sorted(((r.buy_ts.hour, r.item_id, r.seen_price, r.price_change) for r in journeys.price_seen_before_purchase(clean(spark, events)).collect()), key=repr)
    assert got == [(0, "i", 10.0, None), (1, "i", 8.0, -0.5), (1, "i", 8.0, -0.5), (3, "j", None, None)]


def has(history, sequence):
    """Whether the categories occur in order, each at a later hour."""
    last = -1
    for category in sequence:
        last = min((h for h, c in history if c == category and h > last), default=None)
        if last is None:
            return False
    return True


def test_sequences_match_brute_force(spark):
    rng = random.Random(5)
    events = [(rng.randrange(6), f"u{rng.randrange(30)}", "i", rng.choice("ABC"), "buy", 1.0) for _ in range(120)]
    histories = defaultdict(set)
    for hour, user, _, category, _, _ in events:
        histories[user].add((hour, category))
    least, want, longer = 0.2 * len(histories), {}, [()]
    while longer:
        candidates, longer = [s + (c,) for s in longer for c in "ABC"], []
        for s in candidates:
            n = sum(has(h, s) for h in histories.values())
            if n >= max(2, least):
                want[s] = n
                longer.append(s)
    log = clean(spark, events + events[:20])
    got = journeys.frequent_purchase_sequences(log, 0.2).collect()
    assert {tuple(r.sequence): r.shoppers for r in got} == want and len(got) == len(want) > 10
    assert all(r.share == pytest.approx(r.shoppers / len(histories), abs=5.1e-5) for r in got)
    assert journeys.frequent_purchase_sequences(log.limit(0)).count() == 0


def test_rolling_visitors_from_batches(spark, tmp_path):
    rng = random.Random(9)
    events = [(24 * rng.choice([0, 1, 5, 9, 10, 40]) + 1, f"u{rng.randrange(300)}", "i", "c", "pv", 1.0) for _ in range(900)]
    parts = [clean(spark, events[k::3]) for k in range(3)]
    for name, part in [("a", parts[0]), ("b", parts[1]), ("b", parts[1]), ("c", parts[2])]:
        add_summaries(part, str(tmp_path / "days"), name)
    got = {r.event_date: (r.uv_7d_estimate, r.uv_28d_estimate) for r in rolling_visitors(spark, str(tmp_path / "days")).collect()}
    days = {d: START.date() + dt.timedelta(days=d) for d in {h // 24 for h, *_ in events}}
    exact = lambda d, n: len({u for h, u, *_ in events if 0 <= d - h // 24 < n})
    assert got == {date: (exact(d, 7), exact(d, 28)) for d, date in days.items()}


def test_planted_hours_are_found(spark):
    rng = random.Random(10)
    events = []
    for day in range(20):
        for hour in range(24):
            n = 0 if (day, hour) == (7, 12) else 90 if (day, hour) == (11, 3) else rng.randint(28, 32)
            events += [(24 * day + hour, "u", "i", "c", "pv", 1.0)] * n
    got = {(r.event_date.day, r.event_hour, r.measure, r.actual) for r in unusual_hours(clean(spark, events)).collect()}
    assert got == {(8, 12, "events", 0), (12, 3, "events", 90)}
