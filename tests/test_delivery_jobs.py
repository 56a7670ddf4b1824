"""Cart alerts, viewed purchases and category history over landed deliveries, compared
with brute force across restarts."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from cartlens.streaming.cart_alerts import cart_alerts
from cartlens.streaming.item_history import history_after, item_category_history
from cartlens.streaming.landed import daily_table, incremental_daily_refresh
from cartlens.streaming.viewed_purchases import viewed_purchases
from tests.test_streaming import H, write_deliveries

DAY = dt.timedelta(days=1)
MANIFEST = "batch_id bigint, file_name string, collector string, landed_at timestamp_ntz, declared_rows bigint"


def made_up_deliveries():
    """Made up for the test: (batch_id, file, records) whose records move on by some hours
    per delivery, with late ones, repeats, a delivery without lines and one sent twice."""
    rng = random.Random(11)
    out = [(1, "missing.csv", None)]
    for k in range(2, 14):
        now = dt.datetime(2024, 3, 1) + k * dt.timedelta(hours=11)
        records = []
        for _ in range(60):
            back = rng.randrange(12) if rng.random() < 0.85 else rng.randrange(70)
            ts = now - dt.timedelta(hours=back)
            behavior = rng.choice(["pv", "pv", "cart", "cart", "buy", "BUY"])
            records.append((ts, f"u{rng.randrange(5)}", f"i{rng.randrange(4)}", rng.choice("ABC"), behavior))
        out.append((k, f"f{k}.csv", records + records[:3]))
    return out[:8] + [(20, "f4.csv", out[3][2])] + [(b + 20, f, r) for b, f, r in out[8:]]


DELIVERIES = made_up_deliveries()


def accepted():
    """(batch_id, record) of each file's first delivery."""
    seen = set()
    for batch_id, name, records in DELIVERIES:
        if name not in seen:
            seen.add(name)
            yield batch_id, records or []


@pytest.fixture
def lines(spark):
    rows = []
    for name, records in {f: r for _, f, r in DELIVERIES if r}.items():
        texts = [f"{ts:%Y-%m-%d %H:%M:%S},{u},{i},{c},{b},P,2.50,2" for ts, u, i, c, b in records]
        rows += [(name, n, t) for n, t in enumerate([H, *texts, "bad,line"], start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def run_with_restarts(spark, job, lines, tmp_path):
    """The job's result after three runs, the first of which finds no records at all."""
    folder, root = str(tmp_path / "deliveries"), str(tmp_path / "state")
    for part in (DELIVERIES[:1], DELIVERIES[1:7], DELIVERIES[7:]):
        write_deliveries(spark, folder, part)
        stream = spark.readStream.schema(MANIFEST).option("maxFilesPerTrigger", 3).parquet(folder)
        result = job(spark, stream, lines, root)
    return [tuple(r) for r in result.collect()]


@pytest.mark.parametrize("wait", [24, 5])
def test_cart_alerts(spark, lines, tmp_path, wait):
    kept, marks, top = set(), [], None
    for batch_id, records in accepted():
        kept |= {(u, i, ts, b) for ts, u, i, _, b in records if top is None or ts >= top - DAY}
        top = max([r[0] for r in records] + ([top] if top else []), default=None)
        if top:
            marks.append((batch_id, top - DAY))
    want = set()
    for u, i, ts, b in kept:
        due = ts + dt.timedelta(hours=wait)
        stopped = any(
            (u, i) == (v, j) and t < due and (c == "buy" and t >= ts or c == "cart" and t > ts) for v, j, t, c in kept
        )
        raised = [batch_id for batch_id, mark in marks if mark >= due]
        if b == "cart" and not stopped and raised:
            want.add((u, i, ts, raised[0]))
    job = lambda *a: cart_alerts(*a, wait_hours=wait)
    got = run_with_restarts(spark, job, lines, tmp_path)
    assert len(got) == len(want) > 5 and set(got) == want


def category_periods_by_hand(upto=None):
    days = defaultdict(Counter)
    for batch_id, records in accepted():
        for ts, _, i, c, _ in records if upto is None or batch_id <= upto else []:
            days[i, ts.date()][c] += 1
    want = []
    for item in sorted({i for i, _ in days}):
        periods = []
        for day in sorted(d for i, d in days if i == item):
            counts = days[item, day]
            category = min(counts, key=lambda c: (-counts[c], c))
            if not periods or periods[-1][0] != category:
                periods.append((category, day))
        ends = [start - DAY for _, start in periods[1:]] + [None]
        want += [(item, c, start, end) for (c, start), end in zip(periods, ends)]
    return want


def test_category_history(spark, lines, tmp_path):
    want = category_periods_by_hand()
    got = run_with_restarts(spark, item_category_history, lines, tmp_path)
    assert sorted(got, key=lambda r: (r[0], r[2])) == want and len(want) > 8
    # each delivery's own corrections are kept, though a micro-batch holds three deliveries
    for batch_id, _ in accepted():
        after = history_after(spark, str(tmp_path / "state"), batch_id).collect()
        assert sorted(map(tuple, after), key=lambda r: (r[0], r[2])) == category_periods_by_hand(batch_id)


def test_daily_table_after_each_delivery(spark, lines, tmp_path):
    got = run_with_restarts(spark, incremental_daily_refresh, lines, tmp_path)
    days = defaultdict(list)
    for batch_id, records in accepted():
        for ts, u, _, _, b in records:
            days[ts.date()].append((u, b))
        want = []
        for day, found in sorted(days.items()):
            orders = sum(b == "buy" for _, b in found)
            want.append((day, len(found), sum(b == "pv" for _, b in found), len({u for u, _ in found}), orders, 5.0 * orders))
        after = daily_table(spark, str(tmp_path / "state"), after=batch_id)
        assert [tuple(r) for r in after.collect()] == want
    assert got == want


def test_viewed_purchases(spark, lines, tmp_path):
    records, late, top = [], [], None
    for _, new in accepted():
        for ts, u, i, _, b in new:
            (late if top and ts < top - 3 * DAY else records).append((ts, u, i, b))
        top = max([r[0] for r in new] + ([top] if top else []), default=None)
    assert records and not late
    views, buys = ([r for r in records if r[3] == b] for b in ("pv", "buy"))
    want = Counter(
        (u, i, v, b, 5.0) for v, u, i, _ in views for b, w, j, _ in buys if (u, i) == (w, j) and b - DAY <= v <= b
    )
    got = run_with_restarts(spark, viewed_purchases, lines, tmp_path)
    assert Counter(got) == want and max(want.values()) > 1
