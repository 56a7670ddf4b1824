"""Edge cases of cleaning and reporting, on small rows built by each test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartlens.functions import timeparse as tp
from cartlens.operators import charts, prepare, shoppers, reports as R
from cartlens.schema import LOG_SCHEMA


def log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def row(t="2024-03-01 10:00:00", u="u1", i="i1", c="c", b="pv", p="P", price=1.0, q=1):
    return (t, u, i, c, b, p, price, q)


def test_empty_log(spark):
    clean = prepare.clean_log(log(spark, []))
    assert [tuple(r) for r in R.report_overall(clean).collect()] == [(0, 0, 0, 0, None, None, None)]
    for f in (R.report_daily, R.report_category, R.report_province, R.report_hourly,
              R.report_top_items, R.report_behavior):
        assert f(clean).count() == 0
    assert charts.chart_hourly(clean).count() == 24
    gs = R.reports_grouping_sets(clean).collect()
    assert [(r.grain, r.events, r.uv, r.gmv) for r in gs] == [("overall", 0, 0, None)]


def test_buys_without_views(spark):
    clean = prepare.clean_log(log(spark, [row(b="buy", price=2.0, q=3)]))
    assert R.report_overall(clean).first().buy_conversion_rate is None
    assert R.report_overall(clean, zero_rate=0.0).first().buy_conversion_rate == 0.0
    assert R.report_category(clean).first().category_conversion_rate is None


def test_views_without_buys(spark):
    clean = prepare.clean_log(log(spark, [row(), row(u="u2")]))
    o = R.report_overall(clean).first()
    assert (o.gmv, o.sales_volume) == (0.0, 0)
    assert R.report_top_items(clean).count() == 0


def test_rate_rounds_half_up(spark):
    rows = [row(b="buy")] + [row(u=f"v{i}") for i in range(32)]
    assert R.report_overall(prepare.clean_log(log(spark, rows))).first().buy_conversion_rate == 0.0313


def test_strict_and_flexible_time(spark):
    texts = ["2024-02-30 10:00:00", "2024-03-01 24:00:00", "2024-3-1 9:00:00",
             "2024-03-01T10:00:00", "2024-03-01", "2024-03-01 10:00:00.5",
             " 2024-03-01 10:00:00", "1709280000000", "01/03/2024 03:30:51",
             "2024/03/01 10:00", "2024-03-01 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", tp.strict_timestamp("t").alias("s"), tp.flexible_timestamp("t").alias("f"))
    got = {r.t: (r.s, r.f) for r in df.collect()}
    assert all(got[t][0] is None for t in texts[:-1])
    assert got["2024-03-01 10:00:00"][0] == dt.datetime(2024, 3, 1, 10)
    assert got["2024-3-1 9:00:00"][1] == dt.datetime(2024, 3, 1, 9)
    assert got["2024-03-01T10:00:00"][1] == dt.datetime(2024, 3, 1, 10)
    assert got["2024-03-01"][1] == dt.datetime(2024, 3, 1)
    assert got["2024-03-01 10:00:00.5"][1] == dt.datetime(2024, 3, 1, 10, 0, 0, 500000)
    assert got[" 2024-03-01 10:00:00"][1] == dt.datetime(2024, 3, 1, 10)
    assert got["2024/03/01 10:00"][1] == dt.datetime(2024, 3, 1, 10)
    for bad in ("2024-02-30 10:00:00", "2024-03-01 24:00:00", "1709280000000", "01/03/2024 03:30:51"):
        assert got[bad][1] is None


def test_nan_price_on_a_buy(spark):
    clean = prepare.clean_log(log(spark, [row(b="buy", price=float("nan"), q=2)]))
    r = clean.first()
    assert r.pay_amount is None
    assert R.report_overall(clean).first().gmv is None


def test_user_ids_are_exact_text(spark):
    clean = prepare.clean_log(log(spark, [row(u="007"), row(u="7"), row(u="NA")]))
    assert R.report_overall(clean).first().uv == 3


def test_empty_and_blank_categories(spark):
    clean = prepare.clean_log(log(spark, [row(c=""), row(c="  ")]))
    assert [r.category for r in clean.collect()] == ["  "]


def test_wrong_case_behaviour_counts_only_in_events_and_uv(spark):
    clean = prepare.clean_log(log(spark, [row(b="BUY", price=5.0, q=1), row(b=" buy")]))
    o = R.report_overall(clean).first()
    assert (o.total_events, o.uv, o.pv, o.buy_events, o.gmv) == (2, 1, 0, 0, 0.0)
    assert R.report_behavior(clean).count() == 0


def test_top_n_bounds(spark):
    rows = [row(i=f"i{k}", b="buy", price=float(k), q=1) for k in range(1, 6)]
    clean = prepare.clean_log(log(spark, rows))
    assert R.report_top_items(clean, 0).count() == 0
    assert R.report_top_items(clean, 50).count() == 5
    with pytest.raises(ValueError):
        R.report_top_items(clean, -1)


def test_ties_at_the_cut_go_to_the_lower_item(spark):
    rows = [row(i=f"i{k}", b="buy", price=10.0, q=1) for k in (5, 3, 9, 1, 7)]
    clean = prepare.clean_log(log(spark, rows))
    for parts in (1, 3, 7):
        got = [r.item_id for r in R.report_top_items(clean.repartition(parts), 2).collect()]
        assert got == ["i1", "i3"]


def test_top_n_is_a_prefix(spark, data_root):
    from cartlens.sources.tables import read_behavior_log

    clean = prepare.clean_log(read_behavior_log(spark, f"{data_root}/sf0.001"))
    a = [tuple(r) for r in R.report_top_items(clean, 5).collect()]
    b = [tuple(r) for r in R.report_top_items(clean, 6).collect()]
    assert b[:5] == a


def test_money_is_exact(spark):
    rows = [row(b="buy", price=0.1, q=1) for _ in range(10)] + [row(b="buy", price=0.2, q=1)]
    assert R.report_overall(prepare.clean_log(log(spark, rows))).first().gmv == 1.2


def test_measures_add_up_across_reports(spark, data_root):
    from cartlens.sources.tables import read_behavior_log

    clean = prepare.clean_log(read_behavior_log(spark, f"{data_root}/sf0.01")).persist()
    o = R.report_overall(clean).first()
    for rep in (R.report_daily(clean), R.report_hourly(clean), R.report_province(clean)):
        s = rep.agg(F.sum("pv"), F.sum("orders" if "orders" in rep.columns else "pv"), F.sum("gmv")).first()
        assert s[0] == o.pv
        assert s[2] == pytest.approx(o.gmv, abs=0.01 * rep.count())
    assert R.report_daily(clean).agg(F.max("uv")).first()[0] <= o.uv
    clean.unpersist()


def test_csv_readers_bind_by_position_and_by_name(spark, tmp_path):
    from cartlens.sources.tables import read_csv_by_header, read_csv_fixed

    # Made up for the test: a file whose header puts user_id first.
    path = tmp_path / "reordered.csv"
    path.write_text(
        "user_id,event_time,item_id,category,behavior,province,quantity,price\n"
        "u1,2024-03-01 10:00:00,i1,Books,buy,北京,2,abc\n"
        "u2,2024-03-01 11:00:00,i2,Books,pv,北京,2.0,3.50\n",
        encoding="utf-8",
    )
    by_name = sorted(read_csv_by_header(spark, str(path)).collect(), key=lambda r: r.user_id)
    assert [(r.user_id, r.event_time, r.price, r.quantity) for r in by_name] == [
        ("u1", "2024-03-01 10:00:00", None, 2),
        ("u2", "2024-03-01 11:00:00", 3.5, None),
    ]
    by_position = sorted(read_csv_fixed(spark, str(path)).collect(), key=lambda r: r.event_time)
    assert [(r.event_time, r.user_id) for r in by_position] == [
        ("u1", "2024-03-01 10:00:00"),
        ("u2", "2024-03-01 11:00:00"),
    ]
    assert prepare.clean_log(read_csv_fixed(spark, str(path))).count() == 0


def test_prices_far_from_usual_ones_count_exactly(spark):
    from cartlens.operators.prepare import clean_log
    from cartlens.operators.reports import report_overall
    from cartlens.schema import LOG_SCHEMA

    row = lambda price, n: ("2024-03-01 10:00:00", "u", "i", "c", "buy", "p", price, n)
    gmv = lambda rows: report_overall(clean_log(spark.createDataFrame(rows, LOG_SCHEMA))).first().gmv
    assert gmv([row(1e14, 1), row(1.0, 1)]) == 1e14 + 1
    assert gmv([row(0.0000004, 30_000)]) == 0.01


def test_quality_summary_of_an_empty_log_has_all_columns(spark):
    from cartlens.operators.audits import log_quality_summary
    from cartlens.schema import LOG_COLUMNS, LOG_SCHEMA

    rows = log_quality_summary(spark.createDataFrame([], LOG_SCHEMA)).collect()
    assert [r.column_name for r in rows] == LOG_COLUMNS and {r.total_rows for r in rows} == {0}


def test_flexible_times_end_with_the_text(spark):
    from cartlens.functions.timeparse import flexible_timestamp

    rows = spark.createDataFrame([("2024-03-01 10:00\n",), ("2024/3/1",)], "t string")
    assert [r[0] is None for r in rows.select(flexible_timestamp("t")).collect()] == [True, False]


def test_small_groups_have_exact_estimates(spark):
    from cartlens.operators.approx import uv_estimate

    users = spark.range(60_000).selectExpr("id % 5000 AS g", "cast(id AS string) AS user_id")
    assert {r.n for r in users.groupBy("g").agg(uv_estimate().alias("n")).collect()} == {12.0}


def test_very_large_prices(spark):
    rows = [row(b="buy", price=1e18), row(b="buy", price=1.0), row(b="cart", price=1e21, i="i2"), row(u="u2", b="buy", price=2.345)]
    clean = prepare.clean_log(log(spark, rows))
    assert R.report_overall(clean).first().gmv == 1e18 + 3.35
    assert {r.user_id: r.gmv for r in shoppers.sessionize_log(clean).collect()} == {"u1": 1e18 + 1.0, "u2": 2.35}
    assert shoppers.abandoned_carts(clean).first().cart_value == 1e21
