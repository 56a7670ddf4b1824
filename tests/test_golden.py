"""A hand-written log with every awkward case, read through the fixed-schema
CSV reader, checked against expected reports including their row order."""

import datetime as dt

import pytest

from cartlens.operators import charts, reports as R
from cartlens.operators.prepare import clean_log
from cartlens.sources.tables import read_csv_fixed

# Made up for the test: a duplicate row, a midnight boundary, an unknown code, a
# missing price, a bad quantity, an item in two categories, categories without
# views, ties, and three incomplete rows at the end.
GOLDEN_CSV = """event_time,user_id,item_id,category,behavior,province,price,quantity
2024-03-01 09:00:00,u1,i1,图书,pv,北京,10.50,1
2024-03-01 09:05:00,u1,i1,图书,cart,北京,10.50,2
2024-03-01 09:10:00,u1,i1,图书,buy,北京,10.50,2
2024-03-01 23:59:59,u2,i1,图书,pv,上海,10.50,1
2024-03-02 00:00:00,u2,i2,数码,buy,上海,21.00,1
2024-03-02 09:30:00,u3,i1,图书,pv,广东,10.50,1
2024-03-02 09:30:00,u3,i1,图书,pv,广东,10.50,1
2024-03-02 10:00:00,u3,i3,食品,fav,广东,3.00,4
2024-03-02 10:05:00,u3,i3,食品,share,广东,3.00,1
2024-03-02 11:00:00,u4,i4,玩具,buy,四川,,3
2024-03-02 10:10:00,u1,i1,食品,buy,北京,5.00,x
not-a-time,u5,i1,图书,buy,北京,10.50,1
2024-03-02 12:00:00,,i1,图书,buy,北京,10.50,1
2024-03-02 12:00:00,u6,i1,图书,pv,,10.50,1
"""

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "log.csv"
    path.write_text(GOLDEN_CSV, encoding="utf-8")
    return clean_log(read_csv_fixed(spark, str(path))).persist()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_drops_the_incomplete_rows(golden):
    assert golden.count() == 11


def test_overall(golden):
    assert rows(R.report_overall(golden)) == [(11, 4, 4, 4, 6, 42.0, 1.0)]


def test_daily(golden):
    assert rows(R.report_daily(golden)) == [(D1, 4, 2, 2, 1, 21.0), (D2, 7, 2, 4, 3, 21.0)]


def test_category(golden):
    assert rows(R.report_category(golden)) == [
        ("图书", 4, 3, 2, 21.0, 0.5),
        ("数码", 0, 1, 1, 21.0, None),
        ("食品", 0, 2, 0, 0.0, None),
        ("玩具", 0, 1, 3, None, None),
    ]


def test_province(golden):
    assert rows(R.report_province(golden)) == [
        ("上海", 1, 1, 1, 21.0),
        ("北京", 1, 1, 2, 21.0),
        ("广东", 1, 2, 0, 0.0),
        ("四川", 1, 0, 1, None),
    ]


def test_hourly(golden):
    assert rows(R.report_hourly(golden)) == [
        (0, 0, 1, 21.0),
        (9, 3, 1, 21.0),
        (10, 0, 1, 0.0),
        (11, 0, 1, None),
        (23, 1, 0, 0.0),
    ]


def test_top_items(golden):
    assert rows(R.report_top_items(golden)) == [
        ("i1", "图书", 2, 21.0),
        ("i2", "数码", 1, 21.0),
        ("i4", "玩具", 3, None),
        ("i1", "食品", None, None),
    ]


def test_behavior(golden):
    assert rows(R.report_behavior(golden)) == [("购买", 4), ("浏览", 4), ("加购", 1), ("收藏", 1)]


def test_behavior_share(golden):
    got = rows(charts.chart_behavior_share(golden))
    assert [(r[0], r[1], r[3]) for r in got] == [
        ("购买", 4, "40.0%"),
        ("浏览", 4, "40.0%"),
        ("加购", 1, "10.0%"),
        ("收藏", 1, "10.0%"),
    ]
    assert sum(r[2] for r in got) == pytest.approx(100.0)


def test_hourly_chart_has_24_hours(golden):
    got = rows(charts.chart_hourly(golden))
    assert [r[0] for r in got] == list(range(24))
    assert got[9] == (9, 3, 1) and got[5] == (5, 0, 0)


def test_top_items_chart_labels(golden):
    got = rows(charts.chart_top_items(golden))
    assert got == [
        ("i1（食品）", None, None),
        ("i4（玩具）", None, None),
        ("i1（图书）", 21.0, "21"),
        ("i2（数码）", 21.0, "21"),
    ]


def test_grouping_sets_match_the_single_reports(golden):
    gs = R.reports_grouping_sets(golden)
    overall = gs.where("grain = 'overall'").select("events", "pv", "uv", "orders", "sales_volume", "gmv")
    assert rows(overall) == [(11, 4, 4, 4, 6, 42.0)]
    daily = gs.where("grain = 'daily'").orderBy("event_date").select("event_date", "events", "pv", "uv", "orders", "gmv")
    assert rows(daily) == rows(R.report_daily(golden))
    assert gs.where("grain = 'hourly'").count() == 5
