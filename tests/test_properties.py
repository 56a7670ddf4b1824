"""Properties: exact half-up ratios, strict time parsing against Python's own
parser, and reports that do not depend on partitioning."""

import datetime as dt
import os
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.functions import timeparse as tp
from cartlens.functions.labels import percent_label
from cartlens.functions.measures import ratio_half_up
from cartlens.operators import profiles, reports as R
from cartlens.operators.prepare import clean_log
from cartlens.sources.tables import read_behavior_log


def half_up(n: int, d: int, places: int) -> float:
    q = Fraction(abs(n), d) * 10**places
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    return (whole if n >= 0 else -whole) / 10**places


pairs = st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**12)), min_size=1, max_size=200)


@settings(max_examples=20, deadline=None)
@given(pairs)
def test_ratio_is_exact_half_up(spark, values):
    df = spark.createDataFrame(values, "n long, d long")
    got = df.select(ratio_half_up(df.n, df.d, 4).alias("r")).collect()
    assert [r.r for r in got] == [half_up(n, d, 4) for n, d in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=100))
def test_percent_label(spark, values):
    values = [(min(c, t), t) for c, t in values]
    df = spark.createDataFrame(values, "c long, t long")
    got = [r.s for r in df.select(percent_label(df.c, df.t).alias("s")).collect()]
    assert got == [f"{half_up(100 * c, t, 1):.1f}%" for c, t in values]


texts = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
        st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    ),
    st.text(alphabet="0123456789-: T/.", min_size=0, max_size=22),
)


def python_strict(t: str):
    if len(t) != 19 or t[4] != "-" or t[7] != "-" or t[10] != " " or t[13] != ":" or t[16] != ":":
        return None
    if not all(t[i].isdigit() and t[i].isascii() for i in (0, 1, 2, 3, 5, 6, 8, 9, 11, 12, 14, 15, 17, 18)):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@settings(max_examples=20, deadline=None)
@given(st.lists(texts, min_size=1, max_size=200))
def test_strict_parse_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.ts for r in df.select(tp.strict_timestamp("t").alias("ts")).collect()]
    assert got == [python_strict(v) for v in values]


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return clean_log(read_behavior_log(spark, os.path.join(data_root, "sf0.01")))


@pytest.mark.parametrize(
    "build",
    [R.report_overall, R.report_daily, R.report_category, R.report_province, R.report_top_items,
     R.reports_grouping_sets, profiles.top_items_per_category],
    ids=lambda f: f.__name__,
)
def test_partitioning_changes_nothing(clean, build):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    base = rows(build(clean))
    assert rows(build(clean.repartition(1))) == base
    assert rows(build(clean.repartition(13, "user_id"))) == base
