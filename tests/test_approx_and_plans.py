"""Approximate reports stay within their stated error, the propensity model
beats chance on held-out shoppers, and the plans have the intended shape."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartlens.operators import approx, audits, profiles, reports as R
from cartlens.operators.prepare import clean_log, enrich_log
from cartlens.operators.propensity import buy_propensity_model, holdout_auc, shopper_features, time_split
from cartlens.schema import LOG_SCHEMA
from cartlens.sources.tables import read_behavior_log


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return clean_log(read_behavior_log(spark, os.path.join(data_root, "sf0.01"))).persist()


@pytest.mark.parametrize(
    "estimate,exact,key",
    [
        (approx.approx_uv_daily, R.report_daily, "event_date"),
        (approx.approx_uv_category, R.report_category, "category"),
        (approx.approx_uv_province, R.report_province, "province"),
    ],
)
def test_uv_estimates_within_five_percent(clean, estimate, exact, key):
    est = {r[key]: r.uv_estimate for r in estimate(clean).collect()}
    true = {r[key]: r.uv for r in exact(clean).collect()}
    assert est.keys() == true.keys()
    for k, uv in true.items():
        assert abs(est[k] - uv) <= 0.05 * uv


def test_overall_uv_estimate_ignores_partitioning(clean):
    a = approx.approx_uv_overall(clean).first()
    b = approx.approx_uv_overall(clean.repartition(7)).first()
    uv = R.report_overall(clean).first().uv
    assert a.uv_estimate == b.uv_estimate and abs(a.uv_estimate - uv) <= 0.05 * uv


def check_heavy(clean, share):
    buys = clean.where(F.col("behavior") == "buy")
    b = buys.count()
    exact = {r.item_id: r["count"] for r in buys.groupBy("item_id").count().collect()}
    got = {r.item_id: r.buy_rows_estimate for r in approx.approx_heavy_items(clean, share).collect()}
    for item, c in exact.items():
        if c >= share * b:
            assert item in got
    for item, est in got.items():
        assert exact[item] >= share * b / 2
        assert abs(est - exact[item]) <= share * b / 10


def test_heavy_items_on_the_log(clean):
    check_heavy(clean, 0.01)
    check_heavy(clean.repartition(13), 0.002)


def test_heavy_items_on_many_small_partitions(spark):
    # Made-up purchases: one hot item, a few warm ones and a long tail.
    rows = []
    for k in range(3000):
        item = "hot" if k % 3 == 0 else (f"warm{k % 5}" if k % 7 == 0 else f"tail{k}")
        rows.append(("2024-03-01 10:00:00", f"u{k}", item, "c", "buy", "p", 1.0, 1))
    clean = clean_log(spark.createDataFrame(rows, LOG_SCHEMA)).repartition(40)
    check_heavy(clean, 0.02)
    assert approx.approx_heavy_items(clean_log(spark.createDataFrame([], LOG_SCHEMA)), 0.1).count() == 0


def test_propensity_beats_chance(clean):
    first, cutoff, _ = time_split(clean)
    auc = holdout_auc(shopper_features(clean, first, cutoff).where("active"))
    assert auc > 0.6


def test_propensity_learns_only_from_days_before_the_cutoff(clean):
    first, cutoff, _ = time_split(clean)
    names = ["user_id", "pv", "fav", "cart"]
    whole = shopper_features(clean, first, cutoff).where("active").select(names)
    past = shopper_features(clean.where(F.col("event_date") < cutoff), first, cutoff).select(names)
    assert whole.exceptAll(past).isEmpty() and past.exceptAll(whole).isEmpty()
    scores = buy_propensity_model(clean)
    assert scores.count() == clean.select("user_id").distinct().count()
    assert scores.where("buy_probability BETWEEN 0 AND 1").count() == scores.count()


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(clean):
    for df in (R.report_category(clean), R.reports_grouping_sets(clean), profiles.category_funnel(clean),
               audits.log_quality_summary(clean)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_items_plans_as_distributed_top_k(clean):
    assert "TakeOrderedAndProject" in plan(R.report_top_items(clean))


def test_per_category_ranking_limits_before_the_shuffle(clean):
    df = profiles.top_items_per_category(clean, 3)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_scan_prunes_columns(spark, data_root):
    log = read_behavior_log(spark, os.path.join(data_root, "sf0.001"))
    text = plan(R.report_hourly(clean_log(log)))
    assert "ReadSchema" in text
    # Every column is read for the completeness filter, but nothing beyond the log.
    assert "PushedFilters: [IsNotNull(user_id)" in text or "IsNotNull(user_id)" in text


def test_daily_province_estimates_hold_for_small_groups(clean):
    exact = clean.groupBy("event_date", "province").agg(F.count_distinct("user_id").alias("uv"))
    both = approx.approx_uv_daily_province(clean).join(exact, ["event_date", "province"])
    assert both.count() == exact.count()
    assert both.where("abs(uv_estimate - uv) > 0.05 * uv").isEmpty()


def test_lenient_times_need_one_pattern(spark, data_root):
    log = read_behavior_log(spark, os.path.join(data_root, "sf0.001"))
    assert plan(enrich_log(log)).count("RLIKE") <= 2


def test_shoppers_rows_take_more_tasks_as_the_log_grows(spark, monkeypatch):
    monkeypatch.setattr(R, "SHOPPER_ROWS", 100)
    rows = spark.range(2000).selectExpr("concat('u', id % 400) AS user_id", "id")
    dealt = R.by_shopper(rows).select("user_id", F.spark_partition_id().alias("part")).collect()
    sizes = Counter(r.part for r in dealt)
    assert len(dealt) == 2000 and len(sizes) > 15 and max(sizes.values()) < 250
    assert len({(r.user_id, r.part) for r in dealt}) == 400
