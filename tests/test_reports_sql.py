"""Each report computed by Spark equals the same report stated in SQL."""

import pytest

from cartlens.operators import duckdb_sql as S
from cartlens.operators import shoppers as V
from cartlens.operators.baskets import ITEMS_BOUGHT_TOGETHER_SQL
from cartlens.operators.conform import CONFORM_LOG_SQL
from cartlens.operators.journeys import PRICE_SEEN_SQL, TIME_TO_PURCHASE_SQL
from cartlens.operators.planning import EXPLAIN_GMV_CHANGE_SQL, SCORE_SHOPPERS_RFM_SQL
from cartlens.operators.unusual import UNUSUAL_HOURS_SQL
from cartlens.plans import queries as Q
from tests.sqlcheck import assert_same, duck_rows

# (query, its SQL, whether its row order is fully defined)
CASES = [
    ("parse_time_strict", S.PARSE_TIME_STRICT_SQL, False),
    ("parse_time_flexible", S.PARSE_TIME_FLEXIBLE_SQL, False),
    ("enrich_log", S.ENRICH_LOG_SQL, False),
    ("derive_date", S.DERIVE_DATE_SQL, False),
    ("derive_hour", S.DERIVE_HOUR_SQL, False),
    ("derive_pay_amount", S.DERIVE_PAY_AMOUNT_SQL, False),
    ("drop_incomplete", S.DROP_INCOMPLETE_SQL, False),
    ("clean_log", S.CLEAN_LOG_SQL, False),
    ("filter_purchases", S.FILTER_PURCHASES_SQL, False),
    ("decode_behavior", S.DECODE_BEHAVIOR_SQL, False),
    ("report_overall", S.REPORT_OVERALL_SQL, True),
    ("report_daily", S.REPORT_DAILY_SQL, True),
    ("report_category", S.REPORT_CATEGORY_SQL, True),
    ("report_province", S.REPORT_PROVINCE_SQL, True),
    ("report_hourly", S.REPORT_HOURLY_SQL, True),
    ("report_top_items", S.REPORT_TOP_ITEMS_SQL, True),
    ("report_behavior", S.REPORT_BEHAVIOR_SQL, True),
    ("report_daily_category", S.REPORT_DAILY_CATEGORY_SQL, True),
    ("report_daily_province", S.REPORT_DAILY_PROVINCE_SQL, True),
    ("report_province_category", S.REPORT_PROVINCE_CATEGORY_SQL, True),
    ("report_day_hour", S.REPORT_DAY_HOUR_SQL, True),
    ("reports_grouping_sets", S.REPORTS_GROUPING_SETS_SQL, False),
    ("chart_daily_trend", S.CHART_DAILY_TREND_SQL, True),
    ("chart_category_gmv", S.CHART_CATEGORY_GMV_SQL, True),
    ("chart_province_top", S.CHART_PROVINCE_TOP_SQL, True),
    ("chart_hourly", S.CHART_HOURLY_SQL, True),
    ("chart_top_items", S.CHART_TOP_ITEMS_SQL, True),
    ("chart_behavior_share", S.CHART_BEHAVIOR_SHARE_SQL, True),
    ("top_items_per_category", S.TOP_ITEMS_PER_CATEGORY_SQL, False),
    ("category_funnel", S.CATEGORY_FUNNEL_SQL, False),
    ("user_behavior_summary", S.USER_BEHAVIOR_SUMMARY_SQL, False),
    ("item_category_conflicts", S.ITEM_CATEGORY_CONFLICTS_SQL, False),
    ("unknown_behavior_codes", S.UNKNOWN_BEHAVIOR_CODES_SQL, True),
    ("duplicate_event_audit", S.DUPLICATE_EVENT_AUDIT_SQL, False),
    ("log_quality_summary", S.LOG_QUALITY_SUMMARY_SQL, True),
    ("report_conversion_funnel_daily", V.CONVERSION_FUNNEL_DAILY_SQL, True),
    ("report_repeat_buyers", V.REPEAT_BUYERS_SQL, False),
    ("report_price_bands", V.PRICE_BANDS_SQL, False),
    ("abandoned_carts", V.ABANDONED_CARTS_SQL, False),
    ("cohort_retention", V.COHORT_RETENTION_SQL, True),
    ("sessionize_log", V.SESSIONIZE_LOG_SQL, False),
    ("items_bought_together", ITEMS_BOUGHT_TOGETHER_SQL, False),
    ("conform_log", CONFORM_LOG_SQL, False),
    ("time_to_purchase", TIME_TO_PURCHASE_SQL, False),
    ("price_seen_before_purchase", PRICE_SEEN_SQL, False),
    ("unusual_hours", UNUSUAL_HOURS_SQL, False),
    ("explain_gmv_change", EXPLAIN_GMV_CHANGE_SQL, False),
    ("score_shoppers_rfm", SCORE_SHOPPERS_RFM_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, sql, ordered):
    import os

    data_dir = os.path.join(data_root, folder)
    got = getattr(Q, name)(spark, data_dir).collect()
    assert_same(got, duck_rows(data_dir, sql), ordered=ordered)
