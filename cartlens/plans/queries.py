"""One job per report or operator, each taking (spark, data_dir).

``data_dir`` is a folder holding the tables as ``<name>.parquet``. Each job
reads what it needs, so Catalyst prunes columns and pushes filters into the
Parquet scan, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import approx, audits, baskets, charts, conform, journeys, planning, prepare, profiles, shoppers, unusual
from cartlens.operators import reports as R
from cartlens.sources.tables import read_behavior_log


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.clean_log(read_behavior_log(spark, data_dir))


# Cleaning and derivation ----------------------------------------------------

def parse_time_strict(spark, data_dir):
    return prepare.parse_time_strict(read_behavior_log(spark, data_dir))


def parse_time_flexible(spark, data_dir):
    return prepare.parse_time_flexible(read_behavior_log(spark, data_dir))


def derive_date(spark, data_dir):
    return prepare.derive_date(read_behavior_log(spark, data_dir))


def derive_hour(spark, data_dir):
    return prepare.derive_hour(read_behavior_log(spark, data_dir))


def derive_pay_amount(spark, data_dir):
    return prepare.derive_pay_amount(read_behavior_log(spark, data_dir))


def drop_incomplete(spark, data_dir):
    return prepare.drop_incomplete(read_behavior_log(spark, data_dir))


def clean_log(spark, data_dir):
    return _clean(spark, data_dir)


def enrich_log(spark, data_dir):
    return prepare.enrich_log(read_behavior_log(spark, data_dir))


def filter_purchases(spark, data_dir):
    return prepare.filter_purchases(_clean(spark, data_dir))


def decode_behavior(spark, data_dir):
    return prepare.decode_behavior(_clean(spark, data_dir))


# Reports --------------------------------------------------------------------

def report_overall(spark, data_dir):
    return R.report_overall(_clean(spark, data_dir))


def report_daily(spark, data_dir):
    return R.report_daily(_clean(spark, data_dir))


def report_category(spark, data_dir):
    return R.report_category(_clean(spark, data_dir))


def report_province(spark, data_dir):
    return R.report_province(_clean(spark, data_dir))


def report_hourly(spark, data_dir):
    return R.report_hourly(_clean(spark, data_dir))


def report_top_items(spark, data_dir, top_n: int = 10):
    return R.report_top_items(_clean(spark, data_dir), top_n)


def report_behavior(spark, data_dir):
    return R.report_behavior(_clean(spark, data_dir))


def report_daily_category(spark, data_dir):
    return R.report_daily_category(_clean(spark, data_dir))


def report_daily_province(spark, data_dir):
    return R.report_daily_province(_clean(spark, data_dir))


def report_province_category(spark, data_dir):
    return R.report_province_category(_clean(spark, data_dir))


def report_day_hour(spark, data_dir):
    return R.report_day_hour(_clean(spark, data_dir))


def reports_grouping_sets(spark, data_dir):
    return R.reports_grouping_sets(_clean(spark, data_dir))


# Charts ---------------------------------------------------------------------

def chart_daily_trend(spark, data_dir):
    return charts.chart_daily_trend(_clean(spark, data_dir))


def chart_category_gmv(spark, data_dir):
    return charts.chart_category_gmv(_clean(spark, data_dir))


def chart_province_top(spark, data_dir):
    return charts.chart_province_top(_clean(spark, data_dir))


def chart_hourly(spark, data_dir):
    return charts.chart_hourly(_clean(spark, data_dir))


def chart_top_items(spark, data_dir):
    return charts.chart_top_items(_clean(spark, data_dir))


def chart_behavior_share(spark, data_dir):
    return charts.chart_behavior_share(_clean(spark, data_dir))


# Profiles and audits ----------------------------------------------------------

def top_items_per_category(spark, data_dir, top_n: int = 10):
    return profiles.top_items_per_category(_clean(spark, data_dir), top_n)


def category_funnel(spark, data_dir):
    return profiles.category_funnel(_clean(spark, data_dir))


def user_behavior_summary(spark, data_dir):
    return profiles.user_behavior_summary(_clean(spark, data_dir))


def item_category_conflicts(spark, data_dir):
    return audits.item_category_conflicts(_clean(spark, data_dir))


def unknown_behavior_codes(spark, data_dir):
    return audits.unknown_behavior_codes(_clean(spark, data_dir))


def duplicate_event_audit(spark, data_dir):
    return audits.duplicate_event_audit(read_behavior_log(spark, data_dir))


def log_quality_summary(spark, data_dir):
    return audits.log_quality_summary(read_behavior_log(spark, data_dir))


# Shoppers through time --------------------------------------------------------

def report_conversion_funnel_daily(spark, data_dir):
    return shoppers.conversion_funnel_daily(_clean(spark, data_dir))


def report_repeat_buyers(spark, data_dir):
    return shoppers.repeat_buyers(_clean(spark, data_dir))


def report_price_bands(spark, data_dir):
    return shoppers.price_bands(_clean(spark, data_dir))


def abandoned_carts(spark, data_dir):
    return shoppers.abandoned_carts(_clean(spark, data_dir))


def cohort_retention(spark, data_dir):
    return shoppers.cohort_retention(_clean(spark, data_dir))


def sessionize_log(spark, data_dir, gap_minutes: float = 30):
    return shoppers.sessionize_log(_clean(spark, data_dir), gap_minutes)


def items_bought_together(spark, data_dir, min_buyers: int = 2):
    return baskets.items_bought_together(_clean(spark, data_dir), min_buyers)


def time_to_purchase(spark, data_dir):
    return journeys.time_to_purchase(_clean(spark, data_dir))


def purchase_attribution(spark, data_dir):
    return journeys.purchase_attribution(_clean(spark, data_dir))


def price_seen_before_purchase(spark, data_dir):
    return journeys.price_seen_before_purchase(_clean(spark, data_dir))


def frequent_purchase_sequences(spark, data_dir, min_share: float = 0.01):
    return journeys.frequent_purchase_sequences(_clean(spark, data_dir), min_share)


def unusual_hours(spark, data_dir, threshold: float = 4.0):
    return unusual.unusual_hours(_clean(spark, data_dir), threshold)


def explain_gmv_change(spark, data_dir, end_date=None):
    return planning.explain_gmv_change(_clean(spark, data_dir), end_date)


def score_shoppers_rfm(spark, data_dir):
    return planning.score_shoppers_rfm(_clean(spark, data_dir))


def forecast_category_demand(spark, data_dir, horizon_days: int = 7):
    return planning.forecast_category_demand(_clean(spark, data_dir), horizon_days)


def conform_log(spark, data_dir):
    return conform.conform_log(read_behavior_log(spark, data_dir))


# Approximate reports ----------------------------------------------------------

def approx_uv_overall(spark, data_dir):
    return approx.approx_uv_overall(_clean(spark, data_dir))


def approx_uv_daily(spark, data_dir):
    return approx.approx_uv_daily(_clean(spark, data_dir))


def approx_uv_category(spark, data_dir):
    return approx.approx_uv_category(_clean(spark, data_dir))


def approx_uv_province(spark, data_dir):
    return approx.approx_uv_province(_clean(spark, data_dir))


def approx_uv_daily_province(spark, data_dir):
    return approx.approx_uv_daily_province(_clean(spark, data_dir))


def approx_uv_rolling(spark, data_dir, path: str | None = None):
    """Store a summary of each day, then estimate the shoppers of the last days from them."""
    from cartlens.plans.rolling import add_summaries, rolling_visitors
    from cartlens.runtime import work_dir

    path = path or work_dir(spark, "approx_uv_rolling")
    add_summaries(_clean(spark, data_dir), path, "all")
    return rolling_visitors(spark, path)


def approx_heavy_items(spark, data_dir, share: float = 0.01):
    return approx.approx_heavy_items(_clean(spark, data_dir), share)


# Landed files, storage and publishing -------------------------------------

def _landed(spark, data_dir):
    from cartlens.sources.tables import read_landing_files, read_log_lines

    return read_log_lines(spark, data_dir), read_landing_files(spark, data_dir)


def scan_csv_fixed(spark, data_dir):
    from cartlens.sources.landed import scan_csv_fixed as scan
    from cartlens.sources.tables import read_log_lines

    return scan(read_log_lines(spark, data_dir))


def scan_csv_by_header(spark, data_dir):
    from cartlens.sources.landed import scan_csv_by_header as scan
    from cartlens.sources.tables import read_log_lines

    return scan(read_log_lines(spark, data_dir))


def reconcile_deliveries(spark, data_dir):
    from cartlens.sources.manifest import reconcile_deliveries as reconcile

    lines, manifest = _landed(spark, data_dir)
    return reconcile(manifest, lines)


def arrival_completeness(spark, data_dir):
    from cartlens.operators.arrivals import arrival_completeness as arrivals

    return arrivals(*_landed(spark, data_dir))


def close_daily_sales(spark, data_dir, path: str | None = None, wait_days: int = 2):
    from cartlens.plans.ledger import close_daily_sales as close
    from cartlens.runtime import work_dir

    return close(spark, *_landed(spark, data_dir), path or work_dir(spark, "close_daily_sales"), wait_days)


def ingest_landed_csv(spark, data_dir, root: str | None = None):
    """Ingest every delivered file into a fresh table under the shared folder."""
    from cartlens.plans.ingest import ingest_landed_csv as ingest
    from cartlens.runtime import work_dir

    lines, manifest = _landed(spark, data_dir)
    return ingest(spark, lines, manifest, root or work_dir(spark, "ingest_landed_csv"))


def quarantine_rejected_lines(spark, data_dir, root: str | None = None):
    from cartlens.plans.ingest import IngestPaths, read_quarantine
    from cartlens.plans.ingest import ingest_landed_csv as ingest
    from cartlens.runtime import work_dir

    root = root or work_dir(spark, "quarantine_rejected_lines")
    lines, manifest = _landed(spark, data_dir)
    ingest(spark, lines, manifest, root)
    return read_quarantine(spark, IngestPaths(root))


def store_clean_log(spark, data_dir, path: str | None = None):
    from cartlens.plans.storage import store_clean_log as store
    from cartlens.runtime import work_dir

    return store(spark, _clean(spark, data_dir), path or work_dir(spark, "store_clean_log"))


def report_bundle(spark, data_dir, top_n: int = 10):
    from cartlens.plans.bundle import report_bundle as bundle

    return bundle(_clean(spark, data_dir), top_n)


def publish_reports(spark, data_dir, output: str | None = None, **options):
    from cartlens.plans.publish import publish_reports as publish
    from cartlens.runtime import work_dir

    return publish(spark, _clean(spark, data_dir), output or work_dir(spark, "publish_reports"), **options)


def reports_from_landed_csv(spark, data_dir, root: str | None = None):
    """Ingest the landed files, then build and publish the bundle from them."""
    from cartlens.plans.bundle import bundle_summary, build_reports
    from cartlens.plans.ingest import ingest_landed_csv as ingest
    from cartlens.plans.publish import publish_files
    from cartlens.runtime import work_dir

    root = root or work_dir(spark, "reports_from_landed_csv")
    lines, manifest = _landed(spark, data_dir)
    accepted = ingest(spark, lines, manifest, f"{root}/ingest")
    reports = build_reports(accepted)
    publish_files(reports, f"{root}/reports")
    return bundle_summary(reports)


def localized_reports(spark, data_dir, root: str | None = None):
    from cartlens.plans.publish import localized_reports as localized
    from cartlens.runtime import work_dir

    root = root or work_dir(spark, "localized_reports")
    return localized(spark, _clean(spark, data_dir), f"{root}/tables", f"{root}/charts")


def buy_propensity_model(spark, data_dir):
    from cartlens.operators.propensity import buy_propensity_model as model

    return model(_clean(spark, data_dir))
