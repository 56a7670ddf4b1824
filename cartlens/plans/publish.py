"""Publishing jobs: the standard reports to files, catalog and database, and
the localized exports with their chart datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import charts as C
from cartlens.operators import reports as R
from cartlens.operators.localize import LOCALIZED_FILE_NAMES, localize_headers
from cartlens.plans.bundle import build_reports
from cartlens.sinks import catalog, files, jdbc
from cartlens.schema import DEFAULT_TOP_N


def report_folder(output: str, name: str, fmt: str) -> str:
    return f"{output.rstrip('/')}/{name}/{fmt}"


def preview(reports: dict[str, DataFrame], rows: int = 20) -> None:
    """Print a banner and the first rows of each report, cells untruncated."""
    for name, df in reports.items():
        print(f"===== {name} =====")
        df.show(rows, truncate=False)


def write_parquet_folders(reports: dict[str, DataFrame], output: str) -> None:
    for name, df in reports.items():
        files.write_parquet(df, report_folder(output, name, "parquet"))


def write_csv_folders(reports: dict[str, DataFrame], output: str) -> None:
    for name, df in reports.items():
        files.write_csv(df, report_folder(output, name, "csv"))


def publish_files(reports: dict[str, DataFrame], output: str) -> None:
    """Parquet and headed CSV folders for each report."""
    write_parquet_folders(reports, output)
    write_csv_folders(reports, output)


def publish_reports(
    spark: SparkSession,
    clean: DataFrame,
    output: str,
    top_n: int = DEFAULT_TOP_N,
    save_files: bool = True,
    save_catalog: bool = True,
    jdbc_url: str = "",
    jdbc_properties: dict[str, str] | None = None,
    show_preview: bool = True,
) -> DataFrame:
    """Build the six reports once and publish them to every enabled sink.

    Catalog tables are registered over the Parquet folders, so enabling them
    writes the Parquet files even when ``save_files`` is off. Returns one row
    per report with its row count.
    """
    reports = build_reports(clean, top_n)
    if show_preview:
        preview(reports)
    if save_files or save_catalog:
        write_parquet_folders(reports, output)
    if save_files:
        write_csv_folders(reports, output)
    if save_catalog:
        catalog.register_tables(
            spark, {n: report_folder(output, n, "parquet") for n in reports}
        )
    jdbc.write_jdbc(reports, jdbc_url, jdbc_properties or {})
    rows = [(name, df.count()) for name, df in reports.items()]
    return spark.createDataFrame(rows, "report string, row_count bigint")


def localized_reports(
    spark: SparkSession,
    clean: DataFrame,
    export_dir: str,
    chart_dir: str,
) -> DataFrame:
    """Seven reports with Chinese headers as BOM-marked CSV files, plus the six
    chart datasets as Parquet folders. Returns (file_name, row_count)."""
    reports = build_reports(
        clean,
        top_n=10,
        zero_rate=0.0,
        names=["overall", "daily", "category", "province", "hourly", "top_items", "behavior_counts"],
        extra={"behavior_counts": R.behavior_counts},
    )
    counts = reports.pop("behavior_counts")
    reports["behavior"] = counts.orderBy(*R.behavior_order()).select(
        C.behavior_label(F.col("behavior")).alias("behavior_name"), "behavior_count"
    )
    rows = []
    for name, file_name in LOCALIZED_FILE_NAMES.items():
        df = localize_headers(reports[name], name)
        files.write_named_csv(df, export_dir, file_name)
        rows.append((file_name, reports[name].count()))
    charts = {
        "chart_daily_trend": C.daily_trend(reports["daily"]),
        "chart_category_gmv": C.category_gmv(reports["category"]),
        "chart_province_top": C.province_top(reports["province"]),
        "chart_hourly": C.hourly_axis(reports["hourly"]),
        "chart_top_items": C.top_items_labels(reports["top_items"]),
        "chart_behavior_share": C.behavior_share(counts),
    }
    for name, df in charts.items():
        files.write_parquet(df, f"{chart_dir.rstrip('/')}/{name}")
    return spark.createDataFrame(rows, "file_name string, row_count bigint")
