"""The report bundle: the six standard reports built from one cleaned log.

Overall, daily, category, province and hourly come from one combined aggregate
over the log, which counts the rows first, and top items from one pass over its
purchases, so the log is never cached whole. The combined grains and the top items are
each written once, as a single ordered Parquet file, to a fresh folder under
the shared checkpoint folder and read back: every later reader (preview,
files, catalog, database) sees the same rows in the same order, ties at the
top-N cut included, lineage back to the log is cut, and a lost executor cannot
change a report that was already built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators import reports as R
from cartlens.runtime import work_dir
from cartlens.schema import DEFAULT_TOP_N, STANDARD_REPORTS


def build_reports(
    clean: DataFrame,
    top_n: int = DEFAULT_TOP_N,
    names: list[str] | None = None,
    zero_rate: float | None = None,
    extra: dict | None = None,
    stored: bool = True,
) -> dict[str, DataFrame]:
    """Build the named reports (default: the six standard ones), each fixed once built.

    ``extra`` maps further report names to functions of the cleaned log; they
    are built and written the same way. Without ``stored`` nothing is written: the
    reports are cached in the session instead.
    """
    R.check_top_n(top_n)
    spark = clean.sparkSession
    wanted = names or STANDARD_REPORTS
    folder = work_dir(spark, "reports") if stored else None

    def fixed(report: DataFrame, name: str) -> DataFrame:
        return materialize(report, f"{folder}/{name}") if stored else report.persist()

    from_grains = {
        "overall": lambda g: R.overall_from_grains(g, zero_rate=zero_rate),
        "daily": R.daily_from_grains,
        "category": R.category_from_grains,
        "province": R.province_from_grains,
        "hourly": R.hourly_from_grains,
    }
    out = {}
    if any(n in from_grains for n in wanted):
        grains = fixed(R.reports_grouping_sets(clean), "grains")
        # Derived reports are small deterministic functions of the written
        # grains, so every reader derives the same rows without another write.
        for n in wanted:
            if n in from_grains:
                out[n] = from_grains[n](grains)
    for n in wanted:
        if n == "top_items":
            out[n] = fixed(R.report_top_items(clean, top_n), n)
        elif n in (extra or {}):
            out[n] = fixed(extra[n](clean), n)
    return {n: out[n] for n in wanted}


def materialize(report: DataFrame, path: str) -> DataFrame:
    """Write a (small, ordered) report once as one Parquet file and read it back.

    Coalescing to one partition keeps the sorted order; the read-back has the
    same rows in the same order for every consumer.
    """
    report.coalesce(1).write.mode("errorifexists").parquet(path)
    return report.sparkSession.read.parquet(path)


def gmv_total(df: DataFrame):
    """Sum of a report's gmv values, exact, rounded half-up to 2 places."""
    return F.round(F.sum(F.col("gmv").cast("decimal(38,2)")), 2).cast("double")


def bundle_summary(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per report: report, row_count, gmv_total."""
    parts = [
        df.agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("row_count"),
            gmv_total(df).alias("gmv_total"),
        )
        for name, df in reports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_bundle(clean: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Build the six standard reports once and summarise them."""
    return bundle_summary(build_reports(clean, top_n))
