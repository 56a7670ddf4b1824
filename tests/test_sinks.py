"""Sinks write what the reports hold, replace earlier output, and can run twice."""

import glob
import os
import uuid

import pytest
from cartlens.operators.prepare import clean_log
from cartlens.plans import publish
from cartlens.plans.bundle import build_reports
from cartlens.sinks import files
from cartlens.sources.tables import read_behavior_log

def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


REPORTS = ["overall", "daily", "category", "province", "hourly", "top_items"]


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return clean_log(read_behavior_log(spark, os.path.join(data_root, "sf0.001")))


@pytest.fixture(scope="module")
def reports(clean):
    return build_reports(clean)


def test_publish_switches(spark, clean, tmp_path):
    out = str(tmp_path)
    got = publish.publish_reports(spark, clean, out, save_files=False, save_catalog=False, show_preview=False)
    assert {r.report for r in got.collect()} == set(REPORTS)
    assert not os.path.exists(f"{out}/overall")
    publish.publish_reports(spark, clean, out, save_catalog=False, show_preview=False)
    assert os.path.exists(f"{out}/overall/csv") and os.path.exists(f"{out}/overall/parquet")


def test_empty_localized_report_keeps_its_header(spark, tmp_path):
    from cartlens.schema import LOG_SCHEMA
    from cartlens.sinks.files import write_named_csv

    empty = clean_log(spark.createDataFrame([], LOG_SCHEMA)).select("category")
    write_named_csv(empty, str(tmp_path), "empty.csv")
    assert open(tmp_path / "empty.csv", "rb").read() == b"\xef\xbb\xbfcategory\n"


def test_csv_keeps_any_finite_number(spark, tmp_path):
    values = [0.0, -0.01, 12.5, 99999999.99, 1e17, 1e18, 123456789012345678901.0, -1e20, 1.7976931348623157e308, None]
    report = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, gmv double")
    files.write_csv(report, str(tmp_path / "csv"))
    text = "".join(open(p).read() for p in glob.glob(str(tmp_path / "csv/part-*")))
    assert "E" not in text.replace("e", "E").upper().replace("GMV", "")
    back = spark.read.schema(report.schema).option("header", True).csv(str(tmp_path / "csv"))
    assert [r.gmv for r in back.orderBy("k").collect()] == values


def test_preview_prints_banner_and_whole_cells(spark, capsys):
    long = "a category name that is longer than twenty characters"
    publish.preview({"category": spark.createDataFrame([(long, 7)], "category string, pv int")})
    printed = capsys.readouterr().out
    assert "===== category =====" in printed and long in printed and "|7  |" in printed
