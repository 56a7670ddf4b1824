"""Jobs over stored and landed data: what they leave behind and what they return."""

import os
from collections import Counter

from pyspark.sql import functions as F
from cartlens.operators.prepare import clean_log
from cartlens.plans import queries as Q
from cartlens.plans.storage import read_clean_table, store_clean_log
from cartlens.schema import LOG_SCHEMA
from cartlens.sources.landed import delivered_records, first_deliveries
from cartlens.sources.tables import read_behavior_log, read_csv_by_header, read_landing_files, read_log_lines


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_store_replaces_only_its_dates(spark, data_root, tmp_path):
    clean = clean_log(read_behavior_log(spark, os.path.join(data_root, "sf0.001"))).where("NOT isnan(price)")
    path = str(tmp_path / "log")
    early, late = clean.where("day(event_date) <= 10"), clean.where("day(event_date) > 10")
    store_clean_log(spark, early, path)
    store_clean_log(spark, late, path)
    assert same(read_clean_table(spark, path), clean)
    got = store_clean_log(spark, late, path)  # again: nothing changes
    assert same(read_clean_table(spark, path), clean)
    want = late.groupBy("event_date").agg(F.count("*").alias("n"), F.count_if(F.col("behavior") == "buy").alias("b"))
    assert [tuple(r) for r in got.collect()] == sorted(tuple(r) for r in want.collect())


def test_store_of_an_empty_log(spark, tmp_path):
    empty = clean_log(spark.createDataFrame([], LOG_SCHEMA))
    assert store_clean_log(spark, empty, str(tmp_path / "log")).collect() == []


def test_csv_folder_with_different_headers(spark, tmp_path):
    folder = tmp_path / "a folder"
    folder.mkdir()
    (folder / "a.csv").write_text("user_id,behavior,category,price\nu1,pv,Books,1.5\nu2,buy,Toys,2\n")
    (folder / "b.csv").write_text('category,"user_id",behavior\nGarden,u3,cart\n')
    rows = read_csv_by_header(spark, str(folder)).select("user_id", "behavior", "category", "price").collect()
    assert sorted(map(tuple, rows)) == [("u1", "pv", "Books", 1.5), ("u2", "buy", "Toys", 2.0), ("u3", "cart", "Garden", None)]


def test_arrivals_count_every_accepted_record(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = {}
    for r in read_landing_files(spark, data_dir).orderBy("batch_id").collect():
        first.setdefault(r.file_name, r.landed_at.date())
    accepted = Q.ingest_landed_csv(spark, data_dir).select("file_name", "event_date").collect()
    want = Counter((r.event_date, (first[r.file_name] - r.event_date).days) for r in accepted)
    got = Q.arrival_completeness(spark, data_dir).collect()
    assert {(r.event_date, r.delay_days): r.records for r in got} == want
    last = {r.event_date: r.landed_share for r in got}
    assert set(last.values()) == {1.0}


def test_a_batch_reads_only_its_range_of_files(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    batch = first_deliveries(read_landing_files(spark, data_dir)).orderBy("batch_id").limit(3)
    records = delivered_records(read_log_lines(spark, data_dir), batch)
    assert "GreaterThanOrEqual(file_name" in records._jdf.queryExecution().executedPlan().toString()
    assert records.select("file_name").distinct().count() <= 3
    assert delivered_records(read_log_lines(spark, data_dir), batch.limit(0)).isEmpty()


def test_lines_of_few_deliveries_are_parsed_by_several_tasks(spark):
    made_up = [("a.csv", n, "event_time,user_id\r" if n == 1 else f"2024-03-01 10:00:00,u{n}\r") for n in range(1, 101)]
    lines = spark.createDataFrame(made_up, "file_name string, line_no bigint, line string").coalesce(1)
    files = spark.createDataFrame([("a.csv", 1)], "file_name string, batch_id bigint")
    coalescing = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalescing, "false")  # it would put so few lines together again
    try:
        rows = delivered_records(lines, files).select("user_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset(coalescing)
    assert sorted(r.user_id for r in rows) == sorted(f"u{n}" for n in range(2, 101))
    assert len({r.task for r in rows}) > 1
