"""Landed CSV files: field splitting, header binding, validation, resumable
ingest and manifest reconciliation, on small made-up deliveries."""

import datetime as dt

import pytest

from cartlens.plans import ingest as I
from cartlens.sources import landed
from cartlens.sources.manifest import reconcile_deliveries

H = "event_time,user_id,item_id,category,behavior,province,price,quantity"

# Made up for the test: file a has quoting, CR endings, a short and a long
# record, an empty line and junk; file b has a byte-order mark and columns in
# another order plus an extra column; file c is delivered twice; file d never landed.
FILES = {
    "a.csv": [
        H + "\r",
        '2024-03-01 10:00:00,u1,i1,"Bags, Cases",buy,北京,12.50,2\r',
        '2024-03-01 11:00:00,u2,i2,"Sports ""Pro"" Gear",pv,上海, 12.50 ,x\r',
        "2024-03-01 12:00:00,u3,i3,Books,pv\r",
        "2024-03-01 13:00:00,u4,i4,Books,cart,广东,1e1,3,extra,more\r",
        "",
        "not-a-time,u5,i5,Books,pv,广东,1,1",
        "2024-03-01 14:00:00,,i6,Books,pv,广东,NaN,1",
    ],
    "b.csv": [
        "﻿user_id,event_time,behavior,item_id,category,province,quantity,price,channel",
        "u9,2024-03-02 09:00:00,buy,i9,Toys,四川,3,¥12.50,app",
        "u9,2024-03-02 10:00:00,buy,i9,Toys,四川,+2,7.25,web",
    ],
    "c.csv": [H, "2024-03-03 08:00:00,u1,i1,Books,buy,北京,2.00,1"],
}
MANIFEST = [
    (10, "a.csv", "col-1", dt.datetime(2024, 3, 5, 1), 7),
    (20, "b.csv", "col-2", dt.datetime(2024, 3, 5, 2), 2),
    (30, "c.csv", "col-1", dt.datetime(2024, 3, 5, 3), None),
    (40, "c.csv", "col-1", dt.datetime(2024, 3, 6, 3), 1),
    (50, "d.csv", "col-3", dt.datetime(2024, 3, 6, 4), 5),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f, n, text) for f, ls in FILES.items() for n, text in enumerate(ls, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.fixture(scope="module")
def manifest(spark):
    return spark.createDataFrame(
        MANIFEST, "batch_id bigint, file_name string, collector string, landed_at timestamp_ntz, declared_rows bigint"
    )


def by_key(df):
    return {(r.file_name, r.line_no): r for r in df.collect()}


def test_fixed_scan_binds_by_position(lines):
    got = by_key(landed.scan_csv_fixed(lines))
    assert len(got) == 9
    a2 = got[("a.csv", 2)]
    assert (a2.category, a2.price, a2.quantity) == ("Bags, Cases", 12.5, 2)
    a3 = got[("a.csv", 3)]
    assert (a3.category, a3.province, a3.price, a3.quantity) == ('Sports "Pro" Gear', "上海", 12.5, None)
    a4 = got[("a.csv", 4)]
    assert (a4.behavior, a4.province, a4.price, a4.quantity) == ("pv", None, None, None)
    assert got[("a.csv", 5)].price == 10.0 and got[("a.csv", 5)].quantity == 3
    assert got[("a.csv", 8)].price != got[("a.csv", 8)].price  # NaN
    b2 = got[("b.csv", 2)]
    assert (b2.event_time, b2.user_id) == ("u9", "2024-03-02 09:00:00")


def test_header_scan_binds_by_name(lines):
    got = by_key(landed.scan_csv_by_header(lines))
    b2 = got[("b.csv", 2)]
    assert (b2.event_time, b2.user_id, b2.item_id, b2.category, b2.behavior) == (
        "2024-03-02 09:00:00", "u9", "i9", "Toys", "buy")
    assert (b2.price, b2.quantity) == (None, 3)
    b3 = got[("b.csv", 3)]
    assert (b3.price, b3.quantity) == (7.25, 2)
    assert got[("a.csv", 2)].category == "Bags, Cases"


def test_ingest_is_exactly_once_and_resumable(spark, lines, manifest, tmp_path):
    root = str(tmp_path / "ingest")
    accepted = I.ingest_landed_csv(spark, lines, manifest, root)
    keys = sorted((r.file_name, r.line_no) for r in accepted.collect())
    assert keys == [("a.csv", 2), ("a.csv", 3), ("a.csv", 5), ("b.csv", 2), ("b.csv", 3), ("c.csv", 2)]
    quarantine = {(r.file_name, r.line_no): r.reason for r in I.read_quarantine(spark, I.IngestPaths(root)).collect()}
    assert quarantine == {
        ("a.csv", 4): "missing_province",
        ("a.csv", 7): "bad_event_time",
        ("a.csv", 8): "missing_user_id",
    }
    # A rerun applies nothing twice.
    again = I.ingest_landed_csv(spark, lines, manifest, root)
    assert sorted((r.file_name, r.line_no) for r in again.collect()) == keys
    # Price text with a currency sign is not a plain decimal: NULL, so the buy has no amount.
    row = {(r.file_name, r.line_no): r for r in again.collect()}[("b.csv", 2)]
    assert row.price is None and row.pay_amount is None


def test_interrupted_batch_is_rewritten_not_duplicated(spark, lines, manifest, tmp_path):
    root = str(tmp_path / "ingest")
    paths = I.IngestPaths(root)
    pending = I.pending_deliveries(spark, manifest, paths)
    # Simulate a stop after the data was written but before progress was recorded:
    # write the batch, then drop its progress by rewriting the batch from scratch.
    I.apply_deliveries(spark, lines, pending, paths, key=10)
    I.apply_deliveries(spark, lines, I.pending_deliveries(spark, manifest, paths, key=10), paths, key=10)
    assert I.read_accepted(spark, paths).count() == 6


def test_reconcile(manifest, lines):
    got = {r.file_name: r for r in reconcile_deliveries(manifest, lines).collect()}
    assert (got["a.csv"].actual_rows, got["a.csv"].status) == (7, "ok")
    assert (got["c.csv"].deliveries, got["c.csv"].declared_rows, got["c.csv"].status) == (2, None, "unknown")
    assert got["d.csv"].status == "missing" and got["d.csv"].actual_rows is None
    assert got["b.csv"].status == "ok"


def test_every_delivered_line_is_accepted_or_quarantined_once(spark, tmp_path):
    from cartlens.plans.ingest import IngestPaths, ingest_landed_csv, read_quarantine

    names = "event_time,user_id,item_id,category,behavior,province,price,quantity"
    row = "2024-03-01 10:00:00,u1,i1,Books,buy,P,1.50,2"
    long = "x" * 300_000 + '""' * 50_000
    # made-up files: one without a header line, one with quoted names, one with a long quoted field
    lines = [
        ("a", 2, row),
        ("b", 1, ",".join(f'"{c}"' for c in reversed(names.split(",")))),
        ("b", 2, ",".join(reversed(row.split(",")))),
        ("c", 1, names),
        ("c", 2, row.replace("Books", f'"{long}"')),
        ("c", 3, "short"),
    ]
    lines = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    files = [(k, f, "c1", None, 1) for k, f in enumerate("abc")]
    schema = "batch_id long, file_name string, collector string, landed_at timestamp, declared_rows long"
    root = str(tmp_path / "landed")
    accepted = ingest_landed_csv(spark, lines, spark.createDataFrame(files, schema), root).collect()
    rejected = read_quarantine(spark, IngestPaths(root)).collect()
    assert {(r.file_name, r.line_no, r.pay_amount) for r in accepted} == {("b", 2, 3.0), ("c", 2, 3.0)}
    assert max(len(r.category) for r in accepted) == 350_000
    assert {(r.file_name, r.line_no) for r in rejected} == {("a", 2), ("c", 3)}
