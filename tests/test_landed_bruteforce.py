"""The landed-line scans and ingest agree with an independent line-by-line
parse in plain Python over the whole sf0.01 landed tables."""

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from cartlens.plans import ingest as I
from cartlens.sources import landed
from cartlens.sources.tables import read_landing_files, read_log_lines

COLS = ["event_time", "user_id", "item_id", "category", "behavior", "province", "price", "quantity"]
DEC = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
INT = re.compile(r"^[+-]?\d+$")
STRICT = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def price(v, allow_nan):
    if v is None:
        return None
    if allow_nan and v.strip() == "NaN":
        return "nan"
    return float(v) if DEC.match(v) else None


def quantity(v):
    if v is None or not INT.match(v):
        return None
    n = int(v)
    return n if -(2**31) <= n < 2**31 else None


def fields(text):
    out = next(csv.reader([text], quotechar='"', doublequote=True))
    return [f if f != "" else None for f in out]


def lines_by_file(path):
    t = pq.read_table(path).to_pylist()
    files = {}
    for r in t:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    return {f: sorted(v) for f, v in files.items()}


def expected(files, by_header, allow_nan=True):
    out = {}
    for f, ls in files.items():
        header = None
        for n, line in ls:
            text = line[:-1] if line.endswith("\r") else line
            if n == 1:
                names = text.lstrip("﻿").split(",")
                header = {c: (names.index(c) if c in names else None) for c in COLS}
                continue
            if text == "":
                continue
            vals = fields(text)
            pos = header if by_header else {c: i for i, c in enumerate(COLS)}
            rec = {c: (vals[pos[c]] if pos[c] is not None and pos[c] < len(vals) else None) for c in COLS}
            rec["price"] = price(rec["price"], allow_nan)
            rec["quantity"] = quantity(rec["quantity"])
            out[(f, n)] = (rec, text)
    return out


def norm(v):
    if isinstance(v, float) and v != v:
        return "nan"
    return v


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("by_header", [False, True])
def test_scans_match_python_csv(spark, data_dir, by_header):
    files = lines_by_file(os.path.join(data_dir, "log_lines.parquet"))
    want = expected(files, by_header)
    scan = landed.scan_csv_by_header if by_header else landed.scan_csv_fixed
    got = {(r.file_name, r.line_no): r for r in scan(read_log_lines(spark, data_dir)).collect()}
    assert got.keys() == want.keys()
    for k, (rec, _) in want.items():
        row = got[k]
        assert [norm(row[c]) for c in COLS] == [rec[c] for c in COLS], k


def test_ingest_splits_every_record_once(spark, data_dir, tmp_path):
    files = lines_by_file(os.path.join(data_dir, "log_lines.parquet"))
    manifest = pq.read_table(os.path.join(data_dir, "landing_files.parquet")).to_pylist()
    delivered = {r["file_name"] for r in manifest}
    want = {k: v for k, v in expected(files, True, allow_nan=False).items() if k[0] in delivered}

    def reason(rec):
        t = rec["event_time"]
        ok = False
        if t is not None and STRICT.match(t):
            try:
                dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
                ok = True
            except ValueError:
                ok = False
        if not ok:
            return "bad_event_time"
        for c in ("user_id", "item_id", "category", "behavior", "province"):
            if rec[c] is None:
                return f"missing_{c}"
        return None

    root = str(tmp_path / "ingest")
    accepted = I.ingest_landed_csv(spark, read_log_lines(spark, data_dir), read_landing_files(spark, data_dir), root)
    quarantine = I.read_quarantine(spark, I.IngestPaths(root))
    got_ok = {(r.file_name, r.line_no) for r in accepted.collect()}
    got_bad = {(r.file_name, r.line_no): (r.reason, r.line) for r in quarantine.collect()}
    want_ok = {k for k, (rec, _) in want.items() if reason(rec) is None}
    want_bad = {k: (reason(rec), text) for k, (rec, text) in want.items() if reason(rec) is not None}
    assert got_ok == want_ok
    assert got_bad == want_bad
