"""Streaming reports and delivery streams: exact results after restarts and
replays, compared with the batch reports or a brute-force computation."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartlens.operators import charts, reports as R
from cartlens.operators.prepare import clean_log
from cartlens.schema import LOG_COLUMNS, LOG_SCHEMA
from cartlens.sources.tables import read_behavior_log
from cartlens.streaming import landed as L
from cartlens.streaming import reports as SR


@pytest.fixture(scope="module")
def staged(spark, data_root, tmp_path_factory):
    """behavior_log (sf0.001) split into four files of shuffled rows."""
    src = str(tmp_path_factory.mktemp("src") / "all")
    log = read_behavior_log(spark, os.path.join(data_root, "sf0.001"))
    log.repartition(4, F.xxhash64(*LOG_COLUMNS)).write.parquet(src)
    return src, sorted(f for f in os.listdir(src) if f.startswith("part-"))


def stream_of(spark, folder):
    return spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def rows(df):
    return [tuple(r) for r in df.collect()]


BATCH = {
    "stream_overall_totals": R.report_overall,
    "stream_daily_report": R.report_daily,
    "stream_category_report": R.report_category,
    "stream_province_report": R.report_province,
    "stream_hourly_profile": R.report_hourly,
    "stream_behavior_counts": charts.chart_behavior_share,
    "stream_top_items": R.report_top_items,
}


@pytest.mark.parametrize("name", sorted(BATCH))
def test_restart_ends_with_the_batch_result(spark, staged, tmp_path, name):
    src, parts = staged
    incoming = str(tmp_path / "incoming")
    os.makedirs(incoming)
    root = str(tmp_path / "state")
    spec = SR.specs()[name]
    for chunk in (parts[:2], parts[2:]):
        for p in chunk:
            shutil.copy(os.path.join(src, p), incoming)
        q = SR.start(spec, stream_of(spark, incoming), root)
        q.awaitTermination()
        assert q.exception() is None
    batch = BATCH[name](clean_log(spark.read.parquet(src)))
    assert rows(SR.report(spark, spec, root)) == rows(batch)


def test_hourly_windows_match_the_windowed_batch(spark, staged, tmp_path):
    src, _ = staged
    root = str(tmp_path / "state")
    got = SR.run_to_completion(spark, "stream_hourly_windows", stream_of(spark, src), root)
    clean = clean_log(spark.read.parquet(src))
    start = F.date_trunc("hour", "event_ts")
    expected = (
        clean.withColumn("window_start", start)
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("behavior") == "pv").alias("pv"))
        .orderBy("window_start")
    )
    assert [(r.window_start, r.events, r.pv) for r in got.collect()] == rows(expected)
    assert all(r.window_end - r.window_start == dt.timedelta(hours=1) for r in got.collect())


def test_replaying_a_micro_batch_changes_nothing(spark, staged, tmp_path):
    src, _ = staged
    spec = SR.specs()["stream_daily_report"]
    root = str(tmp_path / "state")
    contributions = SR._contributions(clean_log(spark.read.parquet(src)), spec)
    apply = SR._apply_batch(spec, f"{root}/totals")
    apply(contributions, 0)
    first = rows(SR.report(spark, spec, root))
    apply(contributions, 0)
    assert rows(SR.report(spark, spec, root)) == first
    assert first == rows(R.report_daily(clean_log(spark.read.parquet(src))))


# Deliveries ---------------------------------------------------------------

H = "event_time,user_id,item_id,category,behavior,province,price,quantity"


def record(ts, user="u1", behavior="pv", price="1.00"):
    return f"{ts},{user},i1,Books,{behavior},北京,{price},1"


# Made up for the test: five deliveries whose event times jump forward and back,
# so later deliveries carry records that fall behind the watermark.
DELIVERIES = [
    (1, "f1.csv", [record("2024-03-01 10:15:00"), record("2024-03-02 12:00:00", behavior="buy")]),
    (2, "f2.csv", [record("2024-03-01 11:30:00"), record("2024-03-03 09:00:00")]),
    (3, "f3.csv", [record("2024-03-02 08:59:59"), record("2024-03-02 09:00:00", behavior="buy", price="2.50")]),
    (4, "f1.csv", [record("2024-03-01 00:00:00")]),  # a re-delivery: ignored
    (5, "f5.csv", [record("2024-03-03 10:00:00", user="u2"), record("bad time")]),
]


def brute_force_windows():
    seen, max_ts, out = set(), None, {}
    for batch_id, name, recs in DELIVERIES:
        if name in seen:
            continue
        seen.add(name)
        watermark = None if max_ts is None else max_ts - dt.timedelta(hours=24)
        batch_max = max_ts
        for line in recs:
            ts_text, _, _, _, behavior, _, price, qty = line.split(",")
            try:
                ts = dt.datetime.strptime(ts_text, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            batch_max = ts if batch_max is None else max(batch_max, ts)
            start = ts.replace(minute=0, second=0)
            w = out.setdefault(start, {"pv": 0, "orders": 0, "gmv": 0.0, "dropped": 0, "kept": 0})
            if watermark is not None and start + dt.timedelta(hours=1) <= watermark:
                w["dropped"] += 1
                continue
            w["kept"] += 1
            w["pv"] += behavior == "pv"
            w["orders"] += behavior == "buy"
            w["gmv"] += float(price) * int(qty) if behavior == "buy" else 0.0
        max_ts = batch_max
    return [
        (s, s + dt.timedelta(hours=1), w["pv"], w["orders"], round(w["gmv"], 2), w["dropped"])
        for s, w in sorted(out.items())
        if w["kept"] > 0
    ]


def write_deliveries(spark, folder, deliveries):
    os.makedirs(folder, exist_ok=True)
    for k, (batch_id, name, _) in enumerate(deliveries):
        path = f"{folder}/d-{batch_id:04d}.parquet"
        table = pa.Table.from_pylist(
            [{"batch_id": batch_id, "file_name": name, "collector": "c",
              "landed_at": dt.datetime(2024, 3, 10, 0, batch_id), "declared_rows": None}],
            schema=pa.schema([("batch_id", pa.int64()), ("file_name", pa.string()), ("collector", pa.string()),
                              ("landed_at", pa.timestamp("us")), ("declared_rows", pa.int64())]),
        )
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + batch_id, 1_000_000 + batch_id))


def delivery_stream(spark, folder):
    schema = "batch_id bigint, file_name string, collector string, landed_at timestamp_ntz, declared_rows bigint"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.fixture
def landed_lines(spark):
    files = {}
    for _, name, recs in DELIVERIES:
        files.setdefault(name, [H] + recs)
    rows_ = [(f, n, t) for f, ls in files.items() for n, t in enumerate(ls, start=1)]
    return spark.createDataFrame(rows_, "file_name string, line_no bigint, line string")


def test_watermarked_windows_match_brute_force_across_a_restart(spark, tmp_path, landed_lines):
    folder = str(tmp_path / "deliveries")
    root = str(tmp_path / "state")
    write_deliveries(spark, folder, DELIVERIES[:2])
    L.watermarked_windows(spark, delivery_stream(spark, folder), landed_lines, root)
    write_deliveries(spark, folder, DELIVERIES[2:])
    got = L.watermarked_windows(spark, delivery_stream(spark, folder), landed_lines, root)
    assert rows(got) == brute_force_windows()


def test_daily_refresh_and_ingest_streams(spark, tmp_path, landed_lines):
    folder = str(tmp_path / "deliveries")
    write_deliveries(spark, folder, DELIVERIES[:3])
    daily_root, ingest_root = str(tmp_path / "daily"), str(tmp_path / "ingest")
    L.incremental_daily_refresh(spark, delivery_stream(spark, folder), landed_lines, daily_root)
    L.landed_ingest(spark, delivery_stream(spark, folder), landed_lines, ingest_root)
    write_deliveries(spark, folder, DELIVERIES[3:])
    daily = L.incremental_daily_refresh(spark, delivery_stream(spark, folder), landed_lines, daily_root)
    accepted = L.landed_ingest(spark, delivery_stream(spark, folder), landed_lines, ingest_root)
    assert accepted.count() == 7
    assert rows(daily) == rows(R.report_daily(accepted))


def test_a_run_keeps_only_its_two_newest_versions(spark, staged, tmp_path):
    from cartlens.streaming import snapshots as S

    src, _ = staged
    root = str(tmp_path / "state")
    SR.run_to_completion(spark, "stream_daily_report", stream_of(spark, src), root)
    assert S.versions(spark, f"{root}/totals") == [2, 3]
