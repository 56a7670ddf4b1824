"""Streaming reports over the behaviour log, kept exact as rows arrive.

Each micro-batch contributes additive partial sums per group. Distinct
shoppers stay exact across micro-batches through Spark's streaming
deduplication of (group, shopper) pairs: a pair is emitted only the first time
it is seen, in whatever micro-batch that happens, so counting emitted pairs
per group gives the exact distinct count and late rows simply add to their
group. The deduplication state lives in the query's checkpointed state store.

After every micro-batch the running totals are rewritten as a new version
(see ``snapshots``); the published report is computed from the latest version
with the same definitions as the batch reports.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions import measures as M
from cartlens.functions.labels import behavior_label, percent_label
from cartlens.operators import charts as C
from cartlens.operators import reports as R
from cartlens.operators.prepare import clean_log
from cartlens.schema import BUY, KNOWN_BEHAVIORS
from cartlens.streaming import snapshots as S

# Executors need not have this package installed: the per-partition pandas
# functions of this module travel to them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Partial sums kept per group; *_n count the rows that added a non-NULL value.
_SUMS = ["events", "pv", "orders", "units", "units_n", "sales", "sales_n", "amount", "amount_n", "large", "users"]
_TOTALS_SCHEMA_TAIL = (
    "events long, pv long, orders long, units long, units_n long, sales long, sales_n long, "
    "amount decimal(38,9), amount_n long, large double, users long"
)


@dataclass
class StreamSpec:
    """What a streaming report groups by and how it reads its totals."""

    name: str
    keys: list[str]
    key_schema: str
    distinct_users: bool = True
    rows: Column | None = None  # filter on cleaned rows
    derive: callable = None
    extra_keys: dict = field(default_factory=dict)


def _distinct_rows(batches):
    """Drop repeated (group, shopper) pairs within each Arrow batch of a partition.

    This is the map-side combine of the streaming deduplication: a shopper with
    a large share of all events (a load-test account) reaches the shuffle as at
    most one row per batch instead of all of its rows. Work and memory are
    linear in the batch.
    """
    for pdf in batches:
        out = pdf.drop_duplicates()
        if len(out):
            yield out


def _contributions(clean: DataFrame, spec: StreamSpec) -> DataFrame:
    rows = clean if spec.rows is None else clean.where(spec.rows)
    rows = rows.select(*[v.alias(k) for k, v in spec.extra_keys.items()], *rows.columns)
    sales = F.when(M.is_buy(), F.col("quantity")).otherwise(F.lit(0))
    amount = M.amount()
    additive = rows.select(
        *spec.keys,
        F.lit(1).cast("long").alias("events"),
        M.is_pv().cast("long").alias("pv"),
        M.is_buy().cast("long").alias("orders"),
        F.col("quantity").cast("long").alias("units"),
        F.col("quantity").isNotNull().cast("long").alias("units_n"),
        sales.cast("long").alias("sales"),
        sales.isNotNull().cast("long").alias("sales_n"),
        amount.cast("decimal(38,9)").alias("amount"),
        amount.isNotNull().cast("long").alias("amount_n"),
        M.large_amount().alias("large"),
        F.lit(0).cast("long").alias("users"),
    )
    if not spec.distinct_users:
        return additive
    zeros = [F.lit(0).cast("long").alias(c) for c in _SUMS[:7]]
    pairs = rows.select(*spec.keys, "user_id")
    first_seen = (
        pairs.mapInPandas(_distinct_rows, pairs.schema)
        .dropDuplicates([*spec.keys, "user_id"])
        .select(
            *spec.keys,
            *zeros,
            F.lit(0).cast("decimal(38,9)").alias("amount"),
            F.lit(0).cast("long").alias("amount_n"),
            F.lit(None).cast("double").alias("large"),
            F.lit(1).cast("long").alias("users"),
        )
    )
    return additive.unionByName(first_seen)


def _add(totals: DataFrame, keys: list[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in _SUMS]
    ) if keys else totals.agg(*[F.sum(c).alias(c) for c in _SUMS])


def _totals_schema(spec: StreamSpec) -> str:
    return f"{spec.key_schema + ', ' if spec.key_schema else ''}{_TOTALS_SCHEMA_TAIL}"


def _apply_batch(spec: StreamSpec, root: str):
    log = S.VersionLog(root)

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        delta = _add(batch, spec.keys)
        prev = S.latest_before(spark, root, epoch)
        merged = delta if prev is None else S.read_version(spark, root, prev).unionByName(delta)
        log.write(_add(merged, spec.keys), epoch)

    return apply


def start(
    spec: StreamSpec,
    raw_stream: DataFrame,
    root: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming report: cleaned rows, per-batch totals, new versions.

    ``root`` holds the query checkpoint and the versions; reusing it after a
    stop resumes where the stream left off.
    """
    contributions = _contributions(clean_log(raw_stream), spec)
    writer = (
        contributions.writeStream.foreachBatch(_apply_batch(spec, f"{root}/totals"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
        .queryName(f"{spec.name}_{abs(hash(root)) % 10**8}")
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def totals(spark: SparkSession, spec: StreamSpec, root: str) -> DataFrame:
    return S.read_latest(spark, f"{root}/totals", _totals_schema(spec))


def report(spark: SparkSession, spec: StreamSpec, root: str) -> DataFrame:
    """The current report computed from the latest totals."""
    return spec.derive(totals(spark, spec, root))


# Derived measures, with the batch reports' definitions --------------------

def _sales_volume():
    return F.when(F.col("sales_n") > 0, F.col("sales"))


def _units():
    return F.when(F.col("units_n") > 0, F.col("units"))


def _gmv():
    return F.when(F.col("amount_n") > 0, M.to_money(F.col("amount"), F.col("large")))


def _overall(t: DataFrame) -> DataFrame:
    spark = t.sparkSession
    one = spark.range(1).select(F.lit(1).alias("_one"))
    # At most one totals row; the outer join keeps one row even before any data.
    t = one.join(t.withColumn("_one", F.lit(1)), "_one", "left")
    out = t.select(
        F.coalesce("events", F.lit(0)).alias("total_events"),
        F.coalesce("pv", F.lit(0)).alias("pv"),
        F.coalesce("users", F.lit(0)).alias("uv"),
        F.coalesce("orders", F.lit(0)).alias("buy_events"),
        _sales_volume().alias("sales_volume"),
        _gmv().alias("gmv"),
    )
    return out.withColumn("buy_conversion_rate", M.ratio_half_up(F.col("buy_events"), F.col("pv"), 4))


def _daily(t: DataFrame) -> DataFrame:
    return t.select(
        "event_date",
        F.col("events").alias("events"),
        "pv",
        F.col("users").alias("uv"),
        "orders",
        _gmv().alias("gmv"),
    ).orderBy("event_date")


def _category(t: DataFrame) -> DataFrame:
    return (
        t.select(
            "category",
            "pv",
            F.col("users").alias("uv"),
            _sales_volume().alias("sales_volume"),
            _gmv().alias("gmv"),
        )
        .withColumn("category_conversion_rate", M.ratio_half_up(F.col("sales_volume"), F.col("pv"), 4))
        .orderBy(F.desc("gmv"), F.desc("pv"), F.asc("category"))
    )


def _province(t: DataFrame) -> DataFrame:
    return t.select(
        "province", F.col("users").alias("uv"), "pv", "orders", _gmv().alias("gmv")
    ).orderBy(F.desc("gmv"), F.asc("province"))


def _hourly(t: DataFrame) -> DataFrame:
    return t.select("event_hour", "pv", "orders", _gmv().alias("gmv")).orderBy("event_hour")


def _windows(t: DataFrame) -> DataFrame:
    return t.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "events",
        "pv",
        "orders",
        _gmv().alias("gmv"),
    ).orderBy("window_start")


def _behavior(t: DataFrame) -> DataFrame:
    return C.behavior_share(t.select("behavior", F.col("events").alias("behavior_count")))


def top_items_from_totals(t: DataFrame, top_n: int) -> DataFrame:
    n = R.check_top_n(top_n)
    return (
        t.select("item_id", "category", _units().alias("sales_volume"), _gmv().alias("gmv"))
        .orderBy(*R.top_items_order())
        .limit(n)
    )


def specs(top_n: int = 10) -> dict[str, StreamSpec]:
    return {
        "stream_overall_totals": StreamSpec("stream_overall_totals", [], "", derive=_overall),
        "stream_daily_report": StreamSpec(
            "stream_daily_report", ["event_date"], "event_date date", derive=_daily
        ),
        "stream_category_report": StreamSpec(
            "stream_category_report", ["category"], "category string", derive=_category
        ),
        "stream_province_report": StreamSpec(
            "stream_province_report", ["province"], "province string", derive=_province
        ),
        "stream_hourly_profile": StreamSpec(
            "stream_hourly_profile", ["event_hour"], "event_hour int",
            distinct_users=False, derive=_hourly,
        ),
        "stream_hourly_windows": StreamSpec(
            "stream_hourly_windows", ["window_start"], "window_start timestamp",
            distinct_users=False, derive=_windows,
            extra_keys={"window_start": F.date_trunc("hour", F.col("event_ts"))},
        ),
        "stream_behavior_counts": StreamSpec(
            "stream_behavior_counts", ["behavior"], "behavior string",
            distinct_users=False, derive=_behavior,
            rows=F.col("behavior").isin(KNOWN_BEHAVIORS),
        ),
        "stream_top_items": StreamSpec(
            "stream_top_items", ["item_id", "category"], "item_id string, category string",
            distinct_users=False, derive=lambda t: top_items_from_totals(t, top_n),
            rows=F.col("behavior") == BUY,
        ),
    }


def run_to_completion(
    spark: SparkSession, name: str, raw_stream: DataFrame, root: str, top_n: int = 10
) -> DataFrame:
    """Process everything available in the stream, then return the report."""
    spec = specs(top_n)[name]
    q = start(spec, raw_stream, root, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return report(spark, spec, root)
