"""Hours with far more or fewer events or orders than usual for that time of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import measures as M
from cartlens.operators.duckdb_sql import CLEAN_CTE

DAYS = 14


def _median(values: Column) -> Column:
    """The middle of an array, or the mean of the two in the middle."""
    ordered, size = F.array_sort(values), F.size(values)
    lower = F.get(ordered, F.floor((size - 1) / 2).cast("int"))
    return (lower + F.get(ordered, F.floor(size / 2).cast("int"))) / F.lit(2.0)


def unusual_hours(clean: DataFrame, threshold: float = 4.0, days: int = DAYS) -> DataFrame:
    """Hours whose events or orders lie more than ``threshold`` spreads from the median of
    the same hour on the dates up to ``days`` before and after. Medians keep an outage or a
    surge from hiding itself; the spread is at least that of random arrivals."""
    # everything after this count has a row for each hour of the log
    hours = clean.groupBy("event_date", "event_hour").agg(M.events().alias("events"), M.orders().alias("orders"))
    grid = hours.select("event_date").distinct().withColumn("event_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    filled = grid.join(hours, ["event_date", "event_hour"], "left").select(
        "event_date",
        "event_hour",
        F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.coalesce(m, F.lit(0)).alias("actual")) for m in ("events", "orders")))),
    )
    near = Window.partitionBy("event_hour", "measure").orderBy(F.unix_date("event_date")).rangeBetween(-days, days)
    judged = filled.withColumn("values", F.collect_list("actual").over(near)).withColumn("expected", _median(F.col("values")))
    off = F.transform("values", lambda v: F.abs(v - F.col("expected")))
    spread = F.greatest(1.4826 * _median(off), F.sqrt("expected"), F.lit(1.0))
    return (
        judged.withColumn("score", (F.col("actual") - F.col("expected")) / spread)
        .where(F.abs("score") > threshold)
        .select("event_date", "event_hour", "measure", "actual", "expected", "score")
    )


UNUSUAL_HOURS_SQL = CLEAN_CTE + """
, dates AS (SELECT DISTINCT event_date AS d FROM clean),
counts AS (SELECT event_date AS d, event_hour AS h, count(*) AS e, count(*) FILTER (behavior = 'buy') AS o
           FROM clean GROUP BY ALL),
filled AS (SELECT d, CAST(t.h AS INTEGER) AS h, m, coalesce(CASE m WHEN 'events' THEN e ELSE o END, 0) AS n
           FROM dates CROSS JOIN range(24) t(h) CROSS JOIN (VALUES ('events'), ('orders')) k(m)
           LEFT JOIN counts USING (d, h)),
near AS (SELECT a.d, a.h, a.m, a.n, b.n AS other
         FROM filled a JOIN filled b ON a.h = b.h AND a.m = b.m AND abs(a.d - b.d) <= 14),
middle AS (SELECT *, median(other) OVER (PARTITION BY d, h, m) AS expected FROM near),
off AS (SELECT d, h, m, n, expected, median(abs(other - expected)) AS mad FROM middle GROUP BY ALL),
scored AS (SELECT d, h, m, n, expected, (n - expected) / greatest(1.4826 * mad, sqrt(expected), 1) AS score FROM off)
SELECT * FROM scored WHERE abs(score) > 4
"""
