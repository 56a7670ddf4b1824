"""Rows next to each other in a global order, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` for each of ``columns``: its value in the row that
    follows in descending order of the whole number ``key``. The first row follows the
    last one; rows without a key come last.

    The table is cut at quantiles of the key. The row at the upper end of a range also
    visits the range above it, where it follows the last row.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = F.array(*(F.lit((i + 1) / parts) for i in range(parts)))
    ends = rows.agg(F.percentile_approx(key, steps, F.lit(100 * parts)), F.max(key)).first()
    ends = sorted({*(ends[0] or []), *([ends[1]] if ends[1] is not None else [])}) or [0]
    bounds = F.lit(ends).cast("array<long>")
    place = F.size(F.filter(bounds, lambda end: end < F.coalesce(F.col(key), F.lit(ends[0]))))
    above = F.when(place == len(ends) - 1, 0).otherwise(place + 1)
    home = F.struct(place.alias("part"), F.lit(False).alias("visits"))
    both = F.array(home, F.struct(above.alias("part"), F.lit(True).alias("visits")))
    placed = rows.withColumn("_at", F.explode(F.when(F.array_contains(bounds, F.col(key)), both).otherwise(F.array(home))))
    order = Window.partitionBy("_at.part").orderBy("_at.visits", F.col(key).desc_nulls_last())
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return placed.withColumns(following).where("NOT _at.visits").drop("_at")
