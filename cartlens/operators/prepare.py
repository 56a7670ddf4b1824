"""Cleaning and enrichment of the raw behaviour log.

``clean_log`` is what every report reads: it parses event_time strictly, adds
the calendar day, the hour and the paid amount, and drops rows that lack a
parsable time or any required field. Text is never trimmed or case-folded, and
repeated rows are kept, because the log has no event key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions import timeparse as tp
from cartlens.functions.labels import behavior_label
from cartlens.functions.measures import is_buy
from cartlens.schema import BUY, CLEAN_COLUMNS, LOG_COLUMNS, REQUIRED_TEXT_COLUMNS


def present(c: str) -> Column:
    """A text value is present unless NULL or empty; spaces-only counts as present."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def pay_amount() -> Column:
    """price * quantity on an exact 'buy'; 0.0 otherwise; NULL when it cannot be formed."""
    product = F.when(F.isnan("price"), F.lit(None).cast("double")).otherwise(
        F.col("price") * F.col("quantity")
    )
    return F.when(is_buy(), product).otherwise(F.lit(0.0))


def parse_time_strict(log: DataFrame) -> DataFrame:
    """event_time and its strictly parsed timestamp, one row per input row."""
    return log.select("event_time", tp.strict_timestamp("event_time").alias("event_ts"))


def parse_time_flexible(log: DataFrame) -> DataFrame:
    """event_time and its leniently parsed timestamp, one row per input row."""
    return log.select(
        "event_time", tp.flexible_timestamp("event_time").alias("event_ts")
    )


def derive_date(log: DataFrame) -> DataFrame:
    return log.select("event_time", tp.strict_date("event_time").alias("event_date"))


def derive_hour(log: DataFrame) -> DataFrame:
    return log.select("event_time", tp.strict_hour("event_time").alias("event_hour"))


def derive_pay_amount(log: DataFrame) -> DataFrame:
    return log.select("behavior", "price", "quantity", pay_amount().alias("pay_amount"))


def with_derived(log: DataFrame, flexible: bool = False, keep: tuple = ()) -> DataFrame:
    """The eight log columns plus event_ts, event_date, event_hour, pay_amount.

    Columns named in ``keep`` are carried in front of them. The timestamp is
    parsed once into a column and the date and hour are read from it, so the
    parse is not repeated per derived column.
    """
    parse = tp.flexible_timestamp if flexible else tp.strict_timestamp
    parsed = log.select(*keep, *LOG_COLUMNS, parse("event_time").alias("event_ts"))
    if flexible:
        day, hour = tp.written_date("event_time"), tp.written_hour("event_time")
    else:
        day, hour = F.to_date(F.substring("event_time", 1, 10)), F.substring("event_time", 12, 2).cast("int")
    ok = F.col("event_ts").isNotNull()
    return parsed.select(
        *keep,
        *LOG_COLUMNS,
        "event_ts",
        F.when(ok, day).alias("event_date"),
        F.when(ok, hour).alias("event_hour"),
        pay_amount().alias("pay_amount"),
    )


def complete_rows() -> Column:
    """Predicate of rows that have a parsed time and every required field."""
    cond = F.col("event_ts").isNotNull()
    for c in REQUIRED_TEXT_COLUMNS:
        cond = cond & present(c)
    return cond


def drop_incomplete(log: DataFrame) -> DataFrame:
    """Rows with a strict event_ts and all required fields; the eight columns plus event_ts."""
    with_ts = log.select(*LOG_COLUMNS, tp.strict_timestamp("event_time").alias("event_ts"))
    return with_ts.where(complete_rows())


def clean_log(log: DataFrame) -> DataFrame:
    """Parse, enrich and filter the raw log into the cleaned event table."""
    return with_derived(log).where(complete_rows()).select(*CLEAN_COLUMNS)


def enrich_log(log: DataFrame) -> DataFrame:
    """Add time parts (lenient parse) and paid amount without dropping any row."""
    return with_derived(log, flexible=True).select(*CLEAN_COLUMNS)


def filter_purchases(clean: DataFrame) -> DataFrame:
    """Cleaned rows whose behaviour is exactly 'buy'."""
    return clean.where(F.col("behavior") == BUY)


def decode_behavior(clean: DataFrame) -> DataFrame:
    """behavior and its Chinese display name (NULL for unknown codes)."""
    return clean.select("behavior", behavior_label(F.col("behavior")).alias("behavior_name"))
