"""Parsing of event_time text into timestamps, dates and hours.

Strict parsing accepts only the declared ``yyyy-MM-dd HH:mm:ss`` layout.
Flexible parsing accepts common collector variations (ISO ``T``, fractions,
missing seconds, unpadded fields, slashes, date only), always year first.
Dates and hours are taken from the text itself, so they never shift with the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Exactly yyyy-MM-dd HH:mm:ss, nothing before or after.
STRICT_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Year first; month, day and hour may be unpadded; dashes or slashes; a space or
# T before the time; seconds and a fraction are optional; or a date alone.
FLEXIBLE_LAYOUT = (
    r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})"
    r"(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_layout(text) -> Column:
    """True when text is laid out exactly as yyyy-MM-dd HH:mm:ss.

    Equivalent to matching STRICT_LAYOUT, but built from length, character and
    position checks, which are several times cheaper than a regular expression
    on every row of the log.
    """
    t = _col(text)
    return (
        (F.length(t) == 19)
        & (F.translate(t, "0123456789", "") == "-- ::")
        & (F.substring(t, 5, 1) == "-")
        & (F.substring(t, 8, 1) == "-")
        & (F.substring(t, 11, 1) == " ")
        & (F.substring(t, 14, 1) == ":")
        & (F.substring(t, 17, 1) == ":")
    )


def strict_timestamp(text) -> Column:
    """Timestamp of text in exactly the declared layout naming a real date and
    time, else NULL.

    Once the layout is exact, Spark's string-to-timestamp cast parses the same
    fields as the ``yyyy-MM-dd HH:mm:ss`` pattern and rejects impossible dates,
    hour 24 and second 60, at a fraction of the pattern parser's cost.
    """
    t = _col(text)
    return F.when(strict_layout(t), t.try_cast("timestamp"))


def strict_date(text) -> Column:
    """Calendar day written in strictly valid text, else NULL."""
    t = _col(text)
    return F.when(strict_timestamp(t).isNotNull(), F.to_date(F.substring(t, 1, 10)))


def strict_hour(text) -> Column:
    """Hour of day written in strictly valid text, else NULL."""
    t = _col(text)
    return F.when(
        strict_timestamp(t).isNotNull(), F.substring(t, 12, 2).cast("int")
    )


def _dashed(text: Column) -> Column:
    """Text of an accepted layout as Spark's cast reads it: dashes, and a space before
    the time."""
    return F.translate(F.trim(text), "/T", "- ")


def flexible_timestamp(text) -> Column:
    """Timestamp of text in any accepted layout, else NULL."""
    t = _col(text)
    return F.when(F.trim(t).rlike(FLEXIBLE_LAYOUT), _dashed(t).try_cast("timestamp"))


def written_date(text) -> Column:
    """Calendar day written in text that flexible_timestamp() accepts."""
    return F.substring_index(_dashed(_col(text)), " ", 1).try_cast("date")


def written_hour(text) -> Column:
    """Hour of day written in text that flexible_timestamp() accepts; 0 for a date alone."""
    t = _dashed(_col(text))
    time = F.substring_index(F.substring_index(t, " ", -1), ":", 1)
    return F.when(F.instr(t, " ") > 0, time.try_cast("int")).otherwise(0)
