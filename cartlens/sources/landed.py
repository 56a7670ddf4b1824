"""Landed CSV log files, delivered as lines (file_name, line_no, line) plus a
delivery manifest (landing_files).

Fields are split inside the JVM: unquoted lines with a plain comma split,
quoted lines (double quotes, doubled inside) with one quote-aware regular
expression, so any number of fields is read. Each record finds its file's
header through a join on file_name; the header side has one row per file, so it
is broadcast only when its row count is checked to be small, and otherwise left
to adaptive execution, which broadcasts it when its measured size is small and
shuffles both sides by file when not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import parse_price, parse_quantity
from cartlens.schema import LOG_COLUMNS

# Broadcast the per-file header table only up to this many files.
MAX_BROADCAST_FILES = 200_000

_BOM = "﻿"


def strip_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


# One CSV field after a comma: a quoted field (quotes doubled inside) that
# ends at a comma or the end of the line, or else any run of non-commas.
# Possessive, so long quoted fields need no stack.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'


def with_fields(df: DataFrame) -> DataFrame:
    """Add ``fields``, the CSV fields of ``text`` as array<string>, any number of them.

    Lines without a double quote, nearly all of them, are split on commas.
    Quoted lines are tokenised with one regular expression (each field
    preceded by a comma, so empty fields are kept) and quoted fields are
    unwrapped, with doubled quotes restored to single ones. Positions past the
    end of the array read as NULL; empty fields become NULL when typed.
    """
    text = F.col("text")
    tokens = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_CSV_FIELD), 1)

    def unquote(x):
        wrapped = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.substring(x, F.lit(2), F.length(x) - 2)
        return F.when(wrapped, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)

    quoted = F.transform(tokens, unquote)
    return df.withColumn(
        "fields", F.when(F.instr(text, '"') > 0, quoted).otherwise(F.split(text, ",", -1))
    )


def _typed(values: dict[str, Column], allow_nan: bool) -> list[Column]:
    out = []
    for c in LOG_COLUMNS:
        v = F.nullif(values[c], F.lit(""))
        if c == "price":
            v = parse_price(v, allow_nan=allow_nan)
        elif c == "quantity":
            v = parse_quantity(v)
        out.append(v.alias(c))
    return out


def _lines(log_lines: DataFrame) -> DataFrame:
    return log_lines.select("file_name", "line_no", strip_line(F.col("line")).alias("text"))


def _records(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header line."""
    return lines.where((F.col("line_no") > 1) & (F.col("text") != ""))


def scan_csv_fixed(log_lines: DataFrame) -> DataFrame:
    """Records bound by position to the eight log columns, header line skipped."""
    recs = with_fields(_records(_lines(log_lines)))
    values = {c: F.try_element_at(F.col("fields"), F.lit(i + 1)) for i, c in enumerate(LOG_COLUMNS)}
    return recs.select("file_name", "line_no", *_typed(values, allow_nan=True))


def headers(log_lines: DataFrame) -> DataFrame:
    """One row per file: the 1-based position of each log column in its header (0 if absent)."""
    head = _lines(log_lines).where(F.col("line_no") == 1)
    head = with_fields(head.withColumn("text", F.regexp_replace(F.col("text"), f"^{_BOM}", "")))
    return head.select(
        "file_name",
        *[F.array_position("fields", F.lit(c)).cast("int").alias(f"pos_{c}") for c in LOG_COLUMNS],
    )


def bind_by_header(
    recs: DataFrame,
    heads: DataFrame,
    allow_nan: bool,
    how: str = "left",
    broadcast_heads: bool = False,
) -> DataFrame:
    """Records with fields bound to the names in their own file's header.

    ``heads`` has one row per file. Pass ``broadcast_heads`` only when its
    row count has been checked; otherwise the join is left to the planner,
    whose adaptive execution broadcasts the header side when its measured size
    is small and shuffles both sides by file otherwise.
    """
    side = F.broadcast(heads) if broadcast_heads else heads
    # Parse each line once into a column; later expressions only index into it.
    joined = with_fields(recs.join(side, "file_name", how))
    values = {
        c: F.when(F.col(f"pos_{c}") > 0, F.try_element_at(F.col("fields"), F.col(f"pos_{c}")))
        for c in LOG_COLUMNS
    }
    carried = [c for c in recs.columns if c not in ("file_name", "line_no", "text")]
    return joined.select(*carried, "file_name", "line_no", "text", *_typed(values, allow_nan))


def scan_csv_by_header(log_lines: DataFrame) -> DataFrame:
    """Records bound by the header's column names; extra names ignored, absent ones NULL."""
    recs = _records(_lines(log_lines))
    bound = bind_by_header(recs, headers(log_lines), allow_nan=True)
    return bound.select("file_name", "line_no", *LOG_COLUMNS)


def first_deliveries(landing_files: DataFrame) -> DataFrame:
    """One row per delivered file: its first delivery (lowest batch_id)."""
    return landing_files.groupBy("file_name").agg(
        F.min("batch_id").alias("batch_id"),
        F.min_by("landed_at", "batch_id").alias("landed_at"),
    )


def delivered_records(log_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Records of the delivered files, bound by header name, with their delivery batch_id.

    ``deliveries`` has one row per file (file_name, batch_id). Price text parses
    only as a plain decimal here; NaN text gives NULL.
    """
    files = deliveries.select("file_name", "batch_id")
    # The manifest side is small: counting it decides whether the per-file
    # header table (one row per delivered file) may be broadcast. The range of its names
    # reaches the Parquet scan; paths begin with a date, so a batch reads few row groups.
    n, first, last = files.agg(F.count("*"), F.min("file_name"), F.max("file_name")).first()
    small = n <= MAX_BROADCAST_FILES
    lines = log_lines.where(F.col("file_name").between(F.lit(first), F.lit(last))).join(F.broadcast(files) if small else files, "file_name")
    # The lines of a few deliveries lie close together in the table, often in one or two
    # splits; dealt out evenly, all tasks share the parsing.
    dealt = lines.repartition("file_name", "line_no")
    # A delivered file without a header line keeps its records, with no field bound.
    recs = _records(dealt.select("batch_id", "file_name", "line_no", strip_line(F.col("line")).alias("text")))
    bound = bind_by_header(recs, headers(lines), allow_nan=False, broadcast_heads=small)
    return bound.select("batch_id", "file_name", "line_no", F.col("text").alias("line"), *LOG_COLUMNS)
