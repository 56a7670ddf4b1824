"""Validation of landed records: accepted rows are cleaned exactly as the typed
log is; rejected rows carry the first rule they break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions import timeparse as tp
from cartlens.operators.prepare import complete_rows, present, with_derived
from cartlens.schema import CLEAN_COLUMNS, REQUIRED_TEXT_COLUMNS

ACCEPTED_COLUMNS = ["file_name", "line_no"] + CLEAN_COLUMNS
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def rejection_reason() -> Column:
    """The first failing rule of a record, or NULL when it is accepted."""
    reason = F.when(tp.strict_timestamp("event_time").isNull(), F.lit("bad_event_time"))
    for c in REQUIRED_TEXT_COLUMNS:
        reason = reason.when(~present(c), F.lit(f"missing_{c}"))
    return reason


def accepted_records(records: DataFrame, keep: tuple = ("file_name", "line_no")) -> DataFrame:
    """Records that pass validation, cleaned as the typed log is."""
    return (
        with_derived(records, keep=keep)
        .where(complete_rows())
        .select(*keep, *CLEAN_COLUMNS)
    )


def rejected_records(records: DataFrame, keep: tuple = ()) -> DataFrame:
    """Records that fail validation: file_name, line_no, raw line and reason."""
    return (
        records.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(*keep, *QUARANTINE_COLUMNS)
    )
