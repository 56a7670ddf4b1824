"""File sinks for reports. Reports are small aggregates, so each is written as
a single part file; the large cleaned log is never coalesced."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Quotes are doubled inside quoted fields, and text keeps its leading and
# trailing spaces (Spark's CSV writer trims them by default).
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def plain_number(c: Column, dtype: T.DataType) -> Column:
    """Text of a number in plain decimal notation (no exponent, no trailing zeros)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = c.try_cast("decimal(38,18)").cast("string")
        text = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
        # doubles this large are whole numbers, and may be too long for any decimal type
        text = F.when(F.abs(c) >= 1e18, F.format_string("%.0f", c)).otherwise(text)
        return F.when(F.isnan(c), F.lit("NaN")).otherwise(text)
    return c.cast("string")


def csv_ready(df: DataFrame) -> DataFrame:
    """Cast double columns to plain-notation text so CSV never shows exponents."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(plain_number(F.col(f.name), f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_parquet(report: DataFrame, path: str) -> None:
    """Replace ``path`` with the report as one Parquet file."""
    report.coalesce(1).write.mode("overwrite").parquet(path)


def write_csv(report: DataFrame, path: str) -> None:
    """Replace ``path`` with the report as one headed UTF-8 CSV file."""
    (
        csv_ready(report)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .options(**CSV_WRITE_OPTIONS)
        .csv(path)
    )


def _hadoop(spark):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def write_named_csv(report: DataFrame, folder: str, file_name: str, bom: bool = True) -> str:
    """Write the report as exactly one CSV file ``folder/file_name``, replacing it.

    With ``bom``, the file starts with the UTF-8 byte-order mark, once: it is
    written as part of the first header name. Spark writes a folder, so the
    single part file is copied to its final name with the Hadoop FileSystem
    API and the scratch folder this call created is removed.
    """
    spark = report.sparkSession
    data = csv_ready(report)
    if bom:
        first = data.columns[0]
        data = data.withColumnRenamed(first, "﻿" + first)
    scratch = f"{folder.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    (
        data.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .options(**CSV_WRITE_OPTIONS)
        .csv(scratch)
    )
    jvm, conf = _hadoop(spark)
    src_dir = jvm.org.apache.hadoop.fs.Path(scratch)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {scratch}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    target_fs = target.getFileSystem(conf)
    # The export folder must hold exactly the named files, so no checksum side files.
    target_fs.setWriteChecksum(False)
    try:
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], target_fs, target, False, True, conf)
    finally:
        target_fs.setWriteChecksum(True)
    fs.delete(src_dir, True)
    return target.toString()
