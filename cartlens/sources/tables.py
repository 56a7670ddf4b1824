"""Readers of the typed tables: the behaviour log and the delivery tables."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.numbers import parse_price, parse_quantity
from cartlens.schema import LOG_COLUMNS, LOG_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed behaviour log (Parquet) with its eight columns."""
    return spark.read.parquet(table_path(data_dir, "behavior_log")).select(*LOG_COLUMNS)


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "log_lines")).select(
        "file_name", "line_no", "line"
    )


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "landing_files")).select(
        "batch_id", "file_name", "collector", "landed_at", "declared_rows"
    )


def read_csv_fixed(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with the log's fixed schema, bound by position, header line skipped.

    Empty fields and numbers that do not parse become NULL; short rows are
    padded and long rows cut, as Spark's permissive CSV reader does.
    """
    return (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .schema(LOG_SCHEMA)
        .csv(path)
    )


def read_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV files bound by header name, any column order; missing columns are NULL.

    Files of one folder may differ in their columns: those with the same header line are
    read together. All fields are read as text and typed with the log's number rules, so
    the result matches the fixed-schema reader column for column.
    """
    # The first line of a file is the first one of the block at its beginning.
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    if len(groups) < 2:
        return _bound_by_header(spark, path)
    return reduce(DataFrame.unionByName, [_bound_by_header(spark, [unquote(f) for f in g.files]) for g in groups])


def _bound_by_header(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The log columns of CSV files that share one header line."""
    raw = spark.read.option("header", True).option("escape", '"').csv(paths)
    cols = []
    for field in LOG_SCHEMA.fields:
        if field.name not in raw.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.name == "price":
            cols.append(parse_price(F.col("price")).alias("price"))
        elif field.name == "quantity":
            cols.append(parse_quantity(F.col("quantity")).alias("quantity"))
        else:
            cols.append(F.col(field.name))
    return raw.select(*cols)
