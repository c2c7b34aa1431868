"""Readers for the shop's delivered tables, with declared schemas.

Each reader takes the folder that holds the tables and returns a lazy
``DataFrame``; Parquet column pruning and filter pushdown apply to every
query built on top.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RETAIL_LINES = "retail_lines"
RETAIL_CSV_TEXT = "retail_csv_text"
LINE_REMOVALS = "line_removals"

# Invoice lines as delivered (eight business columns plus delivery metadata).
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CSV_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line_text", T.StringType()),
    ]
)

LINE_REMOVALS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    RETAIL_LINES: RAW_LINE_SCHEMA,
    RETAIL_CSV_TEXT: CSV_TEXT_SCHEMA,
    LINE_REMOVALS: LINE_REMOVALS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``name.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RETAIL_LINES)


def read_line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINE_REMOVALS)


def read_csv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RETAIL_CSV_TEXT)
