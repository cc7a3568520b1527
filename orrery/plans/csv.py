"""Jobs over the raw CSV export: typed reading, malformed lines, inference, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..schema import STREAM_COLUMNS
from ..session import run_dir
from ..sources import csv_lines
from ..sources.catalog import read_csv_lines


def read_catalog_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = run_dir(spark, "read_catalog_csv")
    good, bad = csv_lines.read_lines(read_csv_lines(spark, sf_dir))
    good.write.parquet(f"{base}/rows")
    bad.write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/rows")


def csv_malformed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, bad = csv_lines.read_lines(read_csv_lines(spark, sf_dir))
    return bad


def infer_catalog_csv_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    return csv_lines.infer_types(read_csv_lines(spark, sf_dir))


def publish_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Well-formed export lines as JSON messages, written as JSON-lines files."""
    base = run_dir(spark, "publish_csv_export")
    good, bad = csv_lines.read_lines(read_csv_lines(spark, sf_dir))
    bad.write.parquet(f"{base}/quarantine")
    messages = good.select("file_name", "line_no",
                           J.encode_json(good, STREAM_COLUMNS).alias("value"))
    messages.write.json(f"{base}/messages")
    return spark.read.schema("file_name string, line_no bigint, value string") \
        .json(f"{base}/messages") \
        .select("file_name", "line_no", F.col("value").cast("binary").alias("value"))
