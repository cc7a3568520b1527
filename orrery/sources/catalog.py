"""Batch sources: the Parquet tables and headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import table_path

CATALOG = "planet_catalog"
MESSAGES = "planet_messages"
CSV_LINES = "catalog_lines"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def read_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The wide planet catalog, one row per planet record."""
    return read_table(spark, sf_dir, CATALOG)


def read_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Topic records as landed: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, sf_dir, MESSAGES)


def read_csv_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw CSV export lines: file_name, line_no, line."""
    return read_table(spark, sf_dir, CSV_LINES)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headed CSV file or folder; types are inferred unless a schema is given.

    An explicit schema saves the extra pass that inference makes over the data.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
