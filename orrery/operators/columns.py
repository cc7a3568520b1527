"""Column selection by name, name pattern and type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..schema import LABEL, error_columns, is_numeric, type_name


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Drop the listed columns; names the frame lacks are ignored."""
    present = set(df.columns)
    return df.drop(*[n for n in names if n in present])


def drop_matching(df: DataFrame, marker: str = "ERROR") -> DataFrame:
    """Drop every column whose name contains ``marker`` (case-sensitive)."""
    return df.drop(*error_columns(df.columns, marker))


def select_by_type(df: DataFrame, kind: str, exclude=()) -> list[str]:
    """Names of the categorical (string) or numeric columns, in order."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if kind == "categorical" and isinstance(f.dataType, T.StringType):
            out.append(f.name)
        elif kind == "numeric" and is_numeric(f.dataType):
            out.append(f.name)
    return out


def flatten_struct(df: DataFrame, column: str, keep=()) -> DataFrame:
    """Promote the fields of a struct column to top-level columns."""
    return df.select(*keep, f"{column}.*")


def column_listing(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """(position, column_name, data_type) for every column of a schema."""
    rows = [(i, f.name, type_name(f.dataType)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def column_kinds(spark: SparkSession, schema: T.StructType, label: str = LABEL) -> DataFrame:
    """Role of every column: label, categorical (strings), numeric or other."""
    rows = []
    for i, f in enumerate(schema.fields):
        if f.name == label:
            kind = "label"
        elif isinstance(f.dataType, T.StringType):
            kind = "categorical"
        elif is_numeric(f.dataType):
            kind = "numeric"
        else:
            kind = "other"
        rows.append((i, f.name, type_name(f.dataType), kind))
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, kind string")


def preview(df: DataFrame, order_by: list[str], columns: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stable order, ranked from 1.

    Ascending sort puts NULL first and NaN after every number. The limit runs
    as a per-partition top-k followed by one small merge.
    """
    top = df.select(*columns).orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    ranked = top.withColumn("rank", F.row_number().over(order))
    return ranked.select("rank", *columns)
