"""Column profiles computed in single passes.

Every statistic over many columns is one aggregate over the table, so a wide
table is scanned once, not once per column; only per-column summaries reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import distinct_key, is_fractional, present
from ..schema import type_name


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _explode_summary(summary: DataFrame, fields: list[tuple[str, list]], schema: str) -> DataFrame:
    """Turn a one-row summary into one row per column via an array of structs."""
    rows = F.array(*[F.struct(*[e.alias(f"f{j}") for j, e in enumerate(exprs)])
                      for _, exprs in fields])
    out = summary.select(F.explode(rows).alias("r")).select("r.*")
    return out.toDF(*[part.split()[0] for part in schema.split(",")])


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for every column. NaN is a value, not NULL."""
    aggs = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    summary = df.agg(*aggs)
    fields = [(c, [F.lit(c), F.col(f"c{i}")]) for i, c in enumerate(df.columns)]
    return _explode_summary(summary, fields, "column_name string, null_count bigint")


def mean_values(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Mean of each column over values that are neither NULL nor NaN."""
    if not columns:
        return {}
    row = df.agg(*[F.avg(present(df, c)).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def column_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, mean, n): mean and count of non-NULL, non-NaN values."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(present(df, c)).alias(f"m{i}"), F.count(present(df, c)).alias(f"n{i}")]
    summary = df.agg(*aggs)
    fields = [(c, [F.lit(c), F.col(f"m{i}").cast("double"), F.col(f"n{i}")])
              for i, c in enumerate(columns)]
    return _explode_summary(summary, fields, "column_name string, mean double, n bigint")


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, distinct_values): exact distinct non-NULL values per column.

    The columns are reshaped into one (column, value) stream and de-duplicated
    with a two-stage aggregate: partial de-duplication before the shuffle, then
    a per-column count whose map side emits one row per column and task. A
    column with one dominant value costs no more than any other.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_values bigint")
    keyed = df.select(*[distinct_key(df, c).alias(c) for c in columns])
    pairs = keyed.unpivot([], columns, "column_name", "value").where(F.col("value").isNotNull())
    distinct = pairs.distinct()
    counted = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"))


def approx_distinct_counts(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """(column_name, approx_distinct) from one HyperLogLog++ sketch per column.

    The columns are reshaped into (column, value) pairs and sketched per
    column group, so each task carries one small sketch per column instead of
    one aggregation buffer holding every column's sketch.
    """
    pairs = df.select(*columns).unpivot([], columns, "column_name", "value")
    sketched = pairs.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(F.broadcast(sketched), "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("bigint")
        .alias("approx_distinct"))


def high_cardinality(df: DataFrame, columns: list[str], threshold: int) -> DataFrame:
    """String columns with more than ``threshold`` distinct values."""
    return distinct_counts(df, columns).where(F.col("distinct_values") > threshold)


def profile(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, NULLs, NaNs, distinct values, min, max, mean."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"null{i}"))
        if is_fractional(f.dataType):
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"nan{i}"))
        if isinstance(f.dataType, T.NumericType):
            v = present(df, f.name).cast("double")
            aggs += [F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
                     F.avg(v).alias(f"avg{i}")]
    summary = df.agg(*aggs)
    none = F.lit(None).cast("double")
    fields = []
    for i, f in enumerate(df.schema.fields):
        numeric = isinstance(f.dataType, T.NumericType)
        fields.append((f.name, [
            F.lit(f.name), F.lit(type_name(f.dataType)), F.col("rows"), F.col(f"null{i}"),
            F.col(f"nan{i}") if is_fractional(f.dataType) else F.lit(0).cast("bigint"),
            F.col(f"min{i}") if numeric else none, F.col(f"max{i}") if numeric else none,
            F.col(f"avg{i}") if numeric else none]))
    stats = _explode_summary(summary, fields, "column_name string, data_type string, rows bigint, "
                             "nulls bigint, nans bigint, min_value double, max_value double, "
                             "mean double")
    distinct = distinct_counts(df, df.columns)
    return stats.join(F.broadcast(distinct), "column_name").select(
        "column_name", "data_type", "rows", "nulls", "nans", "distinct_values",
        "min_value", "max_value", "mean")
