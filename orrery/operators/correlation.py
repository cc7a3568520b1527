"""Pearson correlation of many columns and collinearity pruning.

One pass gathers each column's mean and standard deviation; a second pass
assembles the centred, scaled values into a vector and lets Spark ML's
``Correlation`` build the k x k matrix with one tree aggregate. Centring
first keeps the Gramian numerically stable for columns with large offsets.
Only the k x k matrix reaches the driver. A constant column gives NaN with
every other column; the diagonal is 1.0.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_values(df: DataFrame, columns: list[str]) -> list[list[float]]:
    """The k x k Pearson matrix of columns without missing values."""
    k = len(columns)
    if k == 0:
        return []
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")
                     for i, c in enumerate(columns)]).first()
    means = [stats[f"m{i}"] for i in range(k)]
    sds = [stats[f"s{i}"] for i in range(k)]
    constant = [s is None or s == 0 or math.isnan(s) for s in sds]
    scaled = df.select(*[
        (F.lit(0.0) if constant[i] else (F.col(c).cast("double") - means[i]) / sds[i]).alias(f"z{i}")
        for i, c in enumerate(columns)])
    vectors = VectorAssembler(inputCols=[f"z{i}" for i in range(k)], outputCol="v",
                              handleInvalid="error").transform(scaled).select("v")
    matrix = Correlation.corr(vectors, "v", "pearson").first()[0].toArray()
    out = []
    for i in range(k):
        row = []
        for j in range(k):
            if i == j:
                row.append(1.0)
            elif constant[i] or constant[j]:
                row.append(float("nan"))
            else:
                row.append(float(matrix[i][j]))
        out.append(row)
    for i in range(k):
        for j in range(i + 1, k):
            out[j][i] = out[i][j]
    return out


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair, diagonal 1.0, r(a, b) = r(b, a)."""
    values = correlation_values(df, columns)
    rows = [(a, b, values[i][j]) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def correlated_pairs(matrix: DataFrame, columns: list[str], threshold: float = 0.9) -> DataFrame:
    """Unordered pairs with |r| > threshold; col_a is the earlier column."""
    order = matrix.sparkSession.createDataFrame(list(enumerate(columns)), "pos int, name string")
    a = order.withColumnRenamed("pos", "pos_a").withColumnRenamed("name", "col_a")
    b = order.withColumnRenamed("pos", "pos_b").withColumnRenamed("name", "col_b")
    return (matrix.join(F.broadcast(a), "col_a").join(F.broadcast(b), "col_b")
            .where((F.col("pos_a") < F.col("pos_b")) & ~F.isnan("r")
                   & (F.abs("r") > threshold))
            .select("col_a", "col_b", "r", "pos_a", "pos_b"))


def prune_correlated(matrix: DataFrame, columns: list[str], threshold: float = 0.9) -> DataFrame:
    """(column_name, first_partner): each later column of a pair above the threshold.

    A column is dropped when any earlier column qualifies, even one that is
    itself dropped; NaN never drops a column.
    """
    pairs = correlated_pairs(matrix, columns, threshold)
    first = pairs.groupBy("col_b", "pos_b").agg(F.min(F.struct("pos_a", "col_a")).alias("p"))
    return first.select(F.col("col_b").alias("column_name"),
                        F.col("p.col_a").alias("first_partner"))


def pruned_columns(df: DataFrame, columns: list[str], threshold: float = 0.9) -> list[str]:
    """The columns kept after dropping each later column of a correlated pair."""
    values = correlation_values(df, columns)
    dropped = {j for j in range(len(columns)) for i in range(j)
               if not math.isnan(values[i][j]) and abs(values[i][j]) > threshold}
    return [c for j, c in enumerate(columns) if j not in dropped]
