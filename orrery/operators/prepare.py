"""Cleaning and encoding: mean and constant fills, imputation, category codes.

Fitted state is small and explicit: a mean per numeric column, and a category
dictionary kept as a DataFrame (column_name, value, n, code). Dictionaries of
identifier-like columns can be as large as the table, so they are ranked with
a distributed sort and applied with joins, never gathered on the driver. Only
the commonest values, which would crowd single tasks of a join, are looked up
inside the projection.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions.values import fill_value
from ..session import run_dir, shared_root
from .profile import mean_values
from .quantiles import lower_medians

# So many of a column's commonest values are looked up without a join; any other
# value stands in less than one of so many rows.
COMMON_CODES = 100


def truncated(value: float | None, data_type: T.DataType):
    """A fill value in the column's type: integers truncate toward zero."""
    if value is None:
        return None
    if isinstance(data_type, T.IntegralType):
        return int(math.trunc(value))
    return float(value)


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace NULL and NaN in place; columns mapped to None stay as they are."""
    exprs = []
    for f in df.schema.fields:
        if f.name in values and values[f.name] is not None:
            exprs.append(fill_value(df, f.name, truncated(values[f.name], f.dataType))
                         .alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def fill_mean(df: DataFrame, columns: list[str], default: float | None = None):
    """Fill each column with its mean; returns (frame, fills).

    A column without any value keeps its NULLs, or takes ``default``.
    """
    means = mean_values(df, columns)
    fills = {c: (m if m is not None else default) for c, m in means.items()}
    return fill_with(df, fills), fills


def fill_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL and NaN become 0 in the listed numeric columns."""
    return fill_with(df, {c: 0 for c in columns})


def impute(df: DataFrame, columns: list[str], strategy: str = "mean", suffix: str = "_imputed"):
    """Add ``<c>_imputed`` copies filled by mean or exact lower median.

    Returns (frame with the copies appended, fill values).
    """
    if strategy == "mean":
        fills = mean_values(df, columns)
    elif strategy == "median":
        fills = lower_medians(df, columns)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    extra = []
    for c in columns:
        data_type = df.schema[c].dataType
        value = truncated(fills[c], data_type)
        extra.append((fill_value(df, c, value) if value is not None else F.col(c))
                     .alias(c + suffix))
    return df.select("*", *extra), fills


def rank_within(df: DataFrame, group: list[str], order: list) -> DataFrame:
    """Add ``rank``: the 0-based position of each row within its group.

    A distributed global sort: range partitioning on (group, order), a sort
    within each partition, and partition offsets from a table with one row per
    partition. ``monotonically_increasing_id`` carries the partition index in
    its upper bits and the position within the partition in its lower 33 bits.
    The ordered rows are checkpointed once, so the ids cannot change between
    the two uses; no group, however large, is gathered into one task.
    """
    keys = [F.col(g) for g in group] + list(order)
    ordered = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
               .withColumn("_id", F.monotonically_increasing_id()))
    shared_root(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    ordered = (ordered.withColumn("_pid", F.shiftright("_id", 33))
               .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    placed = ordered.join(F.broadcast(offsets), "_pid").withColumn(
        "_pos", F.col("_offset") + F.col("_local"))
    starts = placed.groupBy(*group).agg(F.min("_pos").alias("_start"))
    return (placed.join(F.broadcast(starts), group)
            .withColumn("rank", F.col("_pos") - F.col("_start"))
            .drop("_id", "_pid", "_local", "_offset", "_pos", "_start"))


def category_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n, code) for every string column.

    Codes rank distinct non-NULL values by descending count, ties by ascending
    code-point order (exact comparison: case, spaces and accents count). One
    extra row per column has value NULL, its NULL count (possibly 0) and the
    code equal to the number of distinct values, which unseen values share.
    """
    spark = df.sparkSession
    pairs = df.select(*columns).unpivot([], columns, "column_name", "value")
    folder = run_dir(spark, "categories")
    pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    seen = counts.where(F.col("value").isNotNull())
    ranked = rank_within(seen, ["column_name"],
                         [F.col("n").desc(), F.col("value").asc()])
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    sizes = seen.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_values"))
    nulls = (names.join(sizes, "column_name", "left")
             .join(counts.where(F.col("value").isNull()).select("column_name", "n"),
                   "column_name", "left")
             .select("column_name", F.lit(None).cast("string").alias("value"),
                     F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                     F.coalesce("n_values", F.lit(0)).cast("int").alias("code")))
    coded = ranked.select("column_name", "value", "n", F.col("rank").cast("int").alias("code"))
    # Read from a file, the dictionary has a known size, by which Spark chooses how to join it.
    coded.unionByName(nulls).write.parquet(f"{folder}/codes")
    return spark.read.parquet(f"{folder}/codes")


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Number of distinct non-NULL values per column (the code of NULL)."""
    rows = dictionary.where(F.col("value").isNull()).select("column_name", "code").collect()
    return {r.column_name: int(r.code) for r in rows}


def encode_categories(df: DataFrame, dictionary: DataFrame, columns: list[str],
                      suffix: str = "_indexed", keep_original: bool = False) -> DataFrame:
    """Append ``<c>_indexed`` (double) codes; NULL and unseen values get the extra code.

    The commonest values of each column are looked up in the projection, and the
    others joined. Rows with a common value or NULL have nothing to find in the
    join; they are spread over its tasks. The string columns are dropped unless
    ``keep_original``.
    """
    sizes = dictionary_sizes(dictionary)
    common = (F.col("code") < COMMON_CODES) & (F.col("n") > 1)
    known = dictionary.where(F.col("column_name").isin(columns) & F.col("value").isNotNull())
    rare = {r.column_name for r in known.where(~common).select("column_name").distinct().collect()}
    entries: dict[str, list] = {c: [] for c in columns}
    for r in known.where(common).select("column_name", "value", "code").collect():
        entries[r.column_name] += [F.lit(r.value), F.lit(float(r.code))]
    out = df
    lookups = []
    for c in columns:
        code = F.try_element_at(F.create_map(*entries[c]), F.col(c)) if entries[c] else F.lit(None).cast("double")
        if c in rare:
            out = out.withColumn("_common", code)
            codes = known.where(~common & (F.col("column_name") == c)).select(
                F.concat(F.lit("="), "value").alias("_key"), F.col("code").cast("double").alias("_rare"))
            # One key of text: of two keys, Spark would drop one that is constant on one side.
            sought = F.col("_common").isNull() & F.col(c).isNotNull()
            keyed = out.withColumn("_key", F.when(sought, F.concat(F.lit("="), c)).otherwise(F.monotonically_increasing_id().cast("string")))
            out = keyed.join(codes, "_key", "left").withColumn(f"_code_{c}", F.coalesce("_common", "_rare")) \
                .drop("_key", "_common", "_rare")
            code = F.col(f"_code_{c}")
        lookups.append(F.coalesce(code, F.lit(float(sizes.get(c, 0)))).alias(c + suffix))
    kept = [F.col(f.name) for f in df.schema.fields if keep_original or f.name not in columns]
    return out.select(*kept, *lookups)
