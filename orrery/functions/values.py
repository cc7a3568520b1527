"""Column expressions for missing values, split hashing and long-form reshaping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_fractional(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DoubleType, T.FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(name)
    if is_fractional(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """The value, with NaN turned into NULL so aggregates skip it."""
    c = F.col(name)
    if is_fractional(df.schema[name].dataType):
        return F.when(~F.isnan(c), c)
    return c


def fill_value(df: DataFrame, name: str, value) -> Column:
    """The column with NULL (and NaN) replaced by a constant of its own type.

    Integer columns take the constant truncated toward zero, as a cast does.
    """
    data_type = df.schema[name].dataType
    if value is None:
        return F.col(name)
    if isinstance(data_type, T.IntegralType):
        return F.coalesce(F.col(name), F.lit(int(value)).cast(data_type))
    return F.when(is_missing(df, name), F.lit(float(value)).cast(data_type)) \
        .otherwise(F.col(name))


def split_bucket(name: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket of a row in a seeded hash split.

    The first 8 hex digits of md5('<seed>:' || name), read as an unsigned
    32-bit integer, modulo ``buckets``. It depends on the name alone, so it is
    independent of row order and partitioning, and rows sharing a name land
    in the same bucket.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), name))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def long_form(df: DataFrame, ids: list[str], columns: list[str], name_col: str,
              value_col: str, cast: str | None = None) -> DataFrame:
    """One row per input row and listed column: ids, column name, value."""
    if cast is not None:
        df = df.select(*ids, *[F.col(c).cast(cast).alias(c) for c in columns])
    return df.unpivot(ids, columns, name_col, value_col)


def distinct_key(df: DataFrame, name: str) -> Column:
    """A string that is equal for equal values of a column, NaN being one value.

    Negative zero is folded into zero, as Spark's own grouping does.
    """
    data_type = df.schema[name].dataType
    c = F.col(name)
    if is_fractional(data_type):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")
