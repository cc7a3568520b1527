"""How far the values of one table have moved from those of another, column by column.

Every value becomes one row of (column, value) with its count on either side, so
repeats cost nothing after the first aggregate. Numbers are then compared by their
cumulative shares: the counts are sorted in ranges, summed within each range, and
the sums of earlier ranges are added from a table with one row for each range and
column. No column is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import present
from ..session import run_dir


def _values(df: DataFrame, columns: list[str], known: int, new: int) -> DataFrame:
    """(place, number, text, known, new) for each column of each row; a missing value has neither number nor text."""
    def value(place: int, name: str):
        kind, held = df.schema[name].dataType, present(df, name)
        text = held if isinstance(kind, T.StringType) else F.lit(None)
        number = F.unix_date(held) if isinstance(kind, T.DateType) else F.lit(None) if isinstance(kind, T.StringType) else held
        return F.struct(F.lit(place).alias("place"), number.cast("double").alias("number"), text.cast("string").alias("text"))

    rows = df.select(F.explode(F.array(*[value(i, c) for i, c in enumerate(columns)])).alias("v"))
    return rows.select("v.*", F.lit(known).cast("long").alias("known"), F.lit(new).cast("long").alias("new"))


def drift(known: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each column: missing shares of both tables, share of unseen values, and distance.

    ``distance`` is the largest difference between the cumulative shares of numbers and
    dates, and half the sum of the differences between the shares of texts; 0 if both
    tables hold every value equally often, 1 if they have none in common. NULL and NaN are
    missing. A share of nothing is NULL, and so is the distance from or to nothing.
    """
    spark = known.sparkSession
    path = run_dir(spark, "drift")
    counts = (_values(known, columns, 1, 0).union(_values(new, columns, 0, 1)).groupBy("place", "number", "text")
              .agg(F.sum("known").alias("known"), F.sum("new").alias("new")))
    # Ranges are numbered in the written table, as they could be cut anew if they were computed again.
    (counts.repartitionByRange("place", "number", "text").withColumn("range", F.spark_partition_id()).write.parquet(path))
    counts = spark.read.parquet(path)
    held = F.col("number").isNotNull() | F.col("text").isNotNull()
    sides = ("known", "new")

    totals = counts.groupBy("place").agg(
        *[F.sum(F.when(held, F.col(s)).otherwise(0)).alias(f"{s}_values") for s in sides],
        *[F.sum(F.when(~held, F.col(s)).otherwise(0)).alias(f"{s}_missing") for s in sides],
        F.sum(F.when(held & (F.col("known") == 0), F.col("new")).otherwise(0)).alias("unseen_values"))

    ranges = counts.where(held).groupBy("place", "range").agg(*[F.sum(s).alias(f"{s}_range") for s in sides])
    earlier = Window.partitionBy("place").orderBy("range")
    ranges = ranges.select("place", "range", *[(F.sum(f"{s}_range").over(earlier) - F.col(f"{s}_range")).alias(f"{s}_before") for s in sides])
    inside = Window.partitionBy("place", "range").orderBy("number", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (counts.where(held).withColumns({f"{s}_here": F.sum(s).over(inside) for s in sides})
            .join(ranges, ["place", "range"]).join(totals, "place"))

    def difference(known_count, new_count):
        return F.abs(F.try_divide(known_count, F.col("known_values")) - F.try_divide(new_count, F.col("new_values")))

    steps = F.when(F.col("number").isNotNull(), difference(F.col("known_before") + F.col("known_here"), F.col("new_before") + F.col("new_here")))
    moved = F.when(F.col("text").isNotNull(), difference(F.col("known"), F.col("new")))
    half = F.sum(moved) / 2
    distances = sums.groupBy("place").agg(F.coalesce(F.max(steps), F.when(half > 1, 1.0).otherwise(half)).alias("distance"))
    names = spark.createDataFrame(list(enumerate(columns)), "place int, column_name string")
    return names.join(totals, "place", "left").join(distances, "place", "left").select(
        "column_name", *[F.try_divide(F.col(f"{s}_missing"), F.col(f"{s}_missing") + F.col(f"{s}_values")).alias(f"{s}_missing") for s in sides],
        F.try_divide("unseen_values", "new_values").alias("unseen"), "distance")
