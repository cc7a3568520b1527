"""Versions of records that follow each other in time.

One key may own a large part of all records, so no task ever takes a whole key.
Records are sorted into ranges of (key, time). Versions are numbered inside each
range; a table with one row for each key and range tells how many came before,
and whether the first one continues the last one of the range before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir


def versions(rows: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """One row for each run of neighbouring records of a key that agree in all ``fields``.

    Returns ``key``, ``version`` from 1 upwards, ``valid_from`` and ``valid_to`` (the first
    time of this version and of the next), ``records`` and the other fields. ``order``
    starts with the time. NULL equals NULL and NaN equals NaN. Rows without a key are left out.
    """
    spark, time = rows.sparkSession, order[0]
    others = [f for f in fields if f != key]
    path = run_dir(spark, "versions")
    content = F.struct(*others).alias("_content")
    (rows.where(F.col(key).isNotNull()).select(key, *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], content)
     .repartitionByRange(key, *[f"_o{i}" for i in range(len(order))])
     .withColumn("_range", F.spark_partition_id()).write.parquet(f"{path}/sorted"))
    placed = spark.read.parquet(f"{path}/sorted")

    inside = Window.partitionBy(key, "_range").orderBy(*[f"_o{i}" for i in range(len(order))])
    starts = F.when(F.row_number().over(inside) == 1, 1) \
        .when(F.lag("_content").over(inside).eqNullSafe(F.col("_content")), 0).otherwise(1)
    pieces = (placed.withColumn("_starts", starts).withColumn("_piece", F.sum("_starts").over(inside))
              .groupBy(key, "_range", "_piece").agg(F.min("_o0").alias("valid_from"), F.count(F.lit(1)).alias("records"),
                                                    F.first("_content").alias("_content")))
    pieces.write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")

    ranges = pieces.groupBy(key, "_range").agg(
        F.max("_piece").alias("_n"), F.min_by("_content", "_piece").alias("_first"), F.max_by("_content", "_piece").alias("_last"))
    along = Window.partitionBy(key).orderBy("_range")
    continues = F.when(F.row_number().over(along) == 1, 0) \
        .when(F.lag("_last").over(along).eqNullSafe(F.col("_first")), 1).otherwise(0)
    before = (ranges.withColumn("_continues", continues)
              .select(key, "_range", (F.sum(F.col("_n") - F.col("_continues")).over(along) - F.col("_n")).alias("_before")))
    found = (pieces.join(before, [key, "_range"]).groupBy(key, (F.col("_before") + F.col("_piece")).alias("version"))
             .agg(F.min("valid_from").alias("valid_from"), F.sum("records").alias("records"), F.first("_content").alias("_content")))
    following = found.select(key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return found.join(following, [key, "version"], "left").select(
        key, "version", "valid_from", "valid_to", "records", *[F.col("_content")[f].alias(f) for f in others])
