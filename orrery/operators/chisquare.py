"""Chi-square independence scores of discrete features against a label.

The contingency counts of all features come from one aggregate over a
(feature, value, label) stream; map-side partial aggregation leaves at most
one row per cell and task, so a dominant value is no hot spot. Everything
after that runs on the small table of cells. Using
sum over all cells of (O - E)^2 / E
  = sum over observed cells of (O - E)^2 / E + (N - sum over observed cells of E),
empty cells never have to be materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.chi2 import chi2_sf
from ..functions.values import distinct_key


def contingency(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """(feature, value, is_null, _label, o) cells; NULL is a value of its own."""
    keyed = df.select(F.col(label).alias("_label"),
                      *[distinct_key(df, c).alias(c) for c in features])
    cells = keyed.unpivot(["_label"], features, "feature", "value")
    # NULL is a category of its own; an explicit flag keeps the later joins equi-joins.
    cells = cells.select("feature", "_label", F.col("value").isNull().alias("is_null"),
                         F.coalesce("value", F.lit("")).alias("value"))
    return cells.groupBy("feature", "value", "is_null", "_label") \
        .agg(F.count(F.lit(1)).alias("o"))


def chi_square_scores(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """(feature, statistic, degrees_of_freedom, p_value) per feature, in feature order."""
    cells = contingency(df, features, label)
    rows_total = cells.groupBy("feature", "value", "is_null").agg(F.sum("o").alias("rt"))
    cols_total = cells.groupBy("feature", "_label").agg(F.sum("o").alias("ct"))
    n_total = cells.groupBy("feature").agg(F.sum("o").alias("n"))
    dims = (rows_total.groupBy("feature").agg(F.count(F.lit(1)).alias("n_values"))
            .join(cols_total.groupBy("feature").agg(F.count(F.lit(1)).alias("n_labels")),
                  "feature"))
    joined = (cells.join(rows_total, ["feature", "value", "is_null"])
              .join(cols_total, ["feature", "_label"])
              .join(n_total, "feature")
              .withColumn("e", F.col("rt") * F.col("ct") / F.col("n")))
    per = joined.groupBy("feature").agg(
        F.sum((F.col("o") - F.col("e")) ** 2 / F.col("e")).alias("observed_part"),
        F.sum("e").alias("e_seen"), F.first("n").alias("n"))
    order = df.sparkSession.createDataFrame(list(enumerate(features)), "pos int, feature string")
    scores = (per.join(dims, "feature").join(F.broadcast(order), "feature")
              .select("feature", "pos",
                      (F.col("observed_part") + F.greatest(F.col("n") - F.col("e_seen"),
                                                           F.lit(0.0))).alias("statistic"),
                      ((F.col("n_values") - 1) * (F.col("n_labels") - 1))
                      .cast("int").alias("degrees_of_freedom")))
    return scores.withColumn("p_value", chi2_sf("statistic", "degrees_of_freedom")).select(
        "feature", "statistic", "degrees_of_freedom", "p_value", "pos")


def select_k_best(scores: DataFrame, k: int = 15) -> DataFrame:
    """(feature, slot): the k smallest p-values, ties to the earlier feature.

    slot is the position among the kept features in feature order.
    """
    best = Window.orderBy(F.col("p_value").asc_nulls_last(), "pos")
    kept = scores.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k)
    return kept.withColumn("slot", (F.row_number().over(Window.orderBy("pos")) - 1)
                           .cast("int")).select("feature", "slot")
