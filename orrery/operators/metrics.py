"""Classification metrics from one confusion-count aggregate.

The only pass over the scored rows is ``groupBy(label, prediction).count()``;
all metrics derive from that table of at most classes^2 rows. Classes are the
union of labels and predictions present, so a class that is only predicted
is never lost. A weighted metric weighs each class by its share of true
labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def confusion_counts(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """(label, prediction, n) for the pairs that occur."""
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("n"))


def _by_class(counts: DataFrame) -> DataFrame:
    """Per class: support, predicted, tp and ``cells``, the (prediction, n) of its rows."""
    label, prediction, n = F.col("label").cast("double"), F.col("prediction").cast("double"), F.col("n")
    none = F.lit(0).cast("bigint")
    as_label = F.struct(label.alias("class_value"), n.alias("support"), none.alias("predicted"),
                        F.when(label == prediction, n).otherwise(none).alias("tp"),
                        F.struct(prediction.alias("prediction"), n.alias("n")).alias("cell"))
    as_prediction = F.struct(prediction.alias("class_value"), none.alias("support"), n.alias("predicted"),
                             none.alias("tp"), F.lit(None).cast("struct<prediction: double, n: bigint>").alias("cell"))
    return (counts.select(F.inline(F.array(as_label, as_prediction))).where(F.col("class_value").isNotNull())
            .groupBy("class_value").agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "tp")],
                                        F.collect_list("cell").alias("cells")))


def class_grid(counts: DataFrame) -> DataFrame:
    """Counts for every ordered pair of classes, zero where a pair never occurs."""
    classes = F.collect_list("class_value").over(Window.partitionBy())
    grid = _by_class(counts).withColumn("classes", classes).select(
        F.col("class_value").alias("label"), "cells", F.explode("classes").alias("prediction"))
    here = F.filter("cells", lambda cell: cell["prediction"] == F.col("prediction"))
    return grid.select("label", "prediction", F.aggregate(
        here, F.lit(0).cast("bigint"), lambda total, cell: total + cell["n"]).alias("n"))


def per_class(counts: DataFrame) -> DataFrame:
    """(class_value, support, predicted, tp, precision, recall, f1, weight)."""
    out = _by_class(counts).drop("cells")
    out = out.withColumn("total", F.sum("support").over(Window.partitionBy()))
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    out = out.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(0.0)
    return out.withColumn("f1", f1).withColumn(
        "weight", F.when(F.col("total") > 0, F.col("support") / F.col("total")).otherwise(0.0))


def summary(counts: DataFrame) -> DataFrame:
    """One row: n, accuracy, weighted_f1, weighted_precision, weighted_recall."""
    pc = per_class(counts)
    return pc.agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.try_divide(F.sum("tp"), F.sum("support")), F.lit(0.0)).alias("accuracy"),
        F.coalesce(F.sum(F.col("weight") * F.col("f1")), F.lit(0.0)).alias("weighted_f1"),
        F.coalesce(F.sum(F.col("weight") * F.col("precision")), F.lit(0.0))
        .alias("weighted_precision"),
        F.coalesce(F.sum(F.col("weight") * F.col("recall")), F.lit(0.0)).alias("weighted_recall"))


def evaluate(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Accuracy and weighted metrics of a scored frame in one pass over it."""
    return summary(confusion_counts(df, label, prediction))


def confusion_grid(counts: DataFrame, classes: list) -> DataFrame:
    """One row per true class, one count column per predicted class, for the given classes."""
    absent = counts.sparkSession.createDataFrame([(float(c), float(c), 0) for c in classes],
                                                 "label double, prediction double, n bigint")
    cells = counts.select(F.col("label").cast("double"), F.col("prediction").cast("double"), "n").union(absent)
    label, prediction = F.col("label"), F.col("prediction")
    return (cells.where(label.isin([float(c) for c in classes])).groupBy(label.cast("int").alias("label"))
            .agg(*[F.sum(F.when(prediction == float(c), F.col("n")).otherwise(0)).alias(f"pred_{int(c)}")
                   for c in classes]).orderBy("label"))
