"""How much a model relies on each of its features: accuracy with one of them shuffled."""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .models import SEED
from .prepare import rank_within
from .stages import InputGuard


def selected_columns(model: PipelineModel) -> list[str]:
    """The input columns behind the slots of the model's feature vector."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    return [name.removesuffix("_indexed") for name in assembler.getInputCols()]


def shuffled_variants(numbered: DataFrame, label: str, needed: list[str], features: list[str], seed: int = SEED) -> DataFrame:
    """Every row once as it is (``feature`` NULL) and once for each feature, with that one value taken from another row.

    ``numbered`` has the rows with their ``rank``, from 0 without gaps.
    """
    n = numbered.count()
    # The first variant keeps all values; the others each take one from another row.
    draw = random.Random(seed)
    shifts = [(None, 0), *((feature, draw.randrange(1, max(n, 2))) for feature in features)]
    steps = F.array(*[F.struct(F.lit(f).cast("string").alias("feature"), F.lit(shift).cast("long").alias("shift")) for f, shift in shifts])
    variants = numbered.select("*", F.explode(steps).alias("v")).select("*", "v.feature", F.pmod(F.col("rank") + F.col("v.shift"), F.lit(max(n, 1))).alias("_from"))
    donors = numbered.select(F.col("rank").alias("_from"), F.struct(*features).alias("_donor"))
    # Well compressed rows look small enough to broadcast, but take many times that size in the driver's memory.
    return variants.join(donors.hint("merge"), "_from").select(
        "feature", label, *[F.when(F.col("feature") == c, F.col(f"_donor.{c}")).otherwise(F.col(c)).alias(c) if c in features else c for c in needed])


def shuffled_accuracy(model: PipelineModel, rows: DataFrame, label: str, seed: int = SEED) -> DataFrame:
    """One row for each feature: accuracy, shuffled_accuracy and accuracy_drop.

    The rows stand in a random order that depends on the seed and their contents. To
    shuffle a feature, every row takes its value from the row a number of places
    further on, another number for each feature. All features are shuffled in one join
    and scored in one pass; NULLs move like other values.
    """
    spark = rows.sparkSession
    features = selected_columns(model)
    guard = next(s for s in model.stages if isinstance(s, InputGuard))
    needed = [name for name, _ in guard.required()]
    path = run_dir(spark, "importance")
    mixed = F.xxhash64(F.lit(seed), *needed, label)
    rank_within(rows.select(label, *needed, F.lit(0).alias("_all"), mixed.alias("_mixed")), ["_all"], [F.col("_mixed")]) \
        .drop("_all", "_mixed").write.parquet(path)
    given = shuffled_variants(spark.read.parquet(path), label, needed, features, seed)
    correct = F.avg(F.when(F.col("prediction") == F.col(label), 1.0).otherwise(0.0))
    scores = {r.feature: r.score for r in model.transform(given).groupBy("feature").agg(correct.alias("score")).collect()}
    whole = scores.get(None)
    return spark.createDataFrame([(f, whole, scores[f], whole - scores[f]) for f in features if f in scores],
                                 "feature string, accuracy double, shuffled_accuracy double, accuracy_drop double")
