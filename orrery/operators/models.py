"""Splitting, feature preparation, training, tuning and persistence.

Preparation and classifier are saved as one ``PipelineModel``: an input
guard, the fitted means, the fitted category codes, the assembler of the
selected features and the classifier. Batch and stream scoring apply the
same fitted state, so a prediction depends only on the row itself.

Fitting sees only training rows. Correlation pruning and chi-square selection
run as aggregates on them; continuous columns are scored on quantile bins for
the selection only, while the model receives their raw values.
"""

from __future__ import annotations

import math
import time

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import split_bucket
from ..schema import LABEL, MAX_BINS, NAME, NON_FEATURES, STREAM_COLUMNS, error_columns
from . import chisquare, correlation, profile
from .stages import InputGuard, MeanFill, MeanFillModel

SEED = 42
TRAIN_SHARE = 80
SELECTED = 15
CORRELATION_LIMIT = 0.9
SELECTION_BINS = 10
TREE_BINS = MAX_BINS + 1  # a string of MAX_BINS values has one more code, for NULL and unseen ones


def with_side(df: DataFrame, name: str = NAME, seed: int = SEED,
              train_share: int = TRAIN_SHARE) -> DataFrame:
    """Add ``side``: test when the name's hash bucket is ``train_share`` of 100 or more, else train."""
    return df.withColumn("side", F.when(split_bucket(F.col(name), seed) >= train_share, "test")
                         .otherwise("train"))


def split(df: DataFrame, name: str = NAME, seed: int = SEED, train_share: int = TRAIN_SHARE):
    """(train, test) by name hash: reproducible, independent of partitioning. Rows without a name train."""
    held_out = F.coalesce(split_bucket(F.col(name), seed) >= train_share, F.lit(False))
    return df.where(~held_out), df.where(held_out)


def candidate_features(train: DataFrame, label: str = LABEL, columns=STREAM_COLUMNS):
    """(numeric, strings, high-cardinality strings) usable as features.

    Identifiers, the revision date, two sparse measurements, error bars and
    the label are never features; strings with more than ``MAX_BINS`` values
    cannot be tree features and are reported instead.
    """
    excluded = set(NON_FEATURES) | set(error_columns(columns)) | {label}
    usable = [c for c in columns if c in train.columns and c not in excluded]
    numeric = [c for c in usable if isinstance(train.schema[c].dataType, T.NumericType)]
    strings = [c for c in usable if isinstance(train.schema[c].dataType, T.StringType)]
    counts = {r.column_name: r.distinct_values
              for r in profile.distinct_counts(train, strings).collect()}
    wide = [c for c in strings if counts.get(c, 0) > MAX_BINS]
    return numeric, [c for c in strings if c not in wide], wide


def _bins(df: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """Quantile cut points per continuous column, from one sketch pass."""
    if not columns:
        return {}
    probs = [i / SELECTION_BINS for i in range(1, SELECTION_BINS)]
    row = df.agg(*[F.percentile_approx(F.col(c), probs, 1000).alias(f"b{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: sorted(set(row[f"b{i}"] or [])) for i, c in enumerate(columns)}


def _binned(col: str, cuts: list[float]):
    expr = F.lit(0)
    for cut in cuts:
        expr = expr + F.when(F.col(col) > cut, 1).otherwise(0)
    return expr.alias(col)


class Preparation:
    """Fitted preparation: stages, feature order and the selection report."""

    def __init__(self, stages, features, report):
        self.stages = stages
        self.features = features
        self.report = report

    def model(self, classifier=None) -> PipelineModel:
        assembler = VectorAssembler(inputCols=self.features, outputCol="features",
                                    handleInvalid="error")
        stages = list(self.stages) + [assembler]
        if classifier is not None:
            stages.append(classifier)
        return PipelineModel(stages=stages)


def fit_preparation(train: DataFrame, label: str = LABEL, k: int = SELECTED) -> Preparation:
    """Fit means, codes, pruning and chi-square selection on training rows."""
    numeric, strings, wide = candidate_features(train, label)
    guard = InputGuard.of(train, numeric + strings)
    fill = MeanFill(inputCols=numeric, fallback=0.0).fit(train)
    stages = [guard, fill]
    indexed = [c + "_indexed" for c in strings]
    if strings:
        indexer = StringIndexer(inputCols=strings, outputCols=indexed, handleInvalid="keep",
                                stringOrderType="frequencyDesc").fit(fill.transform(train))
        stages.append(indexer)
    prepared = PipelineModel(stages=stages).transform(train)
    order = [c + "_indexed" if c in strings else c
             for c in STREAM_COLUMNS if c in numeric or c in strings]
    prepared = prepared.select(label, *order).persist()
    try:
        kept = correlation.pruned_columns(prepared, order, CORRELATION_LIMIT)
        continuous = [c for c in kept if isinstance(prepared.schema[c].dataType,
                                                    (T.DoubleType, T.FloatType))
                      and not c.endswith("_indexed")]
        cuts = _bins(prepared, continuous)
        scored_input = prepared.select(label, *[
            _binned(c, cuts[c]) if c in cuts else F.col(c) for c in kept])
        scores = chisquare.chi_square_scores(scored_input, kept, label)
        chosen = {r.feature for r in chisquare.select_k_best(scores, k).collect()}
        features = [c for c in kept if c in chosen]
        report = {"numeric": numeric, "strings": strings, "high_cardinality": wide,
                  "after_pruning": kept, "selected": features}
    finally:
        prepared.unpersist()
    return Preparation(stages, features, report)


def refit_preparation(model: PipelineModel, rows: DataFrame) -> PipelineModel:
    """The model with means and category codes fitted on ``rows``; features and classifier stay."""
    stages = []
    for stage in model.stages:
        if isinstance(stage, MeanFillModel):
            stage = MeanFill(inputCols=list(stage.values()), fallback=0.0).fit(rows)
        elif isinstance(stage, StringIndexerModel):
            stage = StringIndexer(inputCols=stage.getInputCols(), outputCols=stage.getOutputCols(), handleInvalid="keep",
                                  stringOrderType="frequencyDesc").fit(rows)
        stages.append(stage)
    return PipelineModel(stages=stages)


def tree(max_depth: int = 5, min_instances: int = 1, label: str = LABEL):
    return DecisionTreeClassifier(labelCol=label, featuresCol="features", impurity="gini",
                                  maxDepth=max_depth, maxBins=TREE_BINS,
                                  minInstancesPerNode=min_instances, seed=SEED)


def forest(label: str = LABEL):
    return RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=20,
                                  maxDepth=5, maxBins=TREE_BINS, impurity="gini", seed=SEED)


def logistic(label: str = LABEL):
    return LogisticRegression(labelCol=label, featuresCol="features", family="multinomial",
                              maxIter=10, regParam=0.0, elasticNetParam=0.0, fitIntercept=True)


def fit_timed(estimator, data: DataFrame):
    """(model, wall seconds of that fit alone)."""
    start = time.perf_counter()
    model = estimator.fit(data)
    return model, time.perf_counter() - start


def scored(model, df: DataFrame, keep: list[str]) -> DataFrame:
    """The columns to keep as they came, without the means that the model fills in, and its output as doubles."""
    out = model.transform(df.withColumn("_kept", F.struct(*keep)))
    return out.select("_kept.*", F.col("prediction").cast("double").alias("prediction"),
                      vector_to_array("probability").alias("probability"))


def fold_column(df: DataFrame, folds: int = 3, name: str = NAME) -> DataFrame:
    """Add ``fold`` in 0..folds-1 from a hash of the name, so names share a fold."""
    return df.withColumn("fold", split_bucket(F.col(name), SEED + 1, folds).cast("int"))


def cross_validate(prepared: DataFrame, depths=(5, 10, 15), leaf_sizes=(1, 2, 4),
                   folds: int = 3, label: str = LABEL, parallelism: int = 3):
    """Grid search on mean fold accuracy; returns (cv model, settings, metrics, best index).

    Ties go to the earlier setting: smaller depth, then smaller leaf size.
    """
    base = tree(label=label)
    grid = (ParamGridBuilder().addGrid(base.maxDepth, list(depths))
            .addGrid(base.minInstancesPerNode, list(leaf_sizes)).build())
    evaluator = MulticlassClassificationEvaluator(labelCol=label, predictionCol="prediction",
                                                  metricName="accuracy")
    cv = CrossValidator(estimator=base, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol="fold", parallelism=parallelism, seed=SEED)
    model = cv.fit(prepared)
    settings = [(pm[base.maxDepth], pm[base.minInstancesPerNode]) for pm in grid]
    metrics = list(model.avgMetrics)
    ranked = sorted(range(len(settings)),
                    key=lambda i: (-_finite(metrics[i]), settings[i][0], settings[i][1]))
    return model, settings, metrics, ranked[0]


def _finite(x: float) -> float:
    return x if x is not None and not math.isnan(x) else -1.0
