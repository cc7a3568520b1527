"""Training, tuning, evaluation and batch scoring of the habitability model."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import importance, metrics, models
from ..schema import LABEL, NAME, STREAM_COLUMNS
from ..session import folders_in, keyed_dir, path_exists, run_dir
from ..sources.catalog import read_catalog
from .csv import read_catalog_csv


log = logging.getLogger(__name__)


def _split_catalog(spark: SparkSession, sf_dir: str):
    catalog = read_catalog(spark, sf_dir)
    train, test = models.split(catalog)
    return catalog, train.persist(), test


def model_path(spark: SparkSession, sf_dir: str) -> str:
    """Where the habitability model fitted on this folder's catalog is kept."""
    return keyed_dir(spark, "models/habitability", sf_dir)


def fit_habitability_model(train: DataFrame):
    """(PipelineModel of preparation and tree, preparation)."""
    prep = models.fit_preparation(train)
    prepared = prep.model().transform(train).select(LABEL, "features").persist()
    try:
        tree = models.tree().fit(prepared)
    finally:
        prepared.unpersist()
    return prep.model(tree), prep


def train_and_save(spark: SparkSession, sf_dir: str) -> str:
    _, train, _ = _split_catalog(spark, sf_dir)
    try:
        model, _ = fit_habitability_model(train)
    finally:
        train.unpersist()
    path = model_path(spark, sf_dir)
    model.write().overwrite().save(path)
    return path


def load_habitability_model(spark: SparkSession, sf_dir: str) -> PipelineModel:
    """The saved model for this folder, trained and saved first if missing."""
    path = model_path(spark, sf_dir)
    if not path_exists(spark, f"{path}/metadata"):
        train_and_save(spark, sf_dir)
    return PipelineModel.load(path)


def train_habitability_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the model; returns the held-out rows with their predictions and logs their accuracy."""
    path = train_and_save(spark, sf_dir)
    _, test = models.split(read_catalog(spark, sf_dir))
    run = run_dir(spark, "held_out")
    PipelineModel.load(path).transform(test).select(
        NAME, LABEL, F.col("prediction").cast("double").alias("prediction")).write.parquet(run)
    held_out = spark.read.parquet(run)
    found = metrics.evaluate(held_out, LABEL).first()
    log.info("held-out accuracy %.4f over %d rows", found.accuracy, found.n)
    return held_out


def _prepared_split(spark: SparkSession, sf_dir: str):
    _, train, test = _split_catalog(spark, sf_dir)
    prep = models.fit_preparation(train)
    assemble = prep.model()
    prepared_train = assemble.transform(train).select(NAME, LABEL, "features").persist()
    prepared_train.count()  # computed while its source is still cached
    train.unpersist()
    prepared_test = assemble.transform(test).select(NAME, LABEL, "features")
    return prepared_train, prepared_test


def _train_and_score(spark: SparkSession, sf_dir: str, estimator) -> DataFrame:
    prepared_train, prepared_test = _prepared_split(spark, sf_dir)
    model = estimator.fit(prepared_train)
    out = models.scored(model, prepared_test, [NAME, LABEL])
    path = run_dir(spark, "scored")
    out.write.parquet(path)
    prepared_train.unpersist()
    return spark.read.parquet(path)


def train_decision_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _train_and_score(spark, sf_dir, models.tree(5, 1))


def train_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _train_and_score(spark, sf_dir, models.forest())


def train_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _train_and_score(spark, sf_dir, models.logistic())


def compare_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepared_train, prepared_test = _prepared_split(spark, sf_dir)
    test = prepared_test.persist()
    rows = []
    for name, estimator in [("random_forest", models.forest()),
                            ("logistic_regression", models.logistic()),
                            ("decision_tree", models.tree(5, 1))]:
        model, seconds = models.fit_timed(estimator, prepared_train)
        acc = metrics.evaluate(model.transform(test), LABEL).first().accuracy
        rows.append((name, float(acc), float(seconds)))
    prepared_train.unpersist()
    test.unpersist()
    return spark.createDataFrame(rows, "model string, accuracy double, fit_seconds double")


def _tune(spark: SparkSession, sf_dir: str):
    _, train, test = _split_catalog(spark, sf_dir)
    prep = models.fit_preparation(train)
    assemble = prep.model()
    prepared = models.fold_column(assemble.transform(train)).select(
        NAME, LABEL, "features", "fold").persist()
    cv_model, settings, cv_metrics, best = models.cross_validate(prepared)
    winner = models.tree(*settings[best])
    refit = cv_model.bestModel if cv_model.bestModel.getMaxDepth() == settings[best][0] and \
        cv_model.bestModel.getMinInstancesPerNode() == settings[best][1] else winner.fit(prepared)
    prepared.unpersist()
    train.unpersist()
    return prep, test, settings, cv_metrics, best, refit


def tuning_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, _, settings, cv_metrics, best, _ = _tune(spark, sf_dir)
    rows = [(d, m, float(a), i == best) for i, ((d, m), a) in enumerate(zip(settings, cv_metrics))]
    return spark.createDataFrame(
        rows, "max_depth int, min_instances int, cv_accuracy double, is_best boolean")


def tune_decision_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    prep, test, settings, cv_metrics, best, refit = _tune(spark, sf_dir)
    model = prep.model(refit)
    model.write().overwrite().save(run_dir(spark, "tuned_model"))
    summary = metrics.evaluate(model.transform(test), LABEL).first()
    depth, leaf = settings[best]
    return spark.createDataFrame(
        [(depth, leaf, float(cv_metrics[best]), summary.accuracy, summary.weighted_f1,
          summary.weighted_precision, summary.weighted_recall)],
        "max_depth int, min_instances int, cv_accuracy double, accuracy double, "
        "weighted_f1 double, weighted_precision double, weighted_recall double")


def evaluate_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    model = load_habitability_model(spark, sf_dir)
    _, test = models.split(read_catalog(spark, sf_dir))
    return metrics.evaluate(model.transform(test), LABEL)


def score_catalog_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    model = load_habitability_model(spark, sf_dir)
    catalog = read_catalog(spark, sf_dir)
    return models.scored(model, catalog, [NAME, "P_UPDATE", LABEL])


def export_scoring_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, train, test = _split_catalog(spark, sf_dir)
    model, _ = fit_habitability_model(train)
    train.unpersist()
    base = run_dir(spark, "export_scoring_model")
    model.write().save(f"{base}/model")
    reloaded = PipelineModel.load(f"{base}/model")
    # Both models take the raw row, side by side, so nothing has to be joined.
    before = model.transform(test.withColumn("_raw", F.struct("*"))).select("_raw.*", F.col("prediction").alias("prediction_before"))
    return reloaded.transform(before).select(NAME, LABEL, "prediction_before", F.col("prediction").alias("prediction_after"))


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much the saved model's held-out accuracy falls when one feature is shuffled."""
    _, test = models.split(read_catalog(spark, sf_dir))
    return importance.shuffled_accuracy(load_habitability_model(spark, sf_dir), test, LABEL)


def challenge(current: PipelineModel, rows: DataFrame, more: DataFrame, folder: str) -> DataFrame:
    """Fit a candidate on two sources and save the better model as a new version in ``folder``.

    Both models score the held-out rows of both sources. The candidate must be more
    accurate than the current model, which was fitted on ``rows`` alone, to replace it.
    """
    spark = rows.sparkSession
    both = rows.select(*STREAM_COLUMNS).unionByName(more.select(*STREAM_COLUMNS))
    train, test = (side.persist() for side in models.split(both))
    try:
        fitted = {"current": current, "candidate": fit_habitability_model(train)[0]}
        found = {name: metrics.evaluate(model.transform(test), LABEL).first() for name, model in fitted.items()}
        train_rows = {"current": models.split(rows)[0].count(), "candidate": train.count()}
    finally:
        train.unpersist()
        test.unpersist()
    chosen = max(fitted, key=lambda name: (found[name].accuracy, name == "current"))
    version = f"{folder}/{len(folders_in(spark, folder)):06d}-{uuid4().hex}"
    fitted[chosen].write().save(version)
    report = spark.createDataFrame(
        [(name, train_rows[name], f.n, f.accuracy, f.weighted_f1, name == chosen) for name, f in found.items()],
        "model string, train_rows long, test_rows long, accuracy double, weighted_f1 double, chosen boolean")
    report.coalesce(1).write.parquet(f"{version}/comparison")  # written last: a version with it is complete
    return report


def versions_path(spark: SparkSession, sf_dir: str) -> str:
    """Where retraining keeps the models it has chosen."""
    return keyed_dir(spark, "models/habitability_versions", sf_dir)


def load_adopted_model(spark: SparkSession, sf_dir: str) -> PipelineModel:
    """The model that the last retraining chose; retrains first if there has been none."""
    folder = versions_path(spark, sf_dir)

    def complete() -> list[str]:
        return sorted(v for v in folders_in(spark, folder) if path_exists(spark, f"{folder}/{v}/comparison/_SUCCESS"))

    if not complete():
        retrain_with_exports(spark, sf_dir)
    return PipelineModel.load(f"{folder}/{complete()[-1]}")


def retrain_with_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain on the catalog and newly exported planets, and adopt the new model only if it is better."""
    exports = read_catalog_csv(spark, sf_dir)
    return challenge(load_habitability_model(spark, sf_dir), read_catalog(spark, sf_dir),
                     exports.where(F.col(NAME).isNotNull() & F.col(LABEL).isNotNull()),
                     versions_path(spark, sf_dir))


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    catalog = models.with_side(read_catalog(spark, sf_dir))
    return catalog.select(NAME, "P_UPDATE", LABEL, "side")


def split_class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    catalog = models.with_side(read_catalog(spark, sf_dir))
    return catalog.groupBy("side", LABEL).agg(F.count(F.lit(1)).alias("n"))


# Reference SQL of the split over a view named planet_catalog.
SPLIT_SIDE_SQL = ("CASE WHEN ('0x' || substr(md5('42:' || P_NAME), 1, 8))::UBIGINT % 100 >= 80 "
                  "THEN 'test' ELSE 'train' END")

TRAIN_TEST_SPLIT_SQL = f"""
SELECT P_NAME, P_UPDATE, P_HABITABLE, {SPLIT_SIDE_SQL} AS side FROM planet_catalog"""

SPLIT_CLASS_COUNTS_SQL = f"""
SELECT {SPLIT_SIDE_SQL} AS side, P_HABITABLE, count(*)::BIGINT AS n
FROM planet_catalog GROUP BY 1, 2"""
