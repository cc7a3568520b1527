"""Drift of the feed, reliance on features and retraining, against brute force."""

import datetime
import math
from bisect import bisect_right

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import functions as F

from orrery.operators import drift, importance
from orrery.operators import models as M
from orrery.plans import csv as csv_jobs
from orrery.plans import messages, models
from orrery.schema import LABEL, STREAM_COLUMNS, STREAM_FIELDS
from orrery.session import folders_in, keyed_dir, run_dir
from orrery.sources.catalog import read_catalog


def _share(part, whole):
    return len(part) / len(whole) if whole else None


def _expected(known, new, kind):
    """(missing on either side, unseen, distance) of two lists of values."""
    held = [[v for v in side if v is not None and v == v] for side in (known, new)]
    missing = [_share([v for v in side if v is None or v != v], side) for side in (known, new)]
    a, b = held
    unseen = _share([v for v in b if v not in set(a)], b)
    if not a or not b:
        return *missing, unseen, None
    if kind == "string":
        return *missing, unseen, sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2
    a, b = sorted(a), sorted(b)
    return *missing, unseen, max(abs(bisect_right(a, v) / len(a) - bisect_right(b, v) / len(b)) for v in {*a, *b})


def _close(got, want):
    return all(g is w is None or (g is not None and w is not None and math.isclose(g, w, abs_tol=1e-12)) for g, w in zip(got, want, strict=True))


def test_feed_drift_matches_brute_force(spark, odd_dir):
    got = {r.column_name: tuple(r)[1:] for r in messages.feed_drift(spark, odd_dir).collect()}
    known = read_catalog(spark, odd_dir).select(*STREAM_COLUMNS).collect()
    new = messages.decode_messages(spark, odd_dir).where("P_NAME IS NOT NULL").collect()
    assert list(got) == STREAM_COLUMNS or set(got) == set(STREAM_COLUMNS)
    for name, kind in STREAM_FIELDS:
        assert _close(got[name], _expected([r[name] for r in known], [r[name] for r in new], kind)), name


def test_drift_of_equal_foreign_and_empty_tables(spark):
    day = datetime.date(2020, 1, 1)
    schema = "n int, x double, s string, d date, nothing double"
    rows = [(1, 1.0, "a", day, None), (2, float("nan"), None, day, None), (2, -0.0, "b", None, None)]
    df = spark.createDataFrame(rows, schema)
    other = spark.createDataFrame([(9, 7.5, "c", day + datetime.timedelta(1), None)], schema)
    assert {r.distance for r in drift.drift(df, df.union(df), df.columns).collect()} == {0.0, None}
    apart = {r.column_name: (r.unseen, r.distance) for r in drift.drift(df, other, df.columns).collect()}
    assert apart == {"n": (1, 1), "x": (1, 1), "s": (1, 1), "d": (1, 1), "nothing": (None, None)}
    empty = drift.drift(df, df.limit(0), df.columns).collect()
    assert {(r.new_missing, r.unseen, r.distance) for r in empty} == {(None, None, None)} and len(empty) == 5
    assert len(drift.drift(df.limit(0), df.limit(0), df.columns).collect()) == 5


def test_feature_importance(spark, odd_dir):
    rows = models.feature_importance(spark, odd_dir).collect()
    model = models.load_habitability_model(spark, odd_dir)
    accuracy = models.evaluate_saved_model(spark, odd_dir).first().accuracy
    assert {r.feature for r in rows} == set(importance.selected_columns(model)) and len(rows) == 15
    assert all(r.accuracy == accuracy and r.accuracy_drop == r.accuracy - r.shuffled_accuracy for r in rows)
    tree = next(s for s in model.stages if isinstance(s, DecisionTreeClassificationModel))
    used = {f for f, weight in zip(importance.selected_columns(model), tree.featureImportances.toArray(), strict=True) if weight > 0}
    assert all(r.accuracy_drop == 0 for r in rows if r.feature not in used) and max(r.accuracy_drop for r in rows) > 0
    assert sorted(map(repr, models.feature_importance(spark, odd_dir).collect())) == sorted(map(repr, rows))


def test_shuffling_keeps_a_columns_values(spark, odd_dir, monkeypatch):
    """The rows that reach the model hold the same values in each column, one of them in another order."""
    model = models.load_habitability_model(spark, odd_dir)
    _, test = M.split(read_catalog(spark, odd_dir))
    seen = []
    monkeypatch.setattr(PipelineModel, "transform", lambda self, df, whole=PipelineModel.transform: (seen.append(df), whole(self, df))[1])
    importance.shuffled_accuracy(model, test, LABEL)
    feature = importance.selected_columns(model)[0]
    given = seen[-1].select("feature", feature, F.col(LABEL)).collect()
    want = sorted(repr(r[feature]) for r in test.select(feature).collect())
    whole = [r for r in given if r.feature is None]
    moved = [r for r in given if r.feature == feature]
    assert sorted(repr(r[feature]) for r in whole) == sorted(repr(r[feature]) for r in moved) == want


def test_shuffling_does_not_broadcast_the_rows(spark):
    """However small the rows look, the driver never holds them."""
    numbered = spark.range(20).selectExpr("id AS rank", "id AS label", "id * 2 AS a", "id * 3 AS b")
    given = importance.shuffled_variants(numbered, "label", ["a", "b"], ["a"])
    assert "Broadcast" not in given._jdf.queryExecution().executedPlan().toString()
    rows = given.collect()
    assert "Broadcast" not in given._jdf.queryExecution().executedPlan().toString()
    moved = [r for r in rows if r.feature == "a"]
    assert len(rows) == 40 and sorted(r.a for r in moved) == [2 * i for i in range(20)]
    assert all(r.b == 3 * r.label and r.a != 2 * r.label for r in moved)


def test_retraining_adopts_only_a_better_model(spark, odd_dir):
    rows = {r.model: r for r in models.retrain_with_exports(spark, odd_dir).collect()}
    current, candidate = rows["current"], rows["candidate"]
    catalog = read_catalog(spark, odd_dir).select(*STREAM_COLUMNS)
    exports = csv_jobs.read_catalog_csv(spark, odd_dir).select(*STREAM_COLUMNS).where("P_NAME IS NOT NULL AND P_HABITABLE IS NOT NULL")
    train, test = M.split(catalog.union(exports))
    assert (current.train_rows, candidate.train_rows) == (M.split(catalog)[0].count(), train.count())
    assert current.test_rows == candidate.test_rows == test.count()
    assert candidate.chosen == (candidate.accuracy > current.accuracy) and current.chosen != candidate.chosen
    folder = keyed_dir(spark, "models/habitability_versions", odd_dir)
    version = PipelineModel.load(f"{folder}/{folders_in(spark, folder)[0]}")
    correct = version.transform(test).where("prediction = P_HABITABLE").count()
    assert correct / test.count() == pytest.approx(max(current.accuracy, candidate.accuracy))


def test_a_worse_candidate_is_not_adopted(spark, odd_dir):
    """Made-up exports whose labels are all turned round."""
    catalog = read_catalog(spark, odd_dir)
    wrong = catalog.withColumn(LABEL, F.when(F.col(LABEL) == 0, 2).otherwise(0))
    train_only = wrong.where(M.split_bucket(F.col("P_NAME")) < 80)
    found = models.challenge(models.load_habitability_model(spark, odd_dir), catalog, train_only.union(train_only), run_dir(spark, "test_versions"))
    assert {r.model: r.chosen for r in found.collect()} == {"current": True, "candidate": False}


def test_reloaded_model_predicts_the_same(spark, odd_dir):
    rows = models.export_scoring_model(spark, odd_dir).collect()
    assert len(rows) == M.split(read_catalog(spark, odd_dir))[1].count() and all(r.prediction_before == r.prediction_after for r in rows)
