"""Operators against hand-computed results on small made-up rows."""

import math

import pytest
from pyspark.sql import functions as F

from orrery.functions.chi2 import chi2_survival
from orrery.operators import chisquare, correlation, metrics, prepare, profile, quantiles


def test_metrics_on_five_rows(spark):
    rows = [(0, 0), (0, 0), (2, 0), (0, 1), (1, 1)]
    df = spark.createDataFrame(rows, "prediction int, label int")
    s = metrics.evaluate(df, "label").first()
    assert s.n == 5
    assert s.accuracy == pytest.approx(0.6)
    assert s.weighted_f1 == pytest.approx(2 / 3)
    assert s.weighted_precision == pytest.approx(0.8)
    assert s.weighted_recall == pytest.approx(0.6)


def test_predicted_only_class_is_kept(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (2, 0), (0, 1), (1, 1)],
                               "prediction int, label int")
    counts = metrics.confusion_counts(df, "label")
    grid = metrics.class_grid(counts).collect()
    assert len(grid) == 9
    assert sum(r.n for r in grid) == 5
    per = {r.class_value: r for r in metrics.per_class(counts).collect()}
    assert per[2.0].support == 0 and per[2.0].predicted == 1 and per[2.0].weight == 0


def test_fill_mean_truncates_integers(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (5, None), (7, 3.0), (None, 2.0)],
                               "i int, d double")
    filled, fills = prepare.fill_mean(df, ["i", "d"])
    assert fills["d"] == pytest.approx(2.0)
    got = filled.collect()
    assert [r.i for r in got] == [1, 2, 5, 7, 3]
    assert [r.d for r in got] == [1.0, 2.0, 2.0, 3.0, 2.0]
    neg = spark.createDataFrame([(-1,), (-2,), (-3,), (-1,), (None,)], "i int")
    assert prepare.fill_mean(neg, ["i"])[0].collect()[-1].i == -1


def test_all_null_column_is_left_alone(spark):
    df = spark.createDataFrame([(None,), (None,)], "d double")
    filled, fills = prepare.fill_mean(df, ["d"])
    assert fills["d"] is None
    assert [r.d for r in filled.collect()] == [None, None]


def test_lower_median_and_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (5,), (7,), (None,)], "v int")
    assert quantiles.lower_medians(df, ["v"]) == {"v": 2}
    q = quantiles.exact_quantiles(df, ["v"], [0.25, 0.75])["v"]
    assert q == [pytest.approx(1.75), pytest.approx(5.5)]


def test_exact_quantiles_match_sorting_over_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 20)
    values = [((i * 7919) % 1013) / 10.0 for i in range(3000)] + [float("nan")] * 5
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    clean = sorted(v for v in values if not math.isnan(v))
    n = len(clean)
    for p in (0.25, 0.5, 0.75):
        h = p * (n - 1)
        lo = clean[math.floor(h)]
        hi = clean[min(n - 1, math.floor(h) + 1)]
        want = lo + (h - math.floor(h)) * (hi - lo)
        assert quantiles.exact_quantiles(df, ["v"], [p])["v"][0] == pytest.approx(want)


def test_duplicate_heavy_column_selection(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 10)
    df = spark.createDataFrame([(5.0,)] * 400 + [(1.0,)] * 3 + [(9.0,)] * 3, "v double")
    got = quantiles.order_statistics(df, {"v": [1, 4, 200, 404, 406]})
    assert [got[("v", k)] for k in (1, 4, 200, 404, 406)] == [1.0, 5.0, 5.0, 9.0, 9.0]


def test_category_codes_order_and_null_code(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), (" c",)], "s string")
    d = {r.value: (r.n, r.code) for r in prepare.category_dictionary(df, ["s"]).collect()}
    assert d["c"] == (2, 0)
    assert d[" c"][1] == 1 and d["a"][1] == 2 and d["b"][1] == 3
    assert d[None] == (1, 4)
    unseen = spark.createDataFrame([("zzz",), (None,), ("a",)], "s string")
    codes = [r.s_indexed for r in prepare.encode_categories(
        unseen, prepare.category_dictionary(df, ["s"]), ["s"]).collect()]
    assert codes == [4.0, 4.0, 2.0]


def test_rank_within_spans_partitions(spark):
    rows = [("x", i % 37, f"v{i:05d}") for i in range(2000)] + [("y", 1, "a"), ("y", 1, "b")]
    df = spark.createDataFrame(rows, "g string, n int, v string").repartition(7)
    ranked = prepare.rank_within(df, ["g"], [F.col("n").desc(), F.col("v").asc()]).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append(r)
    for g, items in by_group.items():
        items.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in items] == list(range(len(items)))
        keys = [(-r.n, r.v) for r in items]
        assert keys == sorted(keys)


def test_correlation_constant_column_is_nan(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 7.0)],
                               "a double, b double, c double")
    m = correlation.correlation_values(df, ["a", "b", "c"])
    assert m[0][2] == pytest.approx(0.9934, abs=1e-4)
    assert math.isnan(m[0][1]) and math.isnan(m[1][2])
    assert m[1][1] == 1.0


def test_prune_uses_any_earlier_column(spark):
    rows = [(float(i), float(i) * 2 + 1, float(i % 3), float(i) ** 0.5) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    kept = correlation.pruned_columns(df, ["a", "b", "c", "d"], 0.9)
    assert "b" not in kept and "a" in kept and "c" in kept


def test_chi_square_survival_values():
    assert chi2_survival(3.84145882, 1) == pytest.approx(0.05, abs=1e-6)
    assert chi2_survival(1.0373, 4) == pytest.approx(0.9041, abs=1e-3)
    assert chi2_survival(0.0, 3) == 1.0
    assert chi2_survival(2000.0, 4) == pytest.approx(0.0, abs=1e-300)


def test_chi_square_statistic_includes_empty_cells(spark):
    rows = [("x", 0)] * 10 + [("y", 1)] * 10
    df = spark.createDataFrame(rows, "f string, label int")
    s = chisquare.chi_square_scores(df, ["f"], "label").first()
    assert s.statistic == pytest.approx(20.0)
    assert s.degrees_of_freedom == 1


def test_null_counts_ignore_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "v double")
    assert profile.null_counts(df).first().null_count == 1
    assert profile.column_means(df, ["v"]).first().mean == 1.0


def test_codes_with_one_value_in_half_of_all_rows(spark):
    """Common, rare, unseen and NULL values, whatever the size of the dictionary."""
    from collections import Counter
    values = ["hot"] * 3000 + [None] * 900 + [f"v{i % 700}" for i in range(2000)] + [f"once {i}" for i in range(300)] + ["", ""]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values)], "id long, s string, t string").repartition(4)
    ranked = sorted(Counter(v for v in values if v is not None).items(), key=lambda kv: (-kv[1], kv[0]))
    code = {value: i for i, (value, _) in enumerate(ranked)}
    dictionary = prepare.category_dictionary(df, ["s", "t"])
    wider = df.union(spark.createDataFrame([(-1, "unseen", None)], df.schema))
    for threshold in ("10485760", "-1"):  # a broadcast join and a shuffled one
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        rows = {r.id: r for r in prepare.encode_categories(wider, dictionary, ["s", "t"]).collect()}
        assert len(rows) == len(values) + 1 and rows[-1].s_indexed == len(code) and rows[-1].t_indexed == 1
        assert all(rows[i].s_indexed == code.get(v, len(code)) and rows[i].t_indexed == 0 for i, v in enumerate(values))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_without_a_rare_value_are_spread_over_the_join(spark):
    """NULL and common values, which find nothing in the join, don't meet in one task."""
    values = [None] * 2000 + ["hot"] * 2000 + [f"v{i}" for i in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    dictionary = prepare.category_dictionary(df, ["s"])
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        sizes = prepare.encode_categories(df, dictionary, ["s"]).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(r["count"] for r in sizes) < len(values) / 4
