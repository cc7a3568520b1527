"""Repaired messages, histories, rescoring, candidates and doubtful labels, against brute force."""

import datetime
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from orrery.operators import history
from orrery.operators import models as M
from orrery.plans import csv as csv_jobs
from orrery.plans import messages, models, planets, streams
from orrery.schema import LABEL, STREAM_COLUMNS
from orrery.session import run_dir
from orrery.sources.catalog import read_catalog, read_messages


def _same(a, b):
    return repr(a) == repr(b)


def test_repaired_forms(spark):
    """Payloads made up for the test: each field in a form that strict decoding refuses, or that nothing can mend."""
    cases = [
        ({"P_NAME": "a", "P_YEAR": 2023.0, "P_MASS": " 1.5 ", "P_UPDATE": "31/12/2020"}, (2023, 1.5, datetime.date(2020, 12, 31)), ["P_YEAR", "P_UPDATE", "P_MASS"]),
        ({"P_NAME": "b", "P_YEAR": "2019", "P_MASS": "NaN", "P_UPDATE": "31/02/2020"}, (2019, None, None), ["P_YEAR"]),
        ({"P_NAME": "c", "P_YEAR": 0.5, "P_MASS": True, "P_UPDATE": "2020-02-31"}, (None, None, None), []),
        ({"p_name": "d", "p_Year": 7, "P_MASS": 2, "p_update": "2020-02-31"}, (7, 2.0, None), ["P_NAME", "P_YEAR"]),
        ({"P_NAME": "e", "p_year": 7, "P_year": 8, "P_MASS": None, "p_mass": 3}, (None, None, None), []),
        ({"P_NAME": "f", "P_YEAR": "2e3", "P_MASS": "0x10", "P_UPDATE": "2020-02-29"}, (2000, None, datetime.date(2020, 2, 29)), ["P_YEAR"]),
    ]
    written = [json.dumps(c[0]) for c in cases] + [
        '{"P_NAME": "g", "P_YEAR": 2147483647.00000000001}', '{"P_NAME": "h", "P_YEAR": 2.023e3}', '{"P_NAME": "i", "P_YEAR": 1e-99999999999999999999}',
        "[]", "{} x", ""]
    df = spark.createDataFrame([("t", 0, i, w.encode()) for i, w in enumerate(written)], "topic string, partition int, offset long, value binary")
    rows = messages.repair(df).orderBy("offset").collect()
    assert [r.P_NAME for r in rows] == list("abcdefghi")
    for r, (_, values, repaired) in zip(rows, cases):
        assert (r.P_YEAR, r.P_MASS, r.P_UPDATE) == values and sorted(r.repaired) == sorted(repaired)
        assert r.repaired == [c for c in STREAM_COLUMNS if c in repaired]
    assert [r.P_YEAR for r in rows[6:8]] == [None, 2023] and rows[8].P_YEAR in (None, 0)


def test_repair_changes_nothing_that_was_found(spark, odd_dir):
    strict = {(r.partition, r.offset): r for r in messages.decode_messages(spark, odd_dir).collect()}
    rows = messages.repair_messages(spark, odd_dir).collect()
    outcomes = {r.outcome: r.n for r in messages.message_decode_summary(spark, odd_dir).collect()}
    assert len(rows) == outcomes["complete"] + outcomes["partial"]
    for r in rows:
        before = strict[r.partition, r.offset]
        assert r.repaired == [c for c in STREAM_COLUMNS if before[c] is None and r[c] is not None]
        assert all(_same(before[c], r[c]) for c in STREAM_COLUMNS if before[c] is not None)
    assert any(r.repaired for r in rows)


def _versions(rows, key, order, fields):
    """Brute force: {(key, version): (valid_from, valid_to, records, content)}."""
    out, groups = {}, {}
    for r in rows:
        if r[key] is not None:
            groups.setdefault(r[key], []).append(r)
    for name, group in groups.items():
        found = []
        for r in sorted(group, key=lambda r: [r[c] for c in order]):
            content = repr([r[f] for f in fields])
            if found and found[-1][2] == content:
                found[-1][1] += 1
            else:
                found.append([r[order[0]], 1, content])
        for i, (start, n, content) in enumerate(found):
            out[name, i + 1] = (start, found[i + 1][0] if i + 1 < len(found) else None, n, content)
    return out


def _listed(rows, key, fields):
    return {(r[key], r.version): (r.valid_from, r.valid_to, r.records, repr([r[f] for f in fields])) for r in rows}


def test_versions_of_a_key_that_spans_many_ranges(spark):
    draw = random.Random(5)
    values = [None, math.nan, 1.0, 2.0]
    rows = [("hot" if i % 2 else draw.choice(["a", "b", None]), draw.randrange(400), i, draw.choice(values[:1 + i % 4]), None) for i in range(3000)]
    rows += [("still", i, i, 1.0, "x") for i in range(500)]
    df = spark.createDataFrame(rows, "k string, t int, o int, x double, s string").repartition(5)
    got = history.versions(df, "k", ["t", "o"], ["k", "x", "s"]).collect()
    want = _versions(df.collect(), "k", ["t", "o"], ["k", "x", "s"])
    assert _listed(got, "k", ["k", "x", "s"]) == want and len(got) == len(want)
    assert history.versions(df.limit(0), "k", ["t", "o"], ["k", "x", "s"]).count() == 0


def test_history_is_the_same_however_records_arrive(spark, odd_dir):
    records = read_messages(spark, odd_dir)
    order = streams.NEWEST_LAST
    folder, arrived = f"{run_dir(spark, 'test_history')}/topic", []
    for i in range(2):
        part = records.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(2)) == i)
        part.repartition(2).write.mode("append").parquet(folder)
        arrived += messages.decode(part, keep=order).collect()
        got = streams.follow_history(spark, folder, max_files_per_trigger=1).collect()
        assert _listed(got, "P_NAME", STREAM_COLUMNS) == _versions(arrived, "P_NAME", order, STREAM_COLUMNS)
    again = streams.planet_history(spark, odd_dir)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, got))
    last = {r.P_NAME: r for r in sorted(got, key=lambda r: r.version)}
    for r in streams.refresh_planets_data(spark, odd_dir).collect():
        assert all(_same(r[c], last[r.P_NAME][c]) for c in STREAM_COLUMNS)


def test_rescoring_replaces_all_predictions_at_once(spark, odd_dir):
    before = {r.P_NAME: r for r in streams.refresh_planets_data(spark, odd_dir).collect()}
    changes = {r.P_NAME: r for r in streams.rescore_planets_data(spark, odd_dir).collect()}
    table = streams.planets_table(spark, odd_dir)
    after = {r.P_NAME: r for r in table.rows().collect()}
    assert set(before) == set(changes) == set(after)
    for name, r in changes.items():
        assert (r.old_prediction, r.old_probability) == (before[name].prediction, before[name].probability)
        assert (r.prediction, r.probability) == (after[name].prediction, after[name].probability)
        assert all(_same(before[name][c], after[name][c]) for c in STREAM_COLUMNS)
    broken = table.rows().repartition(4).withColumn("prediction", F.when(F.spark_partition_id() == 1, F.raise_error(F.lit("made up for the test"))).otherwise(9.0))
    with pytest.raises(Exception, match="made up"):
        table.replace(broken)
    assert {r.P_NAME: r for r in table.rows().collect()} == after or sorted(map(repr, table.rows().collect())) == sorted(map(repr, after.values()))
    spark.sql(f"DROP TABLE {table.name}")  # a session that doesn't know the table finds its rows
    assert sorted(map(repr, streams.planets_table(spark, odd_dir).rows().collect())) == sorted(map(repr, after.values()))
    model = models.load_adopted_model(spark, odd_dir)
    assert all(r.old_probability == r.probability for r in streams.rescore(streams.planets_table(spark, odd_dir), model).collect())


def _revision(r):
    """Sorts as Spark does: NULL first, NaN last."""
    return [(v is not None, isinstance(v, float) and math.isnan(v), 0 if v is None or v != v else v)
            for v in [r.P_UPDATE, *[r[c] for c in STREAM_COLUMNS]]]


def test_habitable_candidates(spark, odd_dir):
    rows = planets.habitable_candidates(spark, odd_dir).collect()
    every = [r for df in (read_catalog(spark, odd_dir), csv_jobs.read_catalog_csv(spark, odd_dir), messages.repair_messages(spark, odd_dir))
             for r in df.select(*STREAM_COLUMNS).collect() if r.P_NAME is not None]
    latest = {}
    for r in every:
        if r.P_NAME not in latest or _revision(latest[r.P_NAME]) < _revision(r):
            latest[r.P_NAME] = r
    schema = messages.repair_messages(spark, odd_dir).select(*STREAM_COLUMNS).schema
    scored = M.scored(models.load_habitability_model(spark, odd_dir), spark.createDataFrame(list(latest.values()), schema), STREAM_COLUMNS).collect()
    want = {r.P_NAME: (r.S_NAME, r.S_DISTANCE, r.P_ESI, r.prediction, r.probability[1] + r.probability[2]) for r in scored if r.prediction > 0}
    assert len(rows) == len(want) > 0
    for r in rows:
        assert _same(tuple(r)[1:6], want[r.P_NAME])
        assert r["rank"] == 1 + sum(w[4] > r.habitable_probability for w in want.values())


def test_doubtful_labels(spark, odd_dir):
    catalog = read_catalog(spark, odd_dir)
    rows = planets.suspect_labels(spark, odd_dir).collect()
    assert len(rows) == catalog.count()
    assert all(r.prediction == r.P_HABITABLE for r in rows if r.label_probability > 0.5)
    for r in rows:
        assert r["rank"] == 1 + sum(o.label_probability < r.label_probability for o in rows)
    # A planet whose label is made up for the test keeps its predictions.
    name = next(r.P_NAME for r in rows if r.P_HABITABLE == 0)
    changed = catalog.withColumn(LABEL, F.when(F.col("P_NAME") == name, 2).otherwise(F.col(LABEL)))
    before = sorted(r.prediction for r in rows if r.P_NAME == name)
    assert sorted(r.prediction for r in planets.doubtful_labels(changed).where(F.col("P_NAME") == name).collect()) == before


def test_catalog_revisions(spark, odd_dir):
    catalog = read_catalog(spark, odd_dir).collect()
    rows = {r.P_NAME: r for r in planets.catalog_revisions(spark, odd_dir).collect()}
    groups = {}
    for r in catalog:
        groups.setdefault(r.P_NAME, []).append(r)
    groups.pop(None, None)
    assert set(rows) == set(groups)
    for name, group in groups.items():
        distinct = {repr(r) for r in group}
        assert (rows[name].earlier_revisions, rows[name].exact_copies) == (len(distinct) - 1, len(group) - len(distinct))
        assert rows[name].P_UPDATE == max((r.P_UPDATE for r in group if r.P_UPDATE), default=None)
        assert repr(tuple(rows[name])[:-2]) in {repr(tuple(r)) for r in group}
