"""Jobs over the odd tables, checked against brute force and exact round trips."""

import csv
import datetime
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from orrery.operators import models as M
from orrery.plans import csv as csv_jobs
from orrery.plans import messages
from orrery.plans.models import fit_habitability_model
from orrery.schema import STREAM_COLUMNS, STREAM_FIELDS
from orrery.session import run_dir
from orrery.sources.catalog import read_catalog, read_csv_lines, read_messages


def _expected_field(kind, x):
    if x is None:
        return None
    if kind == "string":
        return x if isinstance(x, str) else None
    if kind == "int":
        ok = isinstance(x, int) and not isinstance(x, bool) and -2 ** 31 <= x < 2 ** 31
        return x if ok else None
    if kind == "double":
        ok = isinstance(x, (int, float)) and not isinstance(x, bool)
        return float(x) if ok else None
    if isinstance(x, str) and len(x) == 10 and x[4] == "-" and x[7] == "-":
        try:
            return datetime.date.fromisoformat(x)
        except ValueError:
            return None
    return None


def _same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float)
                      and math.isnan(a) and math.isnan(b))


def test_decode_matches_python_json(spark, odd_dir):
    got = {(r.partition, r.offset): r for r in messages.decode_messages(spark, odd_dir).collect()}
    raw = read_messages(spark, odd_dir).select("partition", "offset", "value").collect()
    assert len(got) == len(raw)
    for r in raw:
        obj = None
        if r.value:
            try:
                obj = json.loads(bytes(r.value).decode("utf-8"))
            except ValueError:
                obj = None
        if not isinstance(obj, dict):
            obj = {}
        row = got[(r.partition, r.offset)]
        for name, kind in STREAM_FIELDS:
            assert _same(row[name], _expected_field(kind, obj.get(name))), (name, r.offset)


def test_quarantine_partitions_every_record(spark, odd_dir):
    base = run_dir(spark, "test_quarantine")
    good, bad = messages.quarantine(read_messages(spark, odd_dir), f"{base}/g", f"{base}/b")
    keys = [(r.partition, r.offset) for r in good.select("partition", "offset").collect()]
    keys += [(r.partition, r.offset) for r in bad.select("partition", "offset").collect()]
    total = read_messages(spark, odd_dir).select("partition", "offset").distinct().count()
    assert len(keys) == len(set(keys)) == total
    assert good.where(F.col("P_NAME").isNull()).count() == 0


def test_published_messages_parse_back_to_rows(spark, odd_dir):
    catalog = read_catalog(spark, odd_dir)
    published = messages.publish_rows(catalog, run_dir(spark, "test_publish"))
    for r in published.limit(50).collect():
        assert list(json.loads(r.value.decode("utf-8")).keys()) == STREAM_COLUMNS
    back = messages.parse_published(published)
    projected = catalog.select(*STREAM_COLUMNS)
    assert back.exceptAll(projected).count() == 0
    assert projected.exceptAll(back).count() == 0


def test_csv_fields_match_python_csv(spark, odd_dir):
    good = {(r.file_name, r.line_no): r for r in csv_jobs.read_catalog_csv(spark, odd_dir).collect()}
    bad = {(r.file_name, r.line_no) for r in csv_jobs.csv_malformed_lines(spark, odd_dir).collect()}
    for r in read_csv_lines(spark, odd_dir).collect():
        if r.line_no == 1 or r.line == "":
            continue
        fields = next(csv.reader([r.line]))
        key = (r.file_name, r.line_no)
        if len(fields) != 53:
            assert key in bad and key not in good
            continue
        row = good[key]
        for (name, kind), text in zip(STREAM_FIELDS, fields):
            if text == "":
                assert row[name] is None
            elif kind == "string":
                assert row[name] == text
            elif kind == "int":
                assert row[name] == (int(text.strip()) if text.strip().lstrip("+-").isdigit()
                                     else None)
            elif kind == "double":
                try:
                    want = float(text.strip())
                except ValueError:
                    want = None
                assert _same(row[name], want)


def test_saved_model_round_trip_and_guard(spark, data_dir):
    catalog = read_catalog(spark, os.path.join(data_dir, "sf0.01"))
    train, test = M.split(catalog)
    model, prep = fit_habitability_model(train.persist())
    assert len(prep.features) == 15
    path = run_dir(spark, "test_model")
    model.write().save(path)
    from pyspark.ml import PipelineModel
    again = PipelineModel.load(path)
    a = [r.prediction for r in model.transform(test).orderBy("P_NAME", "P_UPDATE").collect()]
    b = [r.prediction for r in again.transform(test).orderBy("P_NAME", "P_UPDATE").collect()]
    assert a == b
    majority = max(r["count"] for r in test.groupBy("P_HABITABLE").count().collect())
    correct = again.transform(test).where(F.col("prediction") == F.col("P_HABITABLE")).count()
    assert correct > majority
    unlabelled = again.transform(test.drop("P_HABITABLE")).groupBy("prediction").count()
    assert {tuple(r) for r in unlabelled.collect()} == {tuple(r) for r in again.transform(test).groupBy("prediction").count().collect()}
    with pytest.raises(ValueError):
        again.transform(test.drop("P_YEAR"))
    with pytest.raises(ValueError):
        again.transform(test.withColumn("P_YEAR", F.col("P_YEAR").cast("string")))


def _q(sorted_values, p):
    n = len(sorted_values)
    return sorted_values[max(0, math.ceil(p * n) - 1)]


def test_approx_quartiles_within_rank_error(spark, odd_dir):
    from orrery.plans import catalog as catalog_jobs
    got = {r.column_name: r for r in catalog_jobs.approx_quartiles(spark, odd_dir).collect()}
    df = read_catalog(spark, odd_dir)
    numeric = [f.name for f in df.schema.fields
               if f.dataType.simpleString() in ("int", "double")]
    rows = df.select(*numeric).collect()
    for c in numeric:
        values = sorted(float(r[c]) for r in rows
                        if r[c] is not None and not (isinstance(r[c], float) and math.isnan(r[c])))
        if not values:
            assert got[c].q1 is None
            continue
        assert _q(values, 0.20) <= got[c].q1 <= _q(values, 0.30), c
        assert _q(values, 0.70) <= got[c].q3 <= _q(values, 0.80), c


def test_exact_quartiles_match_brute_force(spark, odd_dir):
    from orrery.plans import catalog as catalog_jobs
    got = {r.column_name: r for r in catalog_jobs.exact_quartiles(spark, odd_dir).collect()}
    df = read_catalog(spark, odd_dir)
    rows = df.select("P_PERIOD", "S_MAG", "P_YEAR").collect()
    for c in ("P_PERIOD", "S_MAG", "P_YEAR"):
        values = sorted(float(r[c]) for r in rows
                        if r[c] is not None and not (isinstance(r[c], float) and math.isnan(r[c])))
        n = len(values)
        for p, field in ((0.25, "q1"), (0.75, "q3")):
            h = p * (n - 1)
            lo, hi = values[math.floor(h)], values[min(n - 1, math.floor(h) + 1)]
            assert got[c][field] == pytest.approx(lo + (h - math.floor(h)) * (hi - lo))


def test_category_codes_match_python_ranking(spark, odd_dir):
    from collections import Counter

    from orrery.plans import catalog as catalog_jobs
    got = {(r.column_name, r.value): (r.n, r.code)
           for r in catalog_jobs.category_codes(spark, odd_dir).collect()}
    df = read_catalog(spark, odd_dir)
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    rows = df.select(*strings).collect()
    for c in strings:
        counts = Counter(r[c] for r in rows if r[c] is not None)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        for code, (value, n) in enumerate(ranked):
            assert got[(c, value)] == (n, code), (c, value)
        assert got[(c, None)] == (sum(1 for r in rows if r[c] is None), len(ranked))


def test_chi_square_matches_python(spark, odd_dir):
    from collections import Counter

    from orrery.plans import catalog as catalog_jobs
    got = {r.feature: r for r in catalog_jobs.chi_square_scores(spark, odd_dir).collect()}
    df = read_catalog(spark, odd_dir)
    rows = df.select("P_DETECTION", "P_HABZONE_CON", "P_YEAR", "P_HABITABLE").collect()
    years = [r.P_YEAR for r in rows if r.P_YEAR is not None]
    fill = int(sum(years) / len(years))
    for feature in ("P_DETECTION", "P_HABZONE_CON", "P_YEAR"):
        pairs = [((r[feature] if r[feature] is not None or feature != "P_YEAR" else fill),
                  r.P_HABITABLE) for r in rows]
        if feature == "P_HABZONE_CON":
            mean = [r[feature] for r in rows if r[feature] is not None]
            fill_c = int(sum(mean) / len(mean))
            pairs = [((v if v is not None else fill_c), lab) for v, lab in pairs]
        cells = Counter(pairs)
        values = Counter(v for v, _ in pairs)
        labels = Counter(lab for _, lab in pairs)
        n = len(pairs)
        stat = sum((cells.get((v, lab), 0) - values[v] * labels[lab] / n) ** 2
                   / (values[v] * labels[lab] / n) for v in values for lab in labels)
        assert got[feature].statistic == pytest.approx(stat, rel=1e-9)
        assert got[feature].degrees_of_freedom == (len(values) - 1) * (len(labels) - 1)


def test_decode_outcomes_match_python(spark, odd_dir):
    from collections import Counter
    got = {r.outcome: r.n for r in messages.message_decode_summary(spark, odd_dir).collect()}
    want = Counter()
    for r in read_messages(spark, odd_dir).select("value").collect():
        if r.value is None:
            want["null_value"] += 1
        elif len(r.value) == 0:
            want["empty"] += 1
        else:
            try:
                obj = json.loads(bytes(r.value).decode("utf-8"))
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                want["not_json"] += 1
            elif all(c in obj for c in STREAM_COLUMNS):
                want["complete"] += 1
            else:
                want["partial"] += 1
    assert got == {k: want.get(k, 0) for k in messages.OUTCOMES}
