"""Strict decoding, quoted CSV lines and late records, on payloads made up for the tests."""

import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from orrery.functions import json as J
from orrery.plans import messages
from orrery.sources import csv_lines
from orrery.sources.catalog import read_messages

GOOD = b'{"P_NAME": " Kerev b", "P_YEAR": 2019, "P_MASS": NaN, "P_UPDATE": "2020-01-05", "note": {"a": [1]}}'
BAD = [b"{} junk", b"{} {}", b"{'P_NAME': 'x'}", b"[]", b"42", b"oops", b'{"P_NAME": "x"', b"\xff\xfe", b" "]


def _records(spark, values):
    return spark.createDataFrame([(0, i, None if v is None else bytearray(v)) for i, v in enumerate(values)],
                                 "partition int, offset long, value binary")


def test_only_complete_objects_decode(spark):
    rows = messages.decode(_records(spark, [GOOD, None, b"", *BAD])).orderBy("offset").collect()
    first = rows[0]
    assert (first.P_NAME, first.P_YEAR, first.P_UPDATE) == (" Kerev b", 2019, datetime.date(2020, 1, 5))
    assert first.P_MASS != first.P_MASS
    assert all(v is None for r in rows[1:] for v in r[2:])
    outcomes = _records(spark, [GOOD, None, b"", *BAD]).select(J.outcome(F.col("value")).alias("o")).collect()
    assert [r.o for r in outcomes] == ["partial", "null_value", "empty", *["not_json"] * len(BAD)]


def test_fields_of_the_wrong_kind_are_null(spark):
    wrong = [b'{"P_NAME": 42, "P_MASS": "NaN", "P_YEAR": 2023.0, "P_UPDATE": "2020"}',
             b'{"P_NAME": {"a": 1}, "P_MASS": "Infinity", "P_YEAR": "2019", "P_UPDATE": "2020-1-5"}',
             b'{"P_NAME": null, "P_MASS": true, "P_YEAR": 3000000000, "P_UPDATE": "2020-01-05T00:00:00"}']
    rows = messages.decode(_records(spark, wrong)).select("P_NAME", "P_MASS", "P_YEAR", "P_UPDATE").collect()
    assert all(v is None for r in rows for v in r)
    reasons = _records(spark, [*wrong, GOOD]).withColumn("r", messages.bad_reason()).orderBy("offset").collect()
    assert [r.r for r in reasons] == ["no_name"] * 3 + [None]


def test_a_repeated_key_counts_once(spark):
    rows = messages.unknown_fields(_records(spark, [b'{"note": 1, "note": 2}', b'{"note": 1} x', GOOD])).collect()
    assert [(r.field, r.n) for r in rows] == [("note", 2)]


def test_line_with_thousands_of_quotes(spark):
    lines = ['a,"b,""c""",,x', "a" + ',"' + '""' * 20000 + '",z', ""]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(csv_lines.split_fields(F.col("line")).alias("f")).collect()
    assert [len(r.f) for r in rows] == [4, 3, 1] and rows[1].f[2] == "z"


def test_late_records(spark):
    times = [(0, 10), (2, 12), (5, 11), (6, 12), (9, 8), (1, None)]
    rows = spark.createDataFrame([("t", p, o, datetime.datetime(2026, 1, 1, 0, 0, s or 0)) for p in (0, 1) for o, s in times if s or p],
                                 "topic string, partition int, offset long, timestamp timestamp")
    first, second = messages.late_records(rows).orderBy("partition").collect()
    assert tuple(first)[2:] == (5, 2, 2.5, 4.0) and (second.records, second.late_records) == (6, 3)


def test_each_payload_is_checked_once(spark, odd_dir):
    """A filter on decoded fields doesn't decode them a second time."""
    named = messages.decode(read_messages(spark, odd_dir)).where("P_NAME IS NOT NULL")
    assert named._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_an_empty_object_has_no_name_but_is_json(spark, tmp_path):
    """Made-up payloads at the border between the reasons."""
    values = [None, b"", b"{}", b"[]", b'{"P_NAME": "a"} x', b'{"P_NAME": 1}', b'{"P_NAME": "a"}']
    records = spark.createDataFrame([(0, i, datetime.datetime(2026, 1, 1), v) for i, v in enumerate(values)],
                                    "partition int, offset long, timestamp timestamp, value binary")
    good, bad = messages.quarantine(records, f"{tmp_path}/good", f"{tmp_path}/bad")
    assert [(r.offset, r.P_NAME) for r in good.collect()] == [(6, "a")]
    assert {r.offset: r.reason for r in bad.collect()} == {0: "null_value", 1: "empty", 2: "no_name", 3: "not_json", 4: "not_json", 5: "no_name"}


def test_results_of_a_batch_are_handed_on_in_pieces():
    """A worker holds the results of few payloads, however many arrive together."""
    payloads = [b"%d" % i for i in range(2 * J.PIECE + 1)]
    done = []
    pieces = J._in_pieces(iter([pa.array(payloads), pa.array([], pa.binary()), pa.array([None])]), lambda v: done.append(v) or v, pa.binary())
    first = next(pieces)
    assert len(first) == len(done) == J.PIECE
    assert [v.as_py() for piece in [first, *pieces] for v in piece] == [*payloads, None]


def test_many_payloads_keep_their_order(spark):
    """Made-up payloads, more than fit a piece; each result stays beside its own record."""
    n = 3 * J.PIECE + 7
    records = spark.range(0, n, 1, 1).select("id", F.when(F.col("id") % 5 > 0, F.format_string('{"P_NAME": "%d", "k%d": 1}', "id", "id")).cast("binary").alias("value"))
    rows = records.select("id", J.parse_fields(F.col("value"))["P_NAME"].alias("name"), J.object_keys(F.col("value")).alias("keys"),
                          J.repair_fields(F.col("value"))["json"].alias("json")).collect()
    assert [tuple(r) for r in rows] == [(i, str(i), ["P_NAME", f"k{i}"], f'{{"P_NAME": "{i}"}}') if i % 5 else (i, None, None, None) for i in range(n)]
