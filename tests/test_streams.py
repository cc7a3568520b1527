"""Streams that stop, fail and start again, against brute force over the same records."""

import datetime
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orrery.functions import json as J
from orrery.plans import messages, streams
from orrery.plans.models import load_habitability_model
from orrery.schema import RECORD_SCHEMA, STREAM_COLUMNS, STREAM_SCHEMA
from orrery.session import run_dir
from orrery.sources.catalog import read_messages
from orrery.streaming import state, topic

LANDED = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())] + list(STREAM_SCHEMA.fields))


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    return load_habitability_model(spark, odd_dir)


@pytest.fixture
def pieces(spark, odd_dir):
    """The records in four parts, and a topic folder to publish them in."""
    records = read_messages(spark, odd_dir)
    parts = [records.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(4)) == i) for i in range(4)]
    return parts, f"{run_dir(spark, 'test_topic')}/topic"


def _publish(rows, folder):
    rows.coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_restart_after_a_write_that_failed_halfway(spark, odd_dir, pieces):
    parts, folder = pieces
    for part in parts:
        _publish(part, folder)
    table, checkpoint = streams.lasting_table(spark, "failing", folder, LANDED)
    failures = []

    def fail_once(batch, batch_id):
        if batch_id == 2 and not failures:
            failures.append(batch_id)
            broken = F.when(F.spark_partition_id() == 1, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("P_NAME"))
            return batch.repartition(2).withColumn("P_NAME", broken)
        return batch

    def run(transform):
        records = topic.read_topic(spark, folder, max_files_per_trigger=1)
        topic.run_to_end(topic.append_batches(messages.decode(records), table, checkpoint, transform))

    with pytest.raises(StreamingQueryException):
        run(fail_once)
    assert failures and 0 < spark.table(table).count() < read_messages(spark, odd_dir).count()
    for _ in range(2):
        run(fail_once)
    assert _rows(spark.table(table).drop("batch_id")) == _rows(messages.decode_messages(spark, odd_dir))
    spark.sql(f"DROP TABLE {table}")  # a session that doesn't know the table finds its rows
    again, _ = streams.lasting_table(spark, "failing", folder, LANDED)
    assert again == table and spark.table(again).count() == read_messages(spark, odd_dir).count()


def test_every_run_continues_one_table(spark, odd_dir):
    first = streams.score_message_stream(spark, odd_dir)
    want = _rows(first)
    assert len(want) == read_messages(spark, odd_dir).count()
    assert _rows(streams.score_message_stream(spark, odd_dir)) == _rows(streams.resume_scoring_stream(spark, odd_dir)) == want
    landed = streams.land_message_stream(spark, odd_dir)
    assert _rows(landed.drop("timestamp")) == _rows(messages.decode_messages(spark, odd_dir))
    assert streams.land_message_stream(spark, odd_dir).count() == len(want)
    counts = {r.prediction: r.n for r in streams.stream_prediction_counts(spark, odd_dir).collect()}
    assert counts == {r.prediction: r["count"] for r in first.groupBy("prediction").count().collect()}


def _newest(rows):
    best = {}
    for r in rows:
        if r.P_NAME is not None and (r.P_NAME not in best or _order(best[r.P_NAME]) < _order(r)):
            best[r.P_NAME] = r
    return sorted(map(repr, best.values()))


def _order(r):
    return r.timestamp, r.offset, r.partition, r.topic


def test_newest_record_of_each_planet_however_it_arrives(spark, pieces):
    parts, folder = pieces
    keep, home = ["timestamp", "offset", "partition", "topic"], run_dir(spark, "test_newest")
    arrived = []

    def follow(files):
        decoded = messages.decode(topic.read_topic(spark, folder, max_files_per_trigger=files), keep=keep)
        return sorted(map(repr, state.keep_newest(decoded, home, "P_NAME", keep).collect()))

    for run, part in enumerate(parts):
        _publish(part, folder)
        arrived += messages.decode(part, keep=keep).collect()
        assert follow(1 + run % 2) == follow(1) == _newest(arrived)
    # A batch that a failed run has stored and the next one stores again.
    again = messages.decode(parts[0], keep=keep)
    state.newest(again, "P_NAME", keep).write.mode("append").parquet(f"{home}/batches/batch_id=99")
    assert follow(1) == _newest(arrived)


def test_catalog_table_holds_each_planet_once(spark, odd_dir, model):
    order = ["timestamp", "offset", "partition", "topic"]
    decoded = messages.decode(read_messages(spark, odd_dir), keep=order)
    for _ in range(2):
        stored = streams.refresh_planets_data(spark, odd_dir)
        assert stored.columns == [*STREAM_COLUMNS, "prediction", "probability"]
        got = {r.P_NAME: r for r in stored.collect()}
        assert len(got) == stored.count() == decoded.select("P_NAME").where("P_NAME IS NOT NULL").distinct().count()
    scored = {(r.partition, r.offset): r for r in streams.score_message_stream(spark, odd_dir).collect()}
    best = {}
    for r in decoded.collect():
        if r.P_NAME is not None and (r.P_NAME not in best or _order(best[r.P_NAME]) < _order(r)):
            best[r.P_NAME] = r
    for name, r in best.items():
        assert repr(tuple(got[name])) == repr(tuple(scored[r.partition, r.offset])[2:])


def test_latest_starts_after_what_the_topic_holds(spark, pieces):
    parts, folder = pieces
    progress, out = run_dir(spark, "test_latest"), run_dir(spark, "test_latest_out")
    moved = [p.withColumn("offset", F.col("offset") + 10**9 * i) for i, p in enumerate(parts)]
    _publish(moved[0], folder)

    def run():
        records = topic.read_topic(spark, folder, starting="latest", progress=progress)
        topic.run_to_end(records.writeStream.foreachBatch(lambda batch, _: batch.write.mode("append").parquet(out))
                         .option("checkpointLocation", f"{progress}/checkpoint").trigger(availableNow=True).start())
        return _rows(spark.read.schema(RECORD_SCHEMA).parquet(out))

    assert run() == []
    _publish(moved[1], folder)
    assert run() == _rows(moved[1])
    _publish(moved[2], folder)
    assert run() == _rows(moved[1].union(moved[2]))
    with pytest.raises(ValueError):
        topic.read_topic(spark, folder, starting="latest")


def test_daily_accuracy_counts_late_records_on_their_own_day(spark, pieces, model):
    parts, folder = pieces
    home, arrived = run_dir(spark, "test_days"), []
    for part in parts[:3]:
        _publish(part, folder)
        arrived += model.transform(messages.decode(part, keep=("timestamp",))).select(
            F.unix_seconds("timestamp").alias("at"), "P_HABITABLE", "prediction").collect()
        stream = messages.decode(topic.read_topic(spark, folder), keep=("timestamp",))
        got = {r.day: tuple(r)[1:] for r in state.running_result(streams.daily_accuracy(model.transform(stream)), home).collect()}
        want = {}
        for r in arrived:
            day = datetime.date(1970, 1, 1) + datetime.timedelta(seconds=r.at // 86400 * 86400)
            known = r.P_HABITABLE is not None
            row = (1, known, known and r.P_HABITABLE == r.prediction, r.P_HABITABLE in (1, 2), r.P_HABITABLE in (1, 2) and r.prediction > 0)
            want[day] = tuple(a + int(b) for a, b in zip(want.get(day, (0,) * 5), row))
        assert got == want and len(want) > 5


def test_daily_feed_accuracy_covers_all_records(spark, odd_dir):
    rows = streams.daily_feed_accuracy(spark, odd_dir).collect()
    assert sum(r.records for r in rows) == read_messages(spark, odd_dir).count()
    assert all(r.accuracy == (r.correct / r.labelled if r.labelled else None) for r in rows)


def test_offsets_over_two_runs(spark, odd_dir):
    want = {}
    for r in read_messages(spark, odd_dir).collect():
        want.setdefault((r.topic, r.partition), []).append((r.offset, r.timestamp))
    for _ in range(2):
        for r in streams.stream_offsets(spark, odd_dir).collect():
            seen = want[r.topic, r.partition]
            assert tuple(r)[2:] == (len(seen), min(seen)[0], max(seen)[0], max(seen)[0] + 1, max(t for _, t in seen))


def test_late_records_match_a_scan_in_order(spark, odd_dir):
    want, latest = {}, {}
    for r in read_messages(spark, odd_dir).orderBy("offset").collect():
        key = r.topic, r.partition
        late = (latest[key] - r.timestamp).total_seconds() if key in latest else 0
        want.setdefault(key, []).append(max(late, 0))
        latest[key] = max(latest.get(key, r.timestamp), r.timestamp)
    rows = messages.late_message_counts(spark, odd_dir).collect()
    assert len(rows) == len(want)
    for r in rows:
        late = [x for x in want[r.topic, r.partition] if x > 0]
        assert (r.records, r.late_records) == (len(want[r.topic, r.partition]), len(late)) and late
        assert r.max_lateness_seconds == pytest.approx(max(late)) and r.mean_lateness_seconds == pytest.approx(sum(late) / len(late))


def test_refitted_model_predicts_every_record_of_two_batches(spark, odd_dir, pieces, model):
    parts, folder = pieces
    _publish(parts[0], folder)
    _publish(parts[1].union(parts[2]).union(parts[3]), folder)
    rows = streams.predict_refitted(spark, folder, model, run_dir(spark, "test_refit"), max_files_per_trigger=1).collect()
    assert len(rows) == read_messages(spark, odd_dir).count() and {r.batch_id for r in rows} == {0, 1}
    assert all(r.prediction == max(range(3), key=r.probability.__getitem__) and len(r.features) == 15 for r in rows)


def test_payloads_that_only_look_broken(spark):
    """Made-up payloads: half an emoji as a key, integers of any length, infinities."""
    draw = random.Random(2)
    digits = "".join(draw.choice("123456789") for _ in range(5000))
    payloads = ['{"\\ud83d": 1, "P_NAME": "a"}', f'{{"P_NAME": "b", "P_YEAR": {digits}, "P_MASS": 2}}', "Infinity", '{"P_NAME": "c", "P_MASS": -Infinity}',
                '{"P_NAME": "d", "P_MASS": NaN, "P_YEAR": 7}']
    df = spark.createDataFrame([(i, 0, p.encode()) for i, p in enumerate(payloads)], "partition int, offset int, value binary")
    rows = sorted(messages.decode(df).collect(), key=lambda r: r.partition)
    assert [r.P_NAME for r in rows] == ["a", "b", None, None, "d"]
    assert rows[1].P_MASS == 2 and rows[1].P_YEAR is None and rows[4].P_YEAR == 7 and rows[4].P_MASS != rows[4].P_MASS
    keys = [r.k for r in df.orderBy("partition").select(J.object_keys(F.col("value")).alias("k")).collect()]
    assert keys[0] == ["?", "P_NAME"] and keys[2] is None
    assert {r.field for r in messages.unknown_fields(df).collect()} == {"?"}
