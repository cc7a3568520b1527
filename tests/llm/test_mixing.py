"""Mixing of sources against an iterated share-out, on small made-up documents."""

import random
import re

import pytest
from pyspark.sql import functions as F

from orrery.llm import mixing

SCHEMA = "doc_id long, source string, text string, target string"


def _shares(sizes, weights, most):
    """Share by weight, fix what exceeds a cap, and share the rest again."""
    result, open_, left = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights.get(s, 0) > 0}, float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        share = {s: left * weights[s] / total for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return result | share
        for s in over:
            result[s] = float(most * sizes[s])
            left -= result[s]
        open_ -= over
    return result


def _taken(rows):
    return sorted((r.doc_id or -1, r["size"], r.taken) for r in rows)


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice(["a", "b", "b", "b", "b", None, "ß"]), " ".join(f"w{i}.{k}" for k in range(draw.choice([0, 1, 7, 40, 900])))) for i in range(300)]
    rows += [(1000, "tiny", "one two"), (1001, "empty", ""), (1002, "empty", None), (None, "a", "no id here"), (7, "b", "same id"), (7, "b", "same id")]
    return spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)


def test_sources_meet_their_targets(spark, docs):
    weights = {"a": 5, "b": 1, None: 2, "ß": 1, "tiny": 3, "empty": 1}
    sizes = docs.withColumn("size", mixing.word_count(F.col("text")))
    mixed = mixing.mix(sizes, spark.createDataFrame(list(weights.items()), "source string, weight int"), most=3, block=16)
    rows = mixed.documents.collect()
    assert len(rows) == docs.count()
    total = {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and r.taken <= 3 * r["size"]
        total.setdefault(r.source, []).append(r)
    want = _shares({s: sum(r["size"] for r in group) for s, group in total.items()}, weights, 3)
    for source, group in total.items():
        assert [r.target for r in group] == pytest.approx([want[source]] * len(group))
        assert abs(sum(r.taken for r in group) - want[source]) <= 2 * 16
    again = mixing.mix(sizes.repartition(5), spark.createDataFrame(list(weights.items()), "source string, weight int"), most=3, block=16)
    assert _taken(again.documents.collect()) == _taken(rows)


def test_blocks_hold_the_words(spark, docs):
    weights = spark.createDataFrame([("a", 1), ("b", 1)], "source string, weight int")
    mixed = mixing.mix(docs.where("doc_id > 7").withColumn("size", mixing.word_count(F.col("text"))), weights, block=16)
    texts = mixed.blocks.join(docs, "doc_id").withColumn("piece", mixing.words_of(F.col("text"), F.col("first"), F.col("words")))
    slots = {}
    for r in texts.collect():
        assert r.piece.split() == r.text.split()[r["first"]:r["first"] + r.words] and r.source in ("a", "b")
        slots[r.shard, r.place] = slots.get((r.shard, r.place), 0) + r.words
    sizes = list(slots.values())
    assert max(sizes) == 16 and sum(n < 16 for n in sizes) <= 2 * 3  # only each source's last block, once a pass


def test_permutations(spark):
    for size in (1, 2, 7, 100):
        places = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit(5)).alias("place"))
        assert sorted(r.place for r in places.collect()) == list(range(size))


def test_nothing_to_mix(spark, docs):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    sizes = docs.withColumn("size", mixing.word_count(F.col("text")))
    assert mixing.mix(sizes.where("false"), weights).documents.count() == 0
    none = mixing.mix(sizes.where("source = 'empty'"), weights)
    assert {(r.taken, r.target) for r in none.documents.collect()} == {(0, 0.0)} and none.blocks.count() == 0
