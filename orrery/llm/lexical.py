"""Ranked search for query terms with upper bounds from hashed sketches.

One pass over the texts keeps how often each document holds each query term. A
document's impacts, the most that each term can add to a score, fold into a sketch:
terms are hashed to its coordinates, which hold the largest impact of their terms.
The sum over the coordinates of a query's terms is never below the document's score.
A task looks up all queries in a batch of sketches at once, then scores the documents
of each query exactly, from the highest bound down, until no bound reaches the lowest
score that still counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir
from .texts import slices

WIDTH = 1024  # coordinates of a sketch
BATCH = 2048  # documents whose bounds are held at once
QUERIES = 2000  # queries searched in one pass, about
NO_ID = np.iinfo(np.int64).max

# Letters and digits of ASCII and all bytes of other characters make up terms; A to Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def postings(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """For each document with a term: ``doc_id``, ``n`` (its terms), and the number and count of each vocabulary term."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(vocabulary)}.get
        for batch in batches:
            first = 0
            for part in slices([t or "" for t in batch["text"].to_pylist()]):
                found = [terms(text) for text in part]
                n = np.array([len(f) for f in found])
                code = np.fromiter((number(t, -1) for t in chain.from_iterable(found)), np.int64, n.sum())
                owner = np.repeat(np.arange(len(part)), n)[code >= 0]
                pairs, count = np.unique(owner * len(vocabulary) + code[code >= 0], return_counts=True)
                places = np.searchsorted(pairs, np.arange(len(part) + 1) * len(vocabulary)).astype(np.int32)
                term = (pairs % max(len(vocabulary), 1)).astype(np.int32)
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, len(part)), "n": pa.array(n, pa.int64()),
                                       "terms": pa.ListArray.from_arrays(places, term), "counts": pa.ListArray.from_arrays(places, count)})
                first += len(part)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        counted, "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0")


class Best:
    """The best documents of one query so far: highest score first, then smallest id."""

    def __init__(self, limit: int) -> None:
        self.limit, self.score, self.doc = limit, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def threshold(self) -> int:
        """The lowest score that can still enter."""
        return max(1, int(self.score[-1])) if len(self.score) == self.limit else 1

    def add(self, score: np.ndarray, doc: np.ndarray) -> None:
        score, doc = np.append(self.score, score[score > 0]), np.append(self.doc, doc[score > 0])
        first = np.lexsort((doc, -score))[:self.limit]
        self.score, self.doc = score[first], doc[first]


class Corpus(NamedTuple):
    """What the weights of terms depend on."""

    documents: int  # with at least one term
    terms: int
    holding: list[int]  # the number of documents that hold each vocabulary term

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in self.holding], np.int64)

    def impacts(self, n: np.ndarray, weight: np.ndarray, count: np.ndarray) -> np.ndarray:
        """What terms add to the scores of documents of ``n`` terms that hold them ``count`` times."""
        length = 50 + 50 * n * self.documents // self.terms
        return weight * (1_000_000_000 * count // (1000 * count + 20 * length))


def _rescore(best: Best, wanted: np.ndarray, bound: np.ndarray, docs: np.ndarray, starts: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
    """Score documents exactly, highest bound first, until the bounds fall below the threshold."""
    order = np.flatnonzero(bound >= best.threshold)
    order = order[np.argsort(-bound[order])]
    at, step = 0, best.limit
    while at < len(order) and bound[order[at]] >= best.threshold:
        rows = order[at:at + step]
        size = starts[rows + 1] - starts[rows]
        owner = np.repeat(np.arange(len(rows)), size)
        place = np.arange(len(owner)) + np.repeat(starts[rows] - np.cumsum(size) + size, size)
        hit = wanted[term[place]]
        score = np.zeros(len(rows), np.int64)
        np.add.at(score, owner[hit], impact[place[hit]])
        best.add(score, docs[rows])
        at, step = at + step, 2 * step


def _search_block(found: DataFrame, corpus: Corpus, queries: list[np.ndarray], vocabulary: list[bytes], limit: int) -> DataFrame:
    """(query, doc_id, score) of the best documents of each partition for each query's term numbers."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = corpus.weights()
        coordinate = np.array([crc32(t) % WIDTH for t in vocabulary], np.int64)
        lookup = np.zeros((WIDTH, len(queries)), np.float32)
        for q, numbers in enumerate(queries):
            np.add.at(lookup[:, q], coordinate[numbers], 1)
        best = [Best(limit) for _ in queries]
        wanted = np.zeros(len(vocabulary), bool)
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH):
                batch = whole.slice(first, BATCH)
                docs = batch["doc_id"].fill_null(NO_ID).to_numpy()
                starts = np.append(0, np.cumsum(batch["terms"].value_lengths().to_numpy()))
                owner = np.repeat(np.arange(len(docs)), np.diff(starts))
                term = batch["terms"].flatten().to_numpy()
                impact = corpus.impacts(batch["n"].to_numpy()[owner], weight[term], batch["counts"].flatten().to_numpy())
                sketch = np.zeros((len(docs), WIDTH), np.float32)
                np.maximum.at(sketch, (owner, coordinate[term]), impact.astype(np.float32))
                bounds = (sketch @ lookup).T * np.float32(1.0001)  # more than single precision can have lost
                for q, numbers in enumerate(queries):
                    wanted[numbers] = True
                    _rescore(best[q], wanted, bounds[q], docs, starts, term, impact)
                    wanted[numbers] = False
        doc = np.concatenate([np.zeros(0, np.int64), *(b.doc for b in best)])
        yield pa.record_batch({"query": pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [len(b.doc) for b in best])),
                               "doc_id": pa.array(doc, mask=doc == NO_ID), "score": np.concatenate([np.zeros(0, np.int64), *(b.score for b in best)])})
    return found.mapInArrow(searched, "query int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` best documents for each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. A term's weight
    falls with the number of documents that hold it, and its effect levels off as it recurs,
    sooner in short documents. Only scores above 0 count; equal ones are ranked by ascending
    ``doc_id``, NULL last. Repeated documents are ranked each, repeated queries once; queries
    without terms find nothing. Large query sets take one pass over the texts for every 2,000.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "search")
    asked = queries.select("item_id", "text").distinct()
    blocks = asked.count() // QUERIES + 1
    for block in range(blocks):
        items = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        held = [sorted(set(terms(item.text))) for item in items]
        vocabulary = sorted(set(chain.from_iterable(held)))
        number = {term: i for i, term in enumerate(vocabulary)}
        postings(docs, vocabulary).write.parquet(f"{folder}/postings/{block}")
        found = spark.read.parquet(f"{folder}/postings/{block}")
        total = found.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
        holding = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        corpus = Corpus(total.documents, total.terms, [holding.get(i, 0) for i in range(len(vocabulary))])
        parts = _search_block(found, corpus, [np.array([number[t] for t in h], np.int64) for h in held], vocabulary, limit)

        def ranked(*groups: str | F.Column) -> F.Column:
            return F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
        # First the best of some partitions, so that no task takes the results of all.
        few = parts.withColumn("rank", ranked("query", F.pmod(F.xxhash64("doc_id"), F.lit(16)))).where(F.col("rank") <= limit)
        names = spark.createDataFrame([(q, item.item_id) for q, item in enumerate(items)], f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        (few.withColumn("rank", ranked("query")).where(F.col("rank") <= limit).join(names, "query")
         .select("item_id", "rank", "doc_id", "score").write.parquet(f"{folder}/results/{block}"))
    return spark.read.parquet(*[f"{folder}/results/{block}" for block in range(blocks)])
