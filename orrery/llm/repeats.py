"""Removal of passages that occur more than once in a corpus, byte by byte.

A byte goes if some string of ``length`` bytes around it starts anywhere else.
Sorting all suffixes of a corpus on one machine isn't possible, so texts are
first cut into runs of neighbouring strings that share an anchor, a place that
equal strings choose alike. Runs whose bytes are equal repeat as a whole. Runs
that only share an anchor, as at the edges of a passage, are gathered by anchor,
one for each distinct content, and a suffix array over their bytes shows which
strings they have in common: equal strings begin neighbouring suffixes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir
from .anchors import window_runs
from .suffixes import suffix_array

_RUNS = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("first", pa.int32()), ("last", pa.int32()),
                   ("place", pa.int32()), ("anchor", pa.int64()), ("context", pa.int64())])
_PIECES = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("first", pa.int32()), ("place", pa.int32()), ("anchor", pa.int64()), ("bytes", pa.binary())])
_SPANS = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])


def common_windows(pieces: list[bytes], places: list[int], length: int, anchor: int) -> list[np.ndarray]:
    """Starts of the strings of ``length`` bytes around each piece's anchor that lie around another piece's too.

    An anchor, the ``anchor`` bytes at a piece's place, is one symbol of the text whose suffixes are sorted.
    """
    symbols: list[int] = []
    number: dict[bytes, int] = {}
    for piece, place in zip(pieces, places, strict=True):
        symbols += [b + 2 for b in piece[:place]]
        symbols.append(258 + number.setdefault(piece[place:place + anchor], len(number)))
        symbols += [b + 2 for b in piece[place + anchor:]]
        symbols.append(1)
    whole = b"\0".join(pieces)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes + 1) - sizes - 1
    shorter = np.arange(len(pieces)) * (anchor - 1)  # symbols that a piece's place in the text has less before it than bytes
    order = np.array(suffix_array([*symbols, 0]))[1:]
    piece = np.searchsorted(begins - shorter, order, side="right") - 1
    order += shorter[piece]
    inside = (order <= begins[piece] + np.array(places)[piece]) & (order + length <= begins[piece] + sizes[piece])
    order = order[inside]
    same = [whole[a:a + length] == whole[b:b + length] for a, b in zip(order.tolist(), order[1:].tolist(), strict=False)]
    shared = np.array([False, *same]) | np.array([*same, False]) if len(order) else np.zeros(0, bool)
    found = np.sort(order[shared])
    bounds = np.searchsorted(found, np.append(begins, len(whole) + 1))
    return [found[a:b] - begin for a, b, begin in zip(bounds, bounds[1:], begins, strict=False)]


def around(piece: bytes, place: int, length: int, anchor: int, step: int = 20) -> list[tuple[int, bytes]]:
    """Parts of a piece, of which it shares at least one with any piece that has a string around the anchor in common.

    Such a string has ``length - anchor`` bytes beside the anchor. If at least k steps of them, but not
    k + 1, lie on its left, then more than the others less one step lie on its right.
    """
    beside, found = length - anchor, []
    for left in range(0, beside + 1, step):
        stop = place + anchor + max(0, beside - left - step + 1)
        if left <= place and stop <= len(piece):
            found.append((left, piece[place - left:stop]))
    return found


def repeated_spans(docs: DataFrame, length: int = 200, anchor: int = 80) -> DataFrame:
    """Spans of bytes covered by strings that occur elsewhere: ``doc_id``, ``version``, ``start``, ``stop``.

    ``docs`` has ``doc_id``, ``text`` without NULLs and ``version``, a hash of the text
    that tells rows with one id apart. Spans of a document may overlap.
    """
    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                runs = [window_runs(np.frombuffer(t.as_py().encode(), np.uint8), length, anchor) for t in part["text"]]
                row = np.repeat(np.arange(len(runs)), [len(r[0]) for r in runs])
                yield pa.record_batch([part["doc_id"].take(pa.array(row)), part["version"].take(pa.array(row)),
                                       *(pa.array(np.concatenate(x)) for x in zip(*runs, strict=True))], schema=_RUNS)

    def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = row["text"].encode()
                yield pa.RecordBatch.from_pylist([{**row, **r, "place": r["place"] - r["first"], "bytes": raw[r["first"]:r["last"] + length]}
                                                  for r in row["runs"]], schema=_PIECES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(rows: list[dict]) -> pa.RecordBatch:
            found = []
            for row, starts in zip(rows, common_windows([r["bytes"] for r in rows], [r["place"] for r in rows], length, anchor), strict=True):
                for near in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else ():
                    found.append({**row, "start": row["first"] + int(near[0]), "stop": row["first"] + int(near[-1]) + length})
            return pa.RecordBatch.from_pylist(found, schema=_SPANS)

        rows, size = [], 0
        for _, group in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["anchor"]):
            group = list(group)
            parts = [around(r["bytes"], r["place"], length, anchor) for r in group]
            held = Counter(chain.from_iterable(parts))
            rows += [r for r, own in zip(group, parts, strict=True) if any(held[part] > 1 for part in own)]
            size = sum(len(r["bytes"]) for r in rows)
            if size > 50_000:
                yield spans(rows)
                rows = []
        if rows:
            yield spans(rows)

    ddl = "doc_id long, version long"
    runs = docs.select("doc_id", "version", "text").mapInArrow(find_runs, f"{ddl}, first int, last int, place int, anchor long, context long")
    place = F.xxhash64("doc_id", "version", "first")
    contexts = runs.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(place).alias("chosen"))
    same_anchor = F.count("*").over(Window.partitionBy("anchor"))
    known = contexts.withColumn("kinds", same_anchor).where("n > 1 OR kinds > 1").select(
        "anchor", "context", (F.col("n") > 1).alias("whole"), F.when(F.col("kinds") > 1, F.col("chosen")).alias("chosen"))
    path = run_dir(docs.sparkSession, "repeats")
    (runs.join(known, ["anchor", "context"]).withColumn("compared", F.coalesce(place == F.col("chosen"), F.lit(False)))
     .where("whole OR compared").select("doc_id", "version", "first", "last", "place", "whole", "compared", "anchor")
     .write.parquet(path))
    hits = docs.sparkSession.read.parquet(path)
    wanted = hits.where("compared").groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "last", "place", "anchor")).alias("runs"))
    texts = docs.select("doc_id", "version", "text").alias("d").join(
        wanted.alias("w"), F.expr("d.doc_id <=> w.doc_id AND d.version = w.version")).select("d.*", "runs")
    pieces = texts.mapInArrow(cut_pieces, f"{ddl}, first int, place int, anchor long, bytes binary")
    edges = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, f"{ddl}, start int, stop int")
    return hits.where("whole").select("doc_id", "version", F.col("first").alias("start"), (F.col("last") + length).alias("stop")).union(edges)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each document's bytes without those of repeated strings of ``length`` bytes.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (start and stop of every removed run of
    bytes) and ``kept`` (the other bytes joined). Texts are UTF-8; NULL is an empty
    one. Strings never cross documents, and all are judged before any is removed.
    Rows that repeat an id and its text are copies of each other.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    spans = (repeated_spans(texts, length).groupBy("doc_id", "version")
             .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans")))
    kind = pa.struct([("removed", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("kept", pa.binary())])

    @F.arrow_udf("struct<removed: array<struct<start: int, stop: int>>, kept: binary>")
    def without(text: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, found in zip(text, spans, strict=True):
            raw, gone = t.as_py().encode(), []
            for span in found.as_py() or ():
                if gone and span["start"] <= gone[-1]["stop"]:
                    gone[-1]["stop"] = max(gone[-1]["stop"], span["stop"])
                else:
                    gone.append(span)
            edges = zip([0, *(g["stop"] for g in gone)], [*(g["start"] for g in gone), len(raw)], strict=True)
            out.append({"removed": gone, "kept": b"".join(raw[a:b] for a, b in edges)})
        return pa.array(out, kind)

    return (texts.alias("d").join(spans.alias("s"), F.expr("d.doc_id <=> s.doc_id AND d.version = s.version"), "left")
            .select("d.doc_id", F.octet_length("text").cast("long").alias("n_bytes"), without("text", "spans").alias("result"))
            .select("doc_id", "n_bytes", "result.*"))
