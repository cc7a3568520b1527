"""Byte-level BPE as recursive SQL inside each partition.

Every task keeps an in-process DuckDB with the merge table. A word is a row for
each token with its position. Each step of a recursive query joins neighbouring
tokens with the merge table and contracts the leftmost pair of lowest rank in
every word, until no word has a pair left. Long words contract all copies of that
pair in one step. Decoding joins ids with their bytes and concatenates them in
order. Pieces of text seen before in a worker aren't encoded again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tokens import PieceEncoder

WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MERGE_SQL = """
WITH RECURSIVE step AS (
    SELECT word, place, token, false AS settled FROM symbols
    UNION ALL
    (WITH pairs AS (
        SELECT word, place, token, lead(token) OVER w AS next_token, lead(place) OVER w AS next_place
        FROM step WHERE NOT settled WINDOW w AS (PARTITION BY word ORDER BY place)
    ), best AS (
        SELECT word, min(merged::BIGINT * 4294967296 + place) AS best,
               arg_min(next_place, merged::BIGINT * 4294967296 + place) AS absorbed
        FROM pairs JOIN merges ON token = left_token AND next_token = right_token GROUP BY word
    )
    SELECT word, place, CASE WHEN place = best % 4294967296 THEN (best // 4294967296)::INTEGER ELSE token END, best IS NULL
    FROM pairs LEFT JOIN best USING (word) WHERE place IS DISTINCT FROM absorbed)
)
SELECT word, list(token ORDER BY place) AS tokens FROM step WHERE settled GROUP BY word
"""

# Copies of a pair overlap only in runs of one token, of which every other pair is contracted.
LONG_WORDS_SQL = """
WITH RECURSIVE step AS (
    SELECT word, place, token, false AS settled FROM symbols
    UNION ALL
    (WITH pairs AS (
        SELECT word, place, token, lead(token) OVER w AS next_token, lead(place) OVER w AS next_place
        FROM step WHERE NOT settled WINDOW w AS (PARTITION BY word ORDER BY place)
    ), known AS (
        SELECT word, place, next_place, merged, left_token = right_token AS double
        FROM pairs JOIN merges ON token = left_token AND next_token = right_token
    ), best AS (
        SELECT word, min(merged) AS merged FROM known GROUP BY word
    ), copies AS (
        SELECT known.* FROM known JOIN best USING (word, merged)
    ), runs AS (
        SELECT *, count(*) FILTER (begins) OVER (PARTITION BY word ORDER BY place) AS run FROM (
            SELECT *, lag(next_place) OVER (PARTITION BY word ORDER BY place) IS DISTINCT FROM place AS begins FROM copies WHERE double)
    ), contracted AS (
        SELECT word, place, next_place, merged FROM copies WHERE NOT double
        UNION ALL
        SELECT word, place, next_place, merged FROM runs
        QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY place) % 2 = 1
    )
    SELECT word, place, coalesce(contracted.merged, token), best.merged IS NULL
    FROM pairs LEFT JOIN best USING (word) LEFT JOIN contracted USING (word, place)
    WHERE (word, place) NOT IN (SELECT (word, next_place) FROM contracted))
)
SELECT word, list(token ORDER BY place) AS tokens FROM step WHERE settled GROUP BY word
"""

# One thread concatenates the rows in the order that they come in.
DECODE_SQL = """
SELECT text, string_agg(bytes, '') AS bytes
FROM (SELECT text, bytes FROM tokens JOIN vocabulary USING (token) ORDER BY text, place) GROUP BY text
"""

LONG = 48  # bytes of a long word


class Merges:
    """The merge table of a rank file, and the two queries over it."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        pairs = [(self.ranks[t[:k]], self.ranks[t[k:]], rank) for t, rank in self.ranks.items()
                 for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        self.db = duckdb.connect()
        self.db.execute("SET threads = 1; SET memory_limit = '200MB'")
        merges = pa.table([pa.array(x, pa.int32()) for x in zip(*pairs, strict=True)], ["left_token", "right_token", "merged"])
        # DuckDB has no ordered concatenation of bytes, so each byte is the character of its number.
        vocabulary = pa.table({"token": pa.array(self.ranks.values(), pa.int32()), "bytes": [t.decode("latin-1") for t in self.ranks]})
        for name, rows in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("given", rows)
            self.db.execute(f"CREATE TABLE {name} AS FROM given")
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.word = regex.compile(WORD)
        # No token spans two bytes that stand side by side in none: words are cut there.
        self.joined = np.zeros(1 << 16, bool)
        for token in self.ranks:
            self.joined[[a << 8 | b for a, b in zip(token, token[1:], strict=False)]] = True
        self.encode = PieceEncoder(self._pieces, limit=100_000_000)

    def _words(self, words: list[str]) -> list[bytes]:
        raw = [w.encode("utf-8") for w in words]
        first = np.cumsum([0] + [len(w) for w in raw])
        symbols = np.frombuffer(b"".join(raw), np.uint8)
        begins = np.append(True, ~self.joined[symbols[:-1].astype(np.int32) << 8 | symbols[1:]])
        begins[first[:-1]] = True
        part = np.cumsum(begins, dtype=np.int32) - 1
        table = pa.table({"word": part, "place": np.arange(len(part), dtype=np.int32), "token": self.letters[symbols]})
        long = np.bincount(part)[part] > LONG
        found = []
        for sql, chosen in ((MERGE_SQL, ~long), (LONG_WORDS_SQL, long)):
            if chosen.any():
                self.db.register("symbols", table.filter(pa.array(chosen)))
                found.append(self.db.sql(sql).to_arrow_table())
        tokens = pa.concat_tables(found).sort_by("word")["tokens"].combine_chunks()
        ids, bounds = np.asarray(tokens.values, "<u4"), tokens.offsets.to_numpy()[np.append(part[first[:-1]], part[-1] + 1)]
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        split = [self.word.findall(piece) for piece in pieces]
        words = list({w for found in split for w in found})
        known = {}
        for i in range(0, len(words), 30_000):
            known.update(zip(words[i:i + 30_000], self._words(words[i:i + 30_000]), strict=True))
        return [b"".join(map(known.__getitem__, found)) for found in split]

    def decode(self, texts: list[np.ndarray]) -> list[bytes]:
        length = np.array([len(t) for t in texts], np.int64)
        if not length.sum():
            return [b""] * len(texts)
        number = np.repeat(np.arange(len(texts), dtype=np.int32), length)
        self.db.register("tokens", pa.table({"text": number, "place": np.arange(len(number)), "token": np.concatenate(texts).astype(np.int32)}))
        found = dict(self.db.execute(DECODE_SQL).fetchall())
        return [found.get(i, "").encode("latin-1") for i in range(len(texts))]


@cache
def merges(path: str) -> Merges:
    """The merge table of a rank file, read once in the life of a worker."""
    return Merges(path)


def encode(text: Column, ranks: str) -> Column:
    """A text's token ids, as an array; NULL and empty texts have none. ``ranks`` is a rank file's path."""
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        ids, bounds = merges(ranks).encode(texts)
        return pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids.view(np.int32)))
    return encoded(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that an array of token ids stands for; NULL and empty arrays give none."""
    @F.arrow_udf("binary")
    def decoded(arrays: pa.Array) -> pa.Array:
        out, rows, total = [], [], 0
        for row in arrays:
            rows.append(np.zeros(0, np.int32) if row.values is None else row.values.to_numpy())
            total += len(rows[-1])
            if total > 500_000:
                out += merges(ranks).decode(rows)
                rows, total = [], 0
        return pa.array(out + merges(ranks).decode(rows), pa.binary())
    # With an expression in between, Spark computes encoded ids once, not again inside the decoder.
    return decoded(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Replace ``text`` by its token ids, ``ids``, and the bytes that these stand for, ``decoded``.

    Both steps share one worker and one merge table for each task, and pass on a thousand
    texts at a time, so memory doesn't grow with Spark's batches.
    """
    kept = [field for field in docs.schema if field.name != "text"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids, bounds = merges(ranks).encode(part["text"])
                ids = ids.view(np.int32)
                decoded = merges(ranks).decode([ids[a:b] for a, b in zip(bounds, bounds[1:], strict=False)])
                yield pa.record_batch({**{field.name: part[field.name] for field in kept},
                                       "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids)),
                                       "decoded": pa.array(decoded, pa.binary())})

    made = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())]
    return docs.mapInArrow(coded, T.StructType([*kept, *made]))
