"""Near-duplicate groups by 64-bit SimHash fingerprints.

Fingerprints within a few bits of each other must agree in most of their eight
bytes. An inverted index lists the fingerprints by the values of bytes at given
positions, the bytes two listed fingerprints share are tallied, and only pairs
that reach the guaranteed number of matches have their bits compared.

A list for a single byte would hold a 256th of the corpus. With at most 3
differing bits at least 5 bytes agree, 3 of them in one half, so lists are kept
for every 3 positions of a half: 8 entries for each fingerprint, and no pair is
missed. Documents with equal fingerprints are one entry.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_root
from .linking import components

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def text_fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 for a text without words.

    A-Z is lower-cased, words end at ASCII white space, and every occurrence of a
    shingle counts. A text with fewer words is one shingle. Hashes are XXH64, seed 42.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    n = min(len(words), words_per_shingle)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[i:i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """SimHash of a text column; see text_fingerprint."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py(), words_per_shingle) for t in texts), pa.int64())
    return prints(text)


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs of distinct values of ``fingerprint`` that differ in at most ``max_bits`` (up to 7) bits."""
    matches = 8 - max_bits
    lists = [half for start in (0, 4) for half in combinations(range(start, start + 4), (matches + 1) // 2)]

    def byte(value: Column, position: int) -> Column:
        return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))

    def entry(number: int, positions: tuple[int, ...]) -> Column:
        mask = sum(255 << 8 * p for p in positions)
        return F.struct(F.lit(number).alias("list"), F.col("fingerprint").bitwiseAND(
            F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bytes"))

    index = prints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.array(*(entry(i, p) for i, p in enumerate(lists)))).alias("entry"))
    a = index.select("entry", F.col("fingerprint").alias("a"))
    b = index.select("entry", F.col("fingerprint").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum(((byte(differing, i) == 0).cast("int") for i in range(8)), F.lit(0))
    return (a.join(b, (a["entry"] == b["entry"]) & (F.col("a") < F.col("b")) & (shared >= matches)
                   & (F.bit_count(differing) <= max_bits))
            .select("a", "b").distinct())


def _with_first(prints: DataFrame, name: Column, max_bits: int) -> DataFrame:
    """Add ``component_id``, the smallest name in the near-duplicate group of each row's fingerprint."""
    firsts = prints.groupBy("fingerprint").agg(F.min(name).alias("first"))
    linked = components(link_fingerprints(prints, max_bits))
    groups = firsts.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over links of at most ``max_bits`` bits. NULL and
    empty texts have fingerprint 0 and link like any other. Rows without an id
    belong to a group but can't name it; repeated rows are returned as often.
    """
    shared_root(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("fingerprint")).checkpoint()
    return _with_first(prints, F.col("doc_id"), max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, or any one if none has an id.

    A row is known by its id and text together, so ids may be absent or stand on
    several texts. Rows that agree in both stay or go together.
    """
    shared_root(docs.sparkSession)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    prints = docs.select(row.alias("row"), fingerprint(F.col("text"), words_per_shingle).alias("fingerprint")).checkpoint()
    others = _with_first(prints, F.col("row"), max_bits).where(~F.col("row").eqNullSafe(F.col("component_id"))).select(
        F.col("row.doc_id").alias("_id"), F.col("row.digest").alias("_digest"))
    return docs.join(others, (row["digest"] == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")
