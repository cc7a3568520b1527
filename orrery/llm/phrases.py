"""Lempel-Ziv phrase fingerprints, which compare texts as a compressor would.

A text is parsed into dictionary phrases: each phrase is the shortest run of
characters that no earlier phrase equals. Two texts that would compress well
together share many phrases. The phrase set is hashed, and a fingerprint keeps
its smallest hashes, so the overlap of two fingerprints estimates the overlap
of the two phrase sets.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .anchors import SubstringHashes

KEPT = 64  # hashes in a fingerprint


def phrase_ends(text: str, common: list[int] | None = None) -> list[int]:
    """Where each phrase of a text ends; ``common`` holds the ends of its first phrases, if known."""
    ends = list(common or ())
    seen = {text[i:j] for i, j in zip([0, *ends], ends, strict=False)}
    n, i, add, put = len(text), ends[-1] if ends else 0, seen.add, ends.append
    text += "\ud800"  # occurs in no text, so the last phrase is new wherever it ends
    while i < n:
        # All beginnings of a phrase are phrases, so the search may start in the middle.
        j = i + 4
        phrase = text[i:j]
        if phrase in seen:
            j += 1
            while (phrase := text[i:j]) in seen:
                j += 1
        else:
            while j > i + 1 and (shorter := text[i:j - 1]) not in seen:
                phrase, j = shorter, j - 1
        add(phrase)
        put(j)
        i = j
    if ends:
        ends[-1] = min(ends[-1], n)
    return ends


def _common_prefix(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def signature(text: str, ends: list[int]) -> np.ndarray:
    """The smallest hashes of a text's phrases, in ascending order."""
    stop = np.array(ends, np.int64)
    start = np.concatenate((np.zeros(min(1, len(stop)), np.int64), stop[:-1]))
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = (SubstringHashes(codes).of(start, stop) >> np.uint64(32)).astype(np.uint32)
    if len(hashes) > 4 * KEPT:  # enough even if the last phrase is there twice
        hashes = np.partition(hashes, 2 * KEPT)[:2 * KEPT]
    return np.unique(hashes)[:KEPT]


def fingerprints(text: Column, revised: Column | None = None) -> Column:
    """Fingerprint of each text and, if given, of a revised version of it.

    Returns a struct of ``text`` and ``revised``, each 8 hex digits for every kept
    hash in ascending order. A revision is parsed from where it first differs. NULL
    and empty texts have an empty fingerprint; equal texts have equal ones.
    """
    @F.arrow_udf("struct<text: string, revised: string>")
    def parsed(texts: pa.Array, revisions: pa.Array) -> pa.Array:
        out = ([], [])
        show = lambda text, ends: signature(text, ends).astype(">u4").tobytes().hex()
        for old, new in zip(texts, revisions, strict=True):
            old, new = old.as_py() or "", new.as_py()
            ends = phrase_ends(old)
            complete = ends[:-1]  # the text's end may have cut its last phrase short
            out[0].append(show(old, ends))
            out[1].append(None if new is None else out[0][-1] if new == old else show(
                new, phrase_ends(new, complete[:bisect_right(complete, _common_prefix(old, new))])))
        return pa.StructArray.from_arrays([pa.array(x, pa.string()) for x in out], ["text", "revised"])
    return parsed(text, F.lit(None).cast("string") if revised is None else revised)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of phrases that two fingerprints' texts have in common, 0 to 1.

    Of the smallest hashes of both together, the share that both hold. Two empty
    fingerprints are alike, an empty and another one aren't; NULL gives NULL.
    """
    @F.arrow_udf("double")
    def shared(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left.to_pylist(), right.to_pylist(), strict=True):
            if x is None or y is None or x == y:
                out.append(None if x is None or y is None else 1.0)
                continue
            x, y = ({s[i:i + 8] for i in range(0, len(s), 8)} for s in (x, y))
            least = sorted(x | y)[:KEPT]
            out.append(len((x & y).intersection(least)) / len(least))
        return pa.array(out, pa.float64())
    return shared(a, b)
