"""Words and character n-grams of document texts inside Arrow batches.

An Arrow batch of long documents can hold gigabytes once its words are Python
objects, so callers walk a batch in slices of bounded length and turn each
slice into a table of distinct words plus the number of the word at each place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_CHARS = 1_000_000


class WordTable(NamedTuple):
    words: list[str]  # distinct words
    codes: np.ndarray  # the word at each place, as a position in words
    starts: np.ndarray  # first place of each text, and the end of the last


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Runs of whole texts of about ``chars`` characters; a longer text is a run of its own."""
    first = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > chars:
            yield texts[first:i]
            first, total = i, 0
        total += len(text)
    if first < len(texts):
        yield texts[first:]


def word_table(texts: list[str]) -> WordTable:
    """The words of each text, as split at white space."""
    split = [text.split() for text in texts]
    starts = np.concatenate(([0], np.cumsum([len(words) for words in split], dtype=np.int64)))
    coded = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
    return WordTable(coded.dictionary.to_pylist(), coded.indices.to_numpy(), starts)


def sum_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values at the places of each text; 0 for a text without words."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    return total[starts[1:]] - total[starts[:-1]]


def word_grams(words: list[str], sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of every word with a space on either side.

    Returns the word of each n-gram and its bucket, one of ``2 ** bits``.
    """
    raw = np.frombuffer(f" {' '.join(words)} ".encode("utf-8", "surrogatepass"), np.uint8)
    gap = raw == 32
    owner = np.cumsum(gap, dtype=np.int32) - 1
    owners, buckets = [], []
    for size in sizes:
        n = len(raw) - size + 1
        if n <= 0:
            continue
        code, inside = np.full(n, size, np.uint64), np.ones(n, bool)
        for k in range(size):
            code = code * np.uint64(0x100000001B3) + raw[k:k + n]
            if 0 < k < size - 1:
                inside &= ~gap[k:k + n]
        code = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        inside &= owner[:n] < len(words)
        owners.append(owner[:n][inside])
        buckets.append((code >> np.uint64(64 - bits)).astype(np.int32)[inside])
    empty = np.zeros(0, np.int32)
    return np.concatenate(owners or [empty]), np.concatenate(buckets or [empty])


def hashed_below(key: Column, fraction: float) -> Column:
    """Whether the key's hash falls in the first ``fraction`` of all hashes: a repeatable sample."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(fraction * 1_000_000)


def about(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """All rows, or a repeatable sample of about ``max_rows`` of them."""
    total = rows.count()
    return rows if total <= max_rows else rows.where(hashed_below(F.col(key), max_rows / total))
