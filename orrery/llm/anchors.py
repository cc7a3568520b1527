"""Anchors: places in a text that any two equal passages choose alike."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def _powers(n: int, base: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class SubstringHashes:
    """64-bit hashes of any substrings of a text, from one running sum."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, codes: np.ndarray) -> None:
        if len(SubstringHashes._up) <= len(codes):
            SubstringHashes._up, SubstringHashes._down = (
                _powers(2 * len(codes), b) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * self._up[:len(codes)], dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        mixed = (self.sums[stop] - self.sums[start]) * self._down[start]
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return mixed ^ (mixed >> np.uint64(31))


def window_runs(raw: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows that share an anchor.

    The anchor of a window of ``window`` bytes is the substring of ``anchor`` bytes
    with the smallest hash, the leftmost if equal, so equal windows have equal
    anchors at equal places. Returns for each run its first and last window's
    start, the anchor's place and hash, and a hash of all its bytes and the anchor's place.
    """
    if len(raw) < window:
        return *(np.zeros(0, np.int32),) * 3, *(np.zeros(0, np.int64),) * 2
    hashes = SubstringHashes(raw)
    at = np.arange(len(raw) - anchor + 1)
    key = hashes.of(at, at + anchor)
    span = window - anchor + 1
    # Minimum of every `span` neighbours: from each block's ends to its middle.
    padded = np.full(-(-len(key) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(key)] = key >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(raw) - window + 1
    least = np.minimum(behind[:n], ahead[span - 1:span - 1 + n])
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    last = np.concatenate((first[1:], [n])) - 1
    place = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    context = hashes.of(first, last + window) + (place - first).astype(np.uint64) * np.uint64(_BASE)
    return first.astype(np.int32), last.astype(np.int32), place.astype(np.int32), key[place].view(np.int64), context.view(np.int64)
