"""Approximate and exact quantiles, interquartile fences and outlier filtering.

Exact order statistics use distributed selection instead of sorting a column
in one task: a quantile sketch proposes a narrow value range around the wanted
rank, exact counts confirm it, and the loop repeats on the shrinking range
until a proposed value has the wanted rank. Every round is two aggregate passes
over the table for all columns at once and leaves about one value in
``SKETCH_ACCURACY / 2``, so a billion values need three rounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import present

SKETCH_ACCURACY = 10000


@dataclass
class _Target:
    column: str
    rank: int          # 1-based rank among the column's present values
    lo: float | None = None  # the range lies strictly between lo and hi
    hi: float | None = None
    below: int = 0     # present values left of the range
    inside: int = 0    # present values inside the range
    answer: float | None = None


def _in_range(value: Column, t: _Target) -> Column:
    cond = value.isNotNull()
    if t.lo is not None:
        cond = cond & (value > t.lo)
    if t.hi is not None:
        cond = cond & (value < t.hi)
    return cond


def order_statistics(df: DataFrame, wanted: dict[str, list[int]],
                     sizes: dict[str, int] | None = None) -> dict[tuple[str, int], float]:
    """Exact k-th smallest present value (1-based) for each column and rank.

    ``sizes`` (present values per column) saves a counting pass when known.
    """
    values = {c: present(df, c).cast("double") for c in wanted}
    if sizes is None:
        counts = df.agg(*[F.count(values[c]).alias(f"n{i}")
                          for i, c in enumerate(wanted)]).first()
        sizes = {c: counts[f"n{i}"] for i, c in enumerate(wanted)}
    targets: list[_Target] = []
    for c, ranks in wanted.items():
        n = sizes[c]
        for k in ranks:
            if 1 <= k <= n:
                targets.append(_Target(c, k, inside=n))
    while open_targets := [t for t in targets if t.answer is None]:
        _narrow(df, values, open_targets)
    return {(t.column, t.rank): t.answer for t in targets}


def _narrow(df: DataFrame, values: dict[str, Column], targets: list[_Target]) -> None:
    """One selection round: sketch values near each rank, then count exactly around them.

    Targets that still share a range share its sketch. Every sketched value leaves
    the range or is the answer, so each round makes progress.
    """
    ranges: dict[tuple, list[_Target]] = {}
    for t in targets:
        ranges.setdefault((t.column, t.lo, t.hi), []).append(t)
    inside = [F.when(_in_range(values[ts[0].column], ts[0]), values[ts[0].column]) for ts in ranges.values()]
    sketches = []
    for i, (value, ts) in enumerate(zip(inside, ranges.values())):
        n = ts[0].inside
        error = n // SKETCH_ACCURACY  # ranks the sketch may be off by
        ranks = sorted({min(max(t.rank - t.below + d, 1), n) for t in ts for d in (-error, 0, error)})
        sketches.append(F.percentile_approx(value, [(r - 0.5) / n for r in ranks], SKETCH_ACCURACY).alias(f"q{i}"))
    points = [sorted(set(found)) for found in df.agg(*sketches).first()]
    got = iter(df.agg(*[F.count(F.when(test, 1)).alias(f"n{i}_{j}_{k}")
                        for i, (value, near) in enumerate(zip(inside, points))
                        for j, p in enumerate(near) for k, test in enumerate((value < p, value <= p))]).first())
    for near, ts in zip(points, ranges.values()):
        counted = [(p, next(got), next(got)) for p in near]
        for t in ts:
            rank, lower, upper = t.rank - t.below, 0, t.inside
            for p, less, up_to in counted:
                if rank <= less:
                    t.hi, upper = p, less
                    break
                if rank <= up_to:
                    t.answer = p
                    break
                t.lo, lower = p, up_to
            t.below, t.inside = t.below + lower, upper - lower


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict:
    """Linearly interpolated quantiles at 0-based position p * (n - 1).

    Returns {column: [value per p]}, None for a column without values.
    """
    values = {c: present(df, c) for c in columns}
    counts = df.agg(*[F.count(values[c]).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    sizes = {c: counts[f"n{i}"] for i, c in enumerate(columns)}
    wanted = {}
    for c in columns:
        n = sizes[c]
        if n == 0:
            continue
        ranks = set()
        for p in probs:
            h = p * (n - 1)
            ranks |= {math.floor(h) + 1, min(n, math.floor(h) + 2)}
        wanted[c] = sorted(ranks)
    stats = order_statistics(df, wanted, sizes) if wanted else {}
    out = {}
    for c in columns:
        n = sizes[c]
        if n == 0:
            out[c] = [None] * len(probs)
            continue
        row = []
        for p in probs:
            h = p * (n - 1)
            k = math.floor(h) + 1
            lower = stats[(c, k)]
            upper = stats[(c, min(n, k + 1))]
            row.append(lower + (h - math.floor(h)) * (upper - lower))
        out[c] = row
    return out


def lower_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Smallest value v with at least half of the column's values at or below v."""
    counts = df.agg(*[F.count(present(df, c)).alias(f"n{i}")
                      for i, c in enumerate(columns)]).first()
    sizes = {c: counts[f"n{i}"] for i, c in enumerate(columns)}
    wanted = {c: [math.ceil(sizes[c] / 2)] for c in columns if sizes[c] > 0}
    stats = order_statistics(df, wanted, sizes) if wanted else {}
    return {c: stats.get((c, wanted[c][0])) if c in wanted else None for c in columns}


def approx_quartile_values(df: DataFrame, columns: list[str], rel_error: float = 0.05) -> dict:
    """{column: (q1, q3)} from one sketch pass; values of the column itself."""
    accuracy = max(1, int(round(1.0 / rel_error)))
    row = df.agg(*[F.percentile_approx(present(df, c), [0.25, 0.75], accuracy).alias(f"q{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: (tuple(row[f"q{i}"]) if row[f"q{i}"] is not None else (None, None))
            for i, c in enumerate(columns)}


def _quartile_frame(df: DataFrame, quartiles: dict) -> DataFrame:
    rows = []
    for c, (q1, q3) in quartiles.items():
        q1 = None if q1 is None else float(q1)
        q3 = None if q3 is None else float(q3)
        rows.append((c, q1, q3, None if q1 is None else q3 - q1))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, q1 double, q3 double, iqr double")


def approx_quartiles(df: DataFrame, columns: list[str], rel_error: float = 0.05) -> DataFrame:
    """(column_name, q1, q3, iqr) within a rank error of ``rel_error``."""
    return _quartile_frame(df, approx_quartile_values(df, columns, rel_error))


def exact_quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, q1, q3, iqr) with exact interpolated quartiles."""
    qs = exact_quantiles(df, columns, [0.25, 0.75])
    return _quartile_frame(df, {c: tuple(v) for c, v in qs.items()})


def outlier_counts(df: DataFrame, columns: list[str], k: float = 1.5) -> DataFrame:
    """Values strictly outside [q1 - k*iqr, q3 + k*iqr] per column, exact quartiles."""
    qs = exact_quantiles(df, columns, [0.25, 0.75])
    aggs = []
    bounds = {}
    for i, c in enumerate(columns):
        q1, q3 = qs[c]
        if q1 is None:
            bounds[c] = (None, None)
            aggs += [F.lit(0).cast("bigint").alias(f"lo{i}"), F.lit(0).cast("bigint").alias(f"hi{i}")]
            continue
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        bounds[c] = (lo, hi)
        v = present(df, c)
        aggs += [F.count(F.when(v < lo, 1)).alias(f"lo{i}"), F.count(F.when(v > hi, 1)).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    rows = [(c, bounds[c][0], bounds[c][1], row[f"lo{i}"], row[f"hi{i}"])
            for i, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, lower_bound double, upper_bound double, n_low bigint, "
              "n_high bigint")


def filter_outliers(df: DataFrame, columns: list[str], k: float = 1.5,
                    rel_error: float = 0.05) -> DataFrame:
    """Rows inside [q1 - k*iqr, q3 + k*iqr] on every listed column.

    Bounds come from approximate quartiles of the unfiltered rows and become
    literals of one pushed-down predicate; a NULL or NaN drops the row.
    """
    quartiles = approx_quartile_values(df, columns, rel_error)
    cond = F.lit(True)
    for c in columns:
        q1, q3 = quartiles[c]
        if q1 is None:
            return df.where(F.lit(False))
        iqr = q3 - q1
        v = F.col(c)
        # NaN sorts above every number, so the upper bound also drops it.
        cond = cond & v.isNotNull() & (v >= q1 - k * iqr) & (v <= q3 + k * iqr)
    return df.where(cond)
