"""Packing documents into token sequences with a grouping genetic algorithm.

Pieces of documents are dealt into cells of a few thousand. Several islands
evolve packings of a cell: a crossover injects whole well-filled sequences of
one packing into another, removes the sequences that now hold a piece twice, and
puts displaced pieces where they fit best. Islands then hand their best packing
to a neighbour, evolve again, and the best of a cell is kept. The emptiest
sequences of all cells are opened again and their pieces dealt into new cells,
until one cell holds what is left. Only lengths travel; token ids are joined to
their places at the end.
"""

from __future__ import annotations

import random
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_root
from .tokens import token_bytes

CELL, ISLANDS, CHILDREN = 16_000, 2, 12
REOPENED = 16  # one of so many sequences of a cell is packed again with those of others


def cut(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Token pieces of at most ``size`` ids: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document's ids end in ``end_id``. Only longer ones are cut, into full pieces
    after a first one that takes the remainder. NULL and empty texts are the end id
    alone. ``ids`` are little-endian unsigned 32-bit numbers.
    """
    whole = docs.select("doc_id", token_bytes(F.col("text"), tokenizer, end_id).alias("all")).withColumn(
        "blocks", F.expr(f"int((octet_length(all) div 4 - 1) div {size})")).withColumn(
        "first", F.expr(f"int(octet_length(all) div 4) - blocks * {size}"))
    pieces = whole.select("doc_id", F.posexplode(F.expr(f"""
        transform(sequence(0, blocks), k -> struct(
            if(k = 0, 0L, bigint(first + (k - 1) * {size})) AS start,
            if(k = 0, bigint(first), {size}L) AS length,
            if(k = 0, substring(all, 1, 4 * first), substring(all, 4 * (first + (k - 1) * {size}) + 1, {4 * size})) AS ids))
        """)).alias("piece", "part"))
    return pieces.select("doc_id", "piece", "part.*")


def _filled(group: list[int], length: list[int]) -> int:
    return sum(map(length.__getitem__, group))


def best_fit(items: list[int], length: list[int], bins: list[list[int]], size: int, draw: random.Random | None = None) -> list[list[int]]:
    """Add items, longest first, each to the fullest sequence that still has room.

    With ``draw``, items of similar length change places at random, which leads to other packings.
    """
    rank = length if draw is None else {i: length[i] * draw.uniform(1, 1.05) for i in items}
    by_room: list[list[list[int]]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if some sequence has room for exactly r more ids
    for group in bins:
        room = size - _filled(group, length)
        by_room[room].append(group)
        rooms |= 1 << room
    for i in sorted(items, key=rank.__getitem__, reverse=True):
        fitting = rooms >> length[i]
        if fitting:
            room = length[i] + (fitting & -fitting).bit_length() - 1
            group = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            group.append(i)
        else:
            group, room = [i], size
        by_room[room - length[i]].append(group)
        rooms |= 1 << room - length[i]
    return [group for groups in by_room for group in groups]


def _fitness(bins: list[list[int]], length: list[int]) -> tuple[int, int]:
    """Fewer sequences first, then fuller ones among the same number."""
    return -len(bins), sum(_filled(group, length) ** 2 for group in bins)


def crossover(a: list[list[int]], b: list[list[int]], length: list[int], size: int, draw: random.Random) -> list[list[int]]:
    """A child of two packings: a with a share of b's well-filled sequences injected whole."""
    full = sorted(b, key=lambda group: _filled(group, length), reverse=True)[:max(1, len(b) // 2)]
    injected = draw.sample(full, max(1, len(full) // 2))
    inside = {i for group in injected for i in group}
    kept, displaced = [list(group) for group in injected], []
    for group in a:
        if inside.isdisjoint(group):
            kept.append(list(group))
        else:
            displaced += [i for i in group if i not in inside]
    # Sequences with room are dissolved too, so that their pieces can fill others.
    filled = [group for group in kept if _filled(group, length) == size]
    displaced += [i for group in kept if _filled(group, length) < size for i in group]
    return best_fit(displaced, length, filled, size, draw)


def evolve(length: list[int], packings: list[list[list[int]]], size: int, seed: int, children: int = CHILDREN) -> list[list[int]]:
    """The best packing after some children; starts from the given packings and a best-fit one."""
    draw = random.Random(seed)
    everything = list(range(len(length)))
    population = [(_fitness(p, length), p) for p in (*packings, best_fit(everything, length, [], size))]
    while len(population) < 4:
        loose = set(draw.sample(everything, len(everything) // 3))
        packed = best_fit([i for i in everything if i not in loose], length, best_fit(list(loose), length, [], size), size)
        population.append((_fitness(packed, length), packed))
    fewest = -(-sum(length) // size)
    for _ in range(children):
        population.sort(key=itemgetter(0), reverse=True)
        if len(population[0][1]) == fewest:
            break
        (_, a), (_, b) = draw.sample(population, 2)
        child = crossover(a, b, length, size, draw)
        population[-1] = _fitness(child, length), child
    return max(population, key=itemgetter(0))[1]


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``size``.

    Every row gets a place of its own, repeated rows included; all columns stay,
    and those of the two names are replaced. The pieces are written to the
    checkpoint folder once, so they aren't made again for each step.
    """
    shared_root(pieces.sparkSession)
    rows = pieces.drop("sequence_id", "offset").withColumn("_item", F.monotonically_increasing_id()).checkpoint()
    loose = rows.where(F.col("length") < size).select(F.col("_item").alias("item"), F.col("length").cast("int"))
    placed, level, cells = None, 0, 2
    while cells > 1:
        cells = max(1, -(-loose.count() // CELL))
        packed = _pack_cells(loose, cells, size, level).checkpoint()
        closed = packed.where("NOT reopened").select(F.col("item").alias("_item"), "sequence_id", "offset")
        placed = closed if placed is None else placed.union(closed)
        loose = packed.where("reopened").select("item", "length")
        level += 1
    return rows.join(placed, "_item", "left").withColumns({
        "sequence_id": F.coalesce("sequence_id", -1 - F.col("_item")), "offset": F.coalesce("offset", F.lit(0))}).drop("_item")


def _pack_cells(items: DataFrame, cells: int, size: int, level: int) -> DataFrame:
    """Pack items (``item``, ``length``) in cells; of several cells, the emptiest sequences are marked ``reopened``."""
    state = "cell int, island int, item long, length int, packing int, bin int"

    def evolved(group: pd.DataFrame, seed: int) -> pd.DataFrame:
        """The best packing evolved from all that a group holds."""
        items = group.drop_duplicates("item").sort_values(["length", "item"], ascending=False).reset_index(drop=True)
        held: dict[int, dict[int, list[int]]] = {}
        for number, bin_, i in zip(group["packing"].tolist(), group["bin"].tolist(), pd.Index(items["item"]).get_indexer(group["item"]).tolist(), strict=True):
            if number >= 0:
                held.setdefault(number, {}).setdefault(bin_, []).append(i)
        best = evolve(items["length"].tolist(), [list(bins.values()) for bins in held.values()], size, seed)
        at = {i: n for n, bin_ in enumerate(best) for i in bin_}
        return items.assign(packing=0, bin=[at[i] for i in items.index])

    def island(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        cell, number = map(int, key)
        return evolved(group, 1000 * cell + number).assign(cell=cell, island=number)[["cell", "island", "item", "length", "packing", "bin"]]

    def places(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        best = evolved(group.assign(packing=group["island"]), 1000 * int(key[0]) + 999).sort_values(["bin", "item"])
        filled = best.groupby("bin")["length"].sum().sort_values(kind="stable")
        few = -(-len(filled) // REOPENED) if cells > 1 else 0
        return pd.DataFrame({"item": best["item"], "length": best["length"], "sequence_id": (level << 50) + (int(key[0]) << 16) + best["bin"],
                             "offset": best.groupby("bin")["length"].cumsum() - best["length"], "reopened": best["bin"].isin(filled.index[:few])})

    dealt = items.select(F.pmod(F.xxhash64("item", F.lit(level)), F.lit(cells)).cast("int").alias("cell"),
                         F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"), "item", "length",
                         F.lit(-1).alias("packing"), F.lit(0).alias("bin"))
    settled = dealt.groupBy("cell", "island").applyInPandas(island, state)
    migrated = settled.select("cell", F.explode(F.array(
        F.struct("island", F.lit(0).alias("packing")),
        F.struct(F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.lit(1).alias("packing")))).alias("to"),
        "item", "length", "bin").select("cell", "to.island", "item", "length", "to.packing", "bin")
    return migrated.groupBy("cell", "island").applyInPandas(island, state).groupBy("cell").applyInPandas(
        places, "item long, length int, sequence_id long, offset long, reopened boolean")
