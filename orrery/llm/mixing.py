"""Mixing sources of documents to target weights, in blocks of a fixed number of words.

The words of each source, in a shuffled order of its documents, fill its numbered
blocks. The mix is a sequence of slots in output shards. Each shard draws how many of
its slots every source gets, a multinomial draw with the targets as chances. The slots
of a source are numbered through all shards, and a pseudorandom permutation of each
pass over the source maps these numbers to its blocks. Where the draws of all shards
exceed a source's target, its last slots go to the sources that fell short, so that
every source ends within a block of its target. Draws and permutations are hashes of
numbers: a mix can be computed again, in parts, with the same result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir

WORD = r"[^\x20\x09-\x0D]+"
SHARD = 65_536  # slots of an output shard
CELLS, SWAPS = 1024, 12


class Mix(NamedTuple):
    documents: DataFrame  # the given rows with source_size, target and taken
    blocks: DataFrame  # pieces of documents in the slots of the mix: shard, place, doc_id, first, words


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_of(text: Column, first: Column, words: Column) -> Column:
    """``words`` words of a text after its ``first`` ones, joined by spaces."""
    found = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return F.array_join(F.slice(found, (first + 1).cast("int"), words.cast("int")), " ")


def targets(sources: DataFrame, most: int) -> DataFrame:
    """Share the sum of all ``size`` out by ``weight``, to no source more than ``most`` times its own.

    What a source can't take is shared out again by weight. Sources without a positive
    weight get nothing. Needs one row for each source.
    """
    weighted = F.when(F.col("weight") > 0, F.col("weight").cast("double"))
    cap = F.when(weighted.isNotNull(), F.col("size") * most).otherwise(0).cast("double")
    # Sources reach their caps in ascending order of cap over weight. If those before a source are
    # full, the others share what is left; the level of all open sources is the highest such share.
    order = Window.orderBy((cap / weighted).asc_nulls_first(), "number")
    full_before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum(weighted).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    level = (F.sum("size").over(everyone) - full_before) / open_weight
    shared = sources.withColumns({"_cap": cap, "_weight": weighted, "_level": F.when(weighted.isNotNull(), level)})
    return shared.withColumn("target", F.coalesce(F.least("_cap", F.col("_weight") * F.max("_level").over(everyone)), F.lit(0.0))).drop(
        "_cap", "_weight", "_level")


def permuted(i: Column, size: Column, *key: Column) -> Column:
    """The place of ``i`` in a pseudorandom permutation of 0 to ``size`` - 1 that belongs to ``key``.

    Each step pairs all places by a random sum and swaps the two of a pair, or not, by a
    hash that both share.
    """
    def step(place: Column, number: Column) -> Column:
        partner = F.pmod(F.xxhash64(number, *key) - place, size)
        return F.when(F.xxhash64(F.greatest(place, partner), number, *key) < 0, partner).otherwise(place)
    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), i, step)


def _units(first: Column, count: Column) -> Column:
    """One row for each of ``count`` numbers from ``first``; none if there are none."""
    return F.explode(F.when(count > 0, F.sequence(first, first + count - 1)))


def _placed(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the source's ``number`` and ``start``, the words before a document in its source.

    A source is summed in as many groups as each group has documents, about, so that no
    task takes a whole source. ``start`` is NULL for a document without words.
    """
    groups = int(rows.count() ** 0.5) + 1
    mixed = F.xxhash64("doc_id", "size")
    numbered = (rows.join(sources.select("number", F.col("source").alias("_source")), F.col("source").eqNullSafe(F.col("_source")))
                .drop("_source").withColumn("_group", F.pmod(mixed, F.lit(groups))))
    totals = numbered.groupBy("number", "_group").agg(F.sum("size").alias("_total"))
    earlier = F.sum("_total").over(Window.partitionBy("number").orderBy("_group")) - F.col("_total")
    here = F.sum("size").over(Window.partitionBy("number", "_group").orderBy(mixed, "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    return (numbered.withColumn("_here", here).join(totals.select("number", "_group", earlier.alias("_earlier")), ["number", "_group"])
            .withColumn("start", F.when(F.col("size") > 0, F.col("_earlier") + F.col("_here"))).drop("_group", "_here", "_earlier"))


def _slots(sources: DataFrame, slots: int) -> DataFrame:
    """The slots of the mix: ``shard``, the source's ``number`` and ``turn``, from 0 to its quota."""
    spark = sources.sparkSession
    width = slots // CELLS + 1
    low, quota = F.col("low"), F.col("quota")
    cells = sources.where(quota > 0).select("number", "low", "quota", _units(F.expr(f"low div {width}"), F.expr(
        f"(low + quota - 1) div {width} - low div {width} + 1")).alias("cell"))
    draws = spark.range(0, slots, 1, slots // 1_000_000 + 1).select(
        F.expr(f"id div {SHARD}").alias("shard"), F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(slots)).alias("draw"))
    counts = (draws.withColumn("cell", F.expr(f"draw div {width}")).join(cells, "cell")
              .where((F.col("draw") >= low) & (F.col("draw") < low + quota)).groupBy("shard", "number").count())
    numbered = counts.withColumn("first", F.sum("count").over(Window.partitionBy("number").orderBy("shard")) - F.col("count"))

    drawn = (sources.select("number", "quota").join(counts.groupBy("number").agg(F.sum("count").alias("drawn")), "number", "left")
             .withColumn("drawn", F.coalesce("drawn", F.lit(0))))
    over, short = F.greatest(F.col("drawn") - quota, F.lit(0)), F.greatest(quota - F.col("drawn"), F.lit(0))
    order = Window.orderBy("number")
    balance = drawn.select("number", "quota", "drawn", (F.sum(over).over(order) - over).alias("over_before"),
                           (F.sum(short).over(order) - short).alias("short_before"), short.alias("short"))
    # A few counts become many slots, so they are dealt to as many tasks as the slots need.
    given = (numbered.join(balance, "number").withColumn("kept", F.greatest(F.least("count", quota - F.col("first")), F.lit(0)))
             .repartition(slots // 200_000 + 1, "shard", "number"))
    kept = given.select("shard", "number", _units(F.col("first"), F.col("kept")).alias("turn"))
    spare = given.select("shard", "quota", "over_before", _units(F.col("first") + F.col("kept"), F.col("count") - F.col("kept")).alias("turn")).select(
        "shard", (F.col("over_before") + F.col("turn") - quota).alias("rank"))
    missing = balance.select("number", "short_before", "drawn", _units(F.lit(0).cast("long"), F.col("short")).alias("i")).select(
        "number", (F.col("short_before") + F.col("i")).alias("rank"), (F.col("drawn") + F.col("i")).alias("turn"))
    return kept.unionByName(spare.join(missing, "rank").drop("rank"))


def mix(sizes: DataFrame, weights: DataFrame, most: int = 3, block: int = 64) -> Mix:
    """Mix documents so that each source takes its share by weight of as many words as there are.

    ``sizes`` has ``doc_id``, ``source`` and ``size``, the number of words; other columns
    stay, those named like results are replaced. ``weights`` has one row for each
    ``source``, NULL being one, with its ``weight``; sources that are absent from it take
    nothing. No document is taken more than ``most`` times. Repeated rows and rows without
    an id are documents of their own. ``blocks`` lists what fills each slot, to be sorted
    by ``shard``, ``place`` and ``position``; `words_of` turns a row into text.
    """
    spark = sizes.sparkSession
    folder = run_dir(spark, "mixing")
    sizes.drop("source_size", "target", "taken", "number", "start").write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")

    totals = rows.groupBy("source").agg(F.sum("size").alias("size"))
    known = weights.select(F.col("source").alias("_source"), "weight")
    numbered = totals.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "size", "weight", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("number"))
    blocks = F.expr(f"(size + {block - 1}) div {block}")
    quota = F.coalesce(F.least(blocks * most, F.round(F.try_divide(F.col("target") * blocks, F.col("size"))).cast("long")), F.lit(0))
    filled = targets(numbered, most).withColumns({"blocks": blocks, "quota": quota})
    # Read from a file, the table has a known size: Spark broadcasts it only if it is small.
    filled.withColumn("low", F.sum("quota").over(Window.orderBy("number")) - F.col("quota")).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")

    _placed(rows, sources).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    begin, end = F.col("start"), F.col("start") + F.col("size")
    pieces = placed.where("start IS NOT NULL").select("number", "doc_id", "start", "size", _units(
        F.expr(f"start div {block}"), F.expr(f"(start + size - 1) div {block} - start div {block} + 1")).alias("block")).select(
        "number", "block", "doc_id", "start", (F.greatest(begin, F.col("block") * block) - begin).alias("first"),
        (F.least(end, (F.col("block") + 1) * block) - F.greatest(begin, F.col("block") * block)).alias("words"))

    slots = _slots(sources, sources.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0])
    turn = F.col("turn")
    chosen = slots.join(sources.select("number", "blocks"), "number").withColumn("pass", F.expr("turn div blocks")).select(
        "shard", F.xxhash64("number", "turn").alias("place"), "number",
        permuted(turn % F.col("blocks"), F.col("blocks"), F.col("number"), F.col("pass")).alias("block"))
    filled_slots = chosen.join(pieces, ["number", "block"])

    taken = filled_slots.groupBy("number", "start").agg(F.sum("words").alias("taken"))
    documents = (placed.join(sources.select("number", F.col("size").alias("source_size"), "target"), "number")
                 .join(taken, ["number", "start"], "left").withColumn("taken", F.coalesce("taken", F.lit(0))).drop("number", "start"))
    return Mix(documents, filled_slots.select("shard", "place", F.col("start").alias("position"), "doc_id", "first", "words"))
