"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_root


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type; the result has ``node`` and
    ``component`` for every node but the smallest of each component. Alternates large and
    small stars: each node hands its larger, then its smaller neighbours to the
    smallest one it knows, until all of a component point to its smallest node.
    Every round is written to the shared checkpoint folder.
    """
    shared_root(links.sparkSession)
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct().checkpoint())
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()) != before:
        before = now
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = (both.where("to > node").join(least, "node")
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = small.union(least.select("node", "least")).distinct().checkpoint()
    return edges.select("node", F.col("to").alias("component"))
