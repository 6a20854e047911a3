"""Connected groups of a graph too large for one task.

Alternating star steps: each node's larger neighbours are linked to its
least one, then each node's smaller neighbours are. The number of rounds
grows with the logarithm of the graph's size, not with its diameter. Least
neighbours are aggregated before the shuffle, and no task gathers the
neighbours of a node, so one very common node is no obstacle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.storage import kept


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("least", "node").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", "least")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_groups(edges: DataFrame) -> DataFrame:
    """The least member of the group of every node that isn't itself the least.

    ``edges`` has two columns of one ordered type; direction, repeats,
    loops and nulls don't matter. Returns ``node`` and ``group``. Every
    round is written to the shared store, so lost executors cost one round
    at most.
    """
    a, b = (F.col(name) for name in edges.columns)
    edges = kept(edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    before, now = None, _digest(edges)
    while now != before:
        edges = kept(_link_smaller(_link_larger(edges)), "links")
        before, now = now, _digest(edges)
    return edges.toDF("node", "group")
