"""Connected components of a graph of hashed nodes, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that occurs in ``links`` (columns ``a`` and ``b``).

    In each round every node joins the smallest node next to it, and links
    are redrawn between the nodes joined, until none remains. Node ids must
    be hashes: in that random order a round removes a constant share of the
    nodes, so the number of rounds grows with the logarithm of the longest
    chain. Each round is stored, as it is read twice.
    """
    rounds: list[DataFrame] = []
    left = links.where("a != b").select("a", "b")
    while True:
        both = left.union(left.select("b", "a"))
        joined = both.groupBy("a").agg(F.min("b").alias("b"))
        joined = stored(joined.select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "components")
        rounds.append(joined)
        left = (
            left.join(joined.toDF("a", "to_a"), "a").join(joined.toDF("b", "to_b"), "b")
            .where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct()
        )
        left = stored(left, "component-links")
        if left.isEmpty():
            break
    found = rounds.pop()
    while rounds:
        later = found.toDF("component", "last")
        found = rounds.pop().join(later, "component", "left").select(
            "node", F.coalesce("last", "component").alias("component"))
    return found
