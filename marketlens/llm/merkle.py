"""Merkle trees over the rows of a table: one digest for a whole dataset, and a proof for every row.

Each group of rows (a source, say) has a tree of its own, and the tops of
these trees are the leaves of one more, whose top is the root. A row's proof
holds what stands beside its path at every level, so whoever has the row and
the root can check that the row belongs to the dataset, unchanged.

Only every few levels are stored. Below a stored node lies an aligned
subtree of bounded size; a proof needs the nodes between two stored levels,
so they are computed again from the lower one, subtree by subtree, and
dropped once their rows have taken from them what they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.corpus import let, stored

#: So many neighbouring nodes have one parent.
FANOUT = 3
#: Every so many levels are stored; a subtree in between has FANOUT ** STORED_EVERY nodes at most.
STORED_EVERY = 6
WIDTHS = [FANOUT**level for level in range(STORED_EVERY + 1)]


def record_digest(*columns: Column | str) -> Column:
    """The digest of a row: of each value's byte count, a colon and the value, or a dash for null."""
    def field(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def folded_root(digest: Column | str, proof: Column | str) -> Column:
    """The root that follows from a row's digest and its proof."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.reduce(proof, start, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """The digest of all digests in a proof, in their order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (``group, key, digest, record``) as leaves ``(tree, place, total, digest, record)``.

    A row's place counts the rows before it in its group. Rows are sorted
    over all tasks, and places continue from task to task, so a group of any
    size is spread. Trees are numbered in the order of their groups.
    """
    order = ("group", "key", "digest")
    ordered = stored(stored(rows, "merkle-rows").repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "row", F.monotonically_increasing_id()), "merkle-ordered")
    task = F.shiftright("row", 33)
    runs = ordered.groupBy("group", task.alias("task")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("group")
    runs = stored(runs.select(
        F.col("group").alias("of"), F.col("task").alias("in_task"), F.min("first").over(whole).alias("tree"),
        F.sum("n").over(whole).alias("total"),
        (F.sum("n").over(whole.orderBy("task")) - F.col("n") - F.col("first")).alias("shift")), "merkle-runs")
    return ordered.join(runs, F.col("group").eqNullSafe(F.col("of")) & (task == F.col("in_task"))).select(
        "tree", (F.col("row") + F.col("shift")).alias("place"), "total", "digest", "record")


def _parents(nodes: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT)),
                       lambda first: F.sha2(F.array_join(F.slice(nodes, first, FANOUT), ""), 256))


def _regrown(nodes: Column, total: Column) -> Column:
    """The levels of a subtree from its stored nodes up to its top; a level with one node in the whole tree is the last."""
    return F.reduce(
        F.array(*(F.lit(width) for width in WIDTHS[:-1])), F.array(nodes),
        lambda levels, width: F.when(total > width, F.concat(levels, F.array(_parents(F.element_at(levels, -1))))).otherwise(levels))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """The stored nodes by aligned subtree, each with those of its level in order."""
    subtree = F.floor(F.col("place") / WIDTHS[-1]).alias("subtree")
    return nodes.groupBy("tree", subtree, "total").agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "record"))).alias("nodes"))


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and every stored level above them; the last holds the top of each tree."""
    levels = [leaves]
    while len(levels) == 1 or not levels[-1].where("total > 1").isEmpty():
        top = F.element_at(_regrown(F.col("nodes.digest"), F.col("total")), -1)[0]
        levels.append(stored(_subtrees(levels[-1]).withColumn("digest", top).select(
            "tree", F.col("subtree").alias("place"), F.ceil(F.col("total") / WIDTHS[-1]).alias("total"),
            "digest", F.col("subtree").alias("record")), "merkle-level"))
    return levels


def _beside(levels: Column, at: Column) -> Column:
    """What stands left and right of a node's path through the levels of its subtree, from the ``at``-th node up."""
    def step(nodes: Column, level: Column) -> Column:
        place = F.floor(at / F.get(F.array(*(F.lit(width) for width in WIDTHS)), level)).cast("int")
        before = place % FANOUT
        return F.struct(F.array_join(F.slice(nodes, place - before + 1, before), "").alias("left"),
                        F.array_join(F.slice(nodes, place + 2, FANOUT - 1 - before), "").alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _proved(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The records of the leaves with their proofs, from those of the ``tops`` of the trees down.

    ``tops`` has ``tree``, ``proof`` and other columns, which every leaf of a tree gets.
    """
    shared = [name for name in tops.columns if name not in ("tree", "proof")]
    above = tops.withColumn("subtree", F.lit(0).cast("long"))
    for nodes in reversed(levels[:-1]):
        subtrees = _subtrees(nodes).join(above, ["tree", "subtree"])
        each = let(_regrown(F.col("nodes.digest"), F.col("total")), lambda grown: F.transform("nodes", lambda node, at: F.struct(
            node["record"].alias("record"), F.concat(_beside(grown, at), F.col("proof")).alias("path"))))
        above = subtrees.select("tree", *shared, F.inline(each)).withColumnsRenamed({"record": "subtree", "path": "proof"})
    return above.withColumnRenamed("subtree", "record")


def prove_rows(rows: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """``rows`` with the top of their group's tree, ``subroot``, the ``root`` of all, and their ``proof``.

    Within a group, rows stand in the order of ``key``, then of ``digest``;
    groups stand in their own order. Nulls come first in both. Rows that are
    repeated are leaves of their own. A proof lists, from the row up, the
    digests ``left`` and ``right`` of its path, each joined into one text.
    Columns of ``rows`` called like the new ones are replaced; an empty table
    has no root and gives no rows.
    """
    leaves = _numbered(rows.select(
        F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("record")))
    trees = _stored_levels(leaves)
    subroots = trees[-1].select(F.lit(0).alias("group"), F.col("tree").alias("key"), "digest", F.struct("tree", "digest").alias("record"))
    crown = _stored_levels(_numbered(subroots))
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    root = crown[-1].select("tree", F.col("digest").alias("root"), no_steps.alias("proof"))
    tops = stored(_proved(crown, root).select("record.tree", F.col("record.digest").alias("subroot"), "root", "proof"), "merkle-tops")
    kept = [F.col("record")[name].alias(name) for name in rows.columns if name not in ("subroot", "root", "proof")]
    return _proved(trees, tops).select(*kept, "subroot", "root", "proof")
