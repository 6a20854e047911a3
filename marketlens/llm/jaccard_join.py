"""Documents whose sets of word shingles overlap, by a grouped prefix join.

Shingles are put in one order for all documents, common ones last. Two sets
with a Jaccard similarity of at least t then share a shingle among their
first n - ceil(t n) + 1, so only these prefixes are joined. Documents with
one set are one node. Sets with the same prefix and size form a group, and
groups stand for their members until a pair of groups passes the filters;
members are compared exactly.

Only connected groups are asked for, so large groups of near copies need
not be compared pair by pair: where many groups share a shingle, each is
first compared with the smallest of them, and afterwards only pairs that
are still unconnected are compared. No link between different components
is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.corpus import corpus_table, stored
from marketlens.llm.text_arrays import SliceHashes, lower, mix, text_chunks, words

#: Shingles are counted in parts of this many; one held by fewer than LOCAL documents of a part isn't reported by it.
PART, LOCAL = 4_000_000, 4
#: So many of the most common shingles are put last.
MOST_COMMON = 200_000
#: Where more groups than this share a shingle, they are first compared with one of them.
CROWD = 4


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per chunk of texts: the first row, the hashes of all distinct shingles by row, and where each row's begin.

    A text with fewer than ``width`` words has its whole sequence as one shingle.
    """
    for first, data, offsets in text_chunks(texts):
        starts, ends, before = words(data, offsets)
        if not len(starts):
            yield first, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
            continue
        # Written anew with one space after each word, equal sequences are equal bytes.
        keep = np.zeros(len(data) + 1, np.int32)
        np.add.at(keep, starts, 1)
        np.add.at(keep, ends, -1)
        inside = np.cumsum(keep[:-1]) > 0
        lengths = ends - starts + 1
        at = np.cumsum(lengths) - lengths
        text = np.full(int(lengths.sum()), 32, np.uint8)
        text[np.arange(int(inside.sum())) + np.repeat(np.arange(len(starts)), lengths - 1)] = lower(data[inside])
        rows = np.repeat(np.arange(len(before) - 1), np.diff(before))
        last = np.minimum(np.arange(len(starts)) + width, before[rows + 1]) - 1
        whole = (last - np.arange(len(starts)) == width - 1) | (np.arange(len(starts)) == before[rows])
        begin, end, rows = at[whole], (at + lengths)[last[whole]], rows[whole]
        hashes = SliceHashes(text).of(begin, end)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        yield first, hashes[new], np.searchsorted(rows[new], np.arange(len(before)))


def _common_shingles(documents: DataFrame, text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles of all documents, sorted, and their ranks from rare to common; at most MOST_COMMON."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counts() -> pa.RecordBatch:
            shingles, n = np.unique(np.concatenate(held), return_counts=True)
            often = n >= LOCAL
            return pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

        for batch in batches:
            for _, hashes, _ in shingle_sets(batch[0], width):
                held.append(hashes)
                if sum(map(len, held)) > PART:
                    yield counts()
                    held.clear()
        if held:
            yield counts()

    found = documents.select(text).mapInArrow(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = found.orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").toPandas()
    shingles = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], (len(shingles) - order).astype(np.uint64)


def _as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _set_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One id per set, from the sum of its hashes; 0 for an empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    sizes = np.diff(offsets).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes), 0).view(np.int64)


def _prefixes(documents: DataFrame, document: str, text: str, width: int, percent: int,
              common: np.ndarray, ranks: np.ndarray) -> DataFrame:
    """Per document: set id, set size, and the first shingles in the common order."""
    top = np.uint64(1 << 63)

    def prefixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, offsets in shingle_sets(batch["text"], width):
                sizes = np.diff(offsets)
                ranked = hashes >> np.uint64(1)
                if len(common):
                    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                    ranked = np.where(common[at] == hashes, ranks[at] | top, ranked)
                rows = np.repeat(np.arange(len(sizes)), sizes)
                ranked = ranked[np.lexsort((ranked, rows))]
                kept = np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)
                inside = np.arange(len(rows)) - offsets[rows] < kept[rows]
                yield pa.RecordBatch.from_arrays([
                    batch["document"].slice(first, len(sizes)), pa.array(sizes), pa.array(_set_ids(hashes, offsets)),
                    _as_lists(ranked[inside], np.concatenate([[0], np.cumsum(kept)])),
                ], ["document", "size", "set_id", "prefix"])

    kind = documents.schema[document].dataType.simpleString()
    return documents.select(F.col(document).alias("document"), F.col(text).alias("text")).mapInArrow(
        prefixed, f"document {kind}, size long, set_id long, prefix array<long>")


def _whole_sets(documents: DataFrame, text: str, width: int) -> DataFrame:
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, offsets in shingle_sets(batch[0], width):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_ids(hashes, offsets)), _as_lists(hashes, offsets)], ["set_id", "shingles"])

    return documents.select(text).mapInArrow(whole, "set_id long, shingles array<long>")


def similar(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether two sets with this many shared members reach the similarity."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def _reachable(a: str, b: str, percent: int) -> Column:
    """Whether sets whose first shared shingle stands at these places can be similar.

    Neither set shares what stands before it. Similar sets pass at their
    first shared shingle, so none is lost.
    """
    left, right = F.col(f"{a}.size"), F.col(f"{b}.size")
    return similar(F.least(left - F.col(f"{a}.place"), right - F.col(f"{b}.place")), left, right, percent)


def near_copies(documents: DataFrame, document: str = "doc_id", text: str = "text", width: int = 5,
                percent: int = 80) -> DataFrame:
    """Per document its shingle count ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Texts with equal sets of shingles are linked; null and wordless texts
    have none and stand alone. Rows that repeat an id are documents of their
    own with that id. A null id is reached by no other and gets the smallest
    id of its component.
    """
    sets = stored(_prefixes(documents, document, text, width, percent, *_common_shingles(documents, text, width)), "shingle-prefixes")

    # Groups: sets with one prefix and size. The smallest set leads its group.
    member = sets.where("size > 0").select("set_id", "size", F.xxhash64("prefix", "size").alias("group_id"), "prefix")
    groups = stored(member.groupBy("group_id").agg(
        F.min("set_id").alias("leader"), F.max("set_id").alias("last"), F.first("size").alias("size"),
        F.first("prefix").alias("prefix")), "shingle-groups")
    several = member.join(groups.where("leader != last").select("group_id", "leader"), "group_id").select(
        "group_id", "set_id", "leader").distinct()

    posted = groups.select(F.posexplode("prefix").alias("place", "shingle"), "group_id", "size")
    crowds = stored(posted.groupBy("shingle").agg(F.count("*").alias("n"), F.min(F.struct("group_id", "place", "size")).alias("first"))
                    .where(F.col("n") > CROWD).select("shingle", "first"), "shingle-crowds")
    quiet = posted.join(crowds, "shingle", "left_anti")
    crowded = stored(posted.join(crowds, "shingle"), "crowded-shingles")
    pairs = quiet.alias("a").join(quiet.alias("b"), "shingle").where(
        (F.col("a.group_id") < F.col("b.group_id")) & _reachable("a", "b", percent)).select(
        F.col("a.group_id").alias("a"), F.col("b.group_id").alias("b"))
    starred = crowded.alias("b").where((F.col("group_id") != F.col("first.group_id")) & _reachable("first", "b", percent)).select(
        F.col("first.group_id").alias("a"), F.col("group_id").alias("b"))
    pairs = stored(_promising(pairs.union(starred).distinct(), groups, percent), "shingle-pairs")

    # Every set that any comparison below can need, read once more in full.
    by_group = groups.select("group_id", "leader")
    met = pairs.select(F.explode(F.array("a", "b")).alias("group_id")).union(crowded.select("group_id")).distinct()
    # Lists of ids are stored first, so that short ones are seen to be short and no text or set is shuffled for them.
    asked = stored(member.join(met, "group_id", "left_semi").select("set_id").union(several.select("set_id")).distinct(), "asked-sets")
    holders = stored(sets.join(asked, "set_id", "left_semi").groupBy("set_id").agg(F.min("document").alias("document"))
                     .select("document").distinct(), "set-holders")
    repeated = stored(sets.groupBy("document").count().where("count > 1").select("document"), "repeated-ids")
    held = documents.join(holders, documents[document].eqNullSafe(holders["document"]), "left_semi")
    again = documents[document].eqNullSafe(repeated["document"])
    once, more = (_whole_sets(held.join(repeated, again, how), text, width).join(asked, "set_id", "left_semi")
                  for how in ("left_anti", "left_semi"))
    # A set is read from one id, so only rows that repeat an id can bring it twice.
    whole = stored(once.union(more.dropDuplicates(["set_id"])), "shingle-sets")

    def linked(candidates: DataFrame) -> DataFrame:
        """The pairs of sets that are similar indeed."""
        left = whole.select(F.col("set_id").alias("a"), F.col("shingles").alias("in_a"))
        right = whole.select(F.col("set_id").alias("b"), F.col("shingles").alias("in_b")).join(candidates.select("b"), "b", "left_semi")
        shared = F.size(F.array_intersect("in_a", "in_b"))
        return candidates.join(left, "a").join(right, "b").where(
            similar(shared, F.size("in_a"), F.size("in_b"), percent)).select("a", "b")

    leaders = pairs.join(by_group.toDF("a", "set_a"), "a").join(by_group.toDF("b", "set_b"), "b").select("set_a", "set_b")
    compared = leaders.union(several.where("set_id != leader").select("leader", "set_id")).toDF("a", "b")
    links = stored(linked(stored(compared, "compared-sets")), "shingle-links")
    found = connected_components(links)

    # What is still apart though it shares a shingle: expand groups to members and compare those.
    placed = member.select("group_id", "set_id", "size").distinct().join(
        found.toDF("set_id", "component"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    apart = (F.col("a.component") != F.col("b.component")) & (F.col("a.set_id") < F.col("b.set_id"))
    named = [F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")]
    several_sets = several.select("group_id").distinct()
    many = placed.join(several_sets, "group_id", "left_semi")
    within = many.alias("a").join(many.alias("b"), "group_id").where(apart).select(*named)
    wide = pairs.join(several_sets.toDF("a"), "a", "left_semi").union(pairs.join(several_sets.toDF("b"), "b", "left_semi").select("a", "b"))
    present = stored(crowded.select("shingle", "group_id", "place", "size").join(
        placed.select("group_id", "component").distinct(), "group_id"), "shingle-crowd-members")
    mixed = present.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    present = present.join(mixed.select("shingle"), "shingle", "left_semi")
    across = present.alias("a").join(present.alias("b"), "shingle").where(
        (F.col("a.component") != F.col("b.component")) & (F.col("a.group_id") < F.col("b.group_id")) & _reachable("a", "b", percent)
    ).select(F.col("a.group_id").alias("a"), F.col("b.group_id").alias("b")).distinct()
    between = wide.union(_promising(across, groups, percent)).distinct().toDF("group_a", "group_b").join(
        placed.alias("a"), F.col("group_a") == F.col("a.group_id")).join(
        placed.alias("b"), F.col("group_b") == F.col("b.group_id")).where(
        F.col("a.component") != F.col("b.component")).select(*named)
    apart_still = stored(within.union(between).distinct(), "shingle-pairs")
    rest = stored(linked(apart_still), "shingle-links")
    if not rest.isEmpty():
        found = connected_components(links.union(rest))

    # The smallest document id of each component; only sets in links have a component yet.
    labelled = sets.select("document", "size", "set_id").join(found.toDF("set_id", "component"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = labelled.where("size > 0").groupBy("component").agg(F.min("document").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        F.col("document").alias(document), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("document")).alias("component_id"))


def _promising(pairs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The pairs of groups whose prefixes share enough for their members to be similar.

    Beyond the shorter reach of the two prefixes, shingles can only be shared
    by what remains of that set.
    """
    left = groups.select(F.col("group_id").alias("a"), F.col("size").alias("size_a"), F.col("prefix").alias("prefix_a"))
    right = groups.select(F.col("group_id").alias("b"), F.col("size").alias("size_b"), F.col("prefix").alias("prefix_b"))
    most = F.size(F.array_intersect("prefix_a", "prefix_b")) + F.greatest(
        F.col("size_a") - F.size("prefix_a"), F.col("size_b") - F.size("prefix_b"))
    return pairs.join(left, "a").join(right, "b").where(
        similar(F.least(most, "size_a", "size_b"), F.col("size_a"), F.col("size_b"), percent)).select("a", "b")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and its component of near copies."""
    return near_copies(corpus_table(spark, folder, "documents").select("doc_id", "text"))
