"""Cutting a table into shards of nearly equal weight by a histogram sort.

Rows are put in the order of a whole-number key. Where the shards end is
found without moving any row: every round adds up the weight below a set of
candidate keys, over all partitions, and places the next candidates between
the two that enclose each wanted weight. Once all ends are close enough, the
rows are exchanged a single time.

Each shard is made of parts of bounded size, so no task handles a whole
shard. The rows below each part are counted along with the weight, which
numbers the rows of a shard without another pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.corpus import corpus_table, stored

#: Rows in a part of a shard, about.
PART_ROWS = 1_000_000
#: Candidate keys of a round: at least so many for each end still open, and so many in all.
PROBES, ALL_PROBES = 16, 4096


def _below(rows: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight and the number of rows with a key below each probe, exactly."""
    counted = rows.groupBy(_place(probes)(F.col("key")).alias("place")).agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
    found = counted.toPandas()
    totals = np.zeros((2, len(probes) + 1), np.int64)
    totals[:, found["place"].to_numpy(np.int64)] = found[["weight", "n"]].to_numpy(np.int64).T
    weight, n = np.cumsum(totals[:, :-1], axis=1)
    return weight, n


def _place(bounds: np.ndarray):
    """How many of the sorted bounds a key reaches."""
    @F.pandas_udf("int")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(np.searchsorted(bounds, keys.to_numpy(np.int64), "right").astype(np.int32))

    return place


def _splitters(rows: DataFrame, total: int, low: int, high: int, parts: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The keys at which all parts but the first begin, and the rows below each.

    An end is settled when the weight below it is within ``tolerance`` of a
    part's weight from the wanted one, or when no key is left to try.
    """
    wanted = total * np.arange(1, parts) / parts
    keys, rows_below, error = np.full(parts - 1, low), np.zeros(parts - 1, np.int64), wanted.copy()
    lows, highs = np.full(parts - 1, low), np.full(parts - 1, high)
    while len(still := np.flatnonzero((error > tolerance * total / parts) & (highs - lows > 1))):
        brackets, owners = np.unique(np.stack([lows[still], highs[still]]), axis=1, return_inverse=True)
        each = max(PROBES * parts, ALL_PROBES) // brackets.shape[1] + 1
        steps = [np.unique(start + np.arange(1, each) * max((end - start) // each, 1)) for start, end in brackets.T]
        probes = np.unique(np.concatenate([step[step < end] for step, end in zip(steps, brackets[1])]))
        weight, n = _below(rows, probes)
        for end, owner in zip(still, owners.ravel()):
            inside = slice(*np.searchsorted(probes, [brackets[0, owner] + 1, brackets[1, owner]]))
            near = inside.start + int(np.argmin(np.abs(weight[inside] - wanted[end])))
            if abs(weight[near] - wanted[end]) < error[end]:
                keys[end], rows_below[end], error[end] = probes[near], n[near], abs(weight[near] - wanted[end])
            after = inside.start + int(np.searchsorted(weight[inside], wanted[end]))
            lows[end] = probes[after - 1] if after > inside.start else lows[end]
            highs[end] = probes[after] if after < inside.stop else highs[end]
    return keys, rows_below


def shard_rows(rows: DataFrame, key: str, weight: str, shards: int, tolerance: float = 0.001) -> DataFrame:
    """``rows`` with their ``shard`` and their ``slot`` there, numbered from 0.

    Shards follow the order of ``key``, a whole number that isn't negative,
    and differ in weight by about ``tolerance``, unless rows with one key
    outweigh that: these stay together. Null keys count as 0, null weights as
    nothing. Columns called ``shard`` or ``slot`` are replaced. An empty
    table gives no rows.
    """
    kept = [name for name in rows.columns if name not in ("shard", "slot")]
    keyed = stored(rows.select(F.struct(*kept).alias("row"), F.coalesce(key, F.lit(0)).cast("long").alias("key"),
                               F.coalesce(weight, F.lit(0)).cast("long").alias("weight")), "keyed-rows")
    n, total, low, high = keyed.agg(F.count("*"), F.sum("weight"), F.min("key"), F.max("key")).first()
    finer = max(-(-n // (PART_ROWS * shards)), 1)
    keys, below = _splitters(keyed, total or 0, low or 0, min((high or 0) + 1, 2**63 - 1), shards * finer, tolerance)
    starts = np.concatenate([[0], below])
    # Where a part's rows begin in its shard.
    first_slots = starts - np.repeat(starts[::finer], finer)
    within = Window.partitionBy("part").orderBy("key", "row")
    slot: Column = F.row_number().over(within) - 1 + F.get(F.lit(first_slots), F.col("part"))
    return keyed.withColumn("part", _place(keys)(F.col("key"))).select(
        *(F.col("row")[name].alias(name) for name in kept), F.floor(F.col("part") / finer).cast("int").alias("shard"),
        slot.cast("long").alias("slot"))


def content_key(text: Column | str, document: Column | str) -> Column:
    """A key that puts texts in a random order with equal ones together, and spreads these by document."""
    copies = (1 << 24) - 1
    return F.shiftrightunsigned(F.xxhash64(text).bitwiseAND(F.lit(~copies)).bitwiseOR(F.xxhash64(document).bitwiseAND(F.lit(copies))), 1)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size in bytes, each a random mix with equal texts side by side.

    A text counts one byte more than it has, for what ends it in a file.
    """
    text = F.coalesce("text", F.lit(""))
    rows = corpus_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        content_key("text", "doc_id").alias("key"))
    return shard_rows(rows, "key", "size", 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
