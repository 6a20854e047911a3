"""Byte strings that an earlier document already holds, by sorting suffixes bucketed by anchors.

The anchor of a 50-byte string is the smallest hash of the 22-byte strings in
it, so equal strings have equal anchors. Neighbouring strings mostly share
theirs, in runs of 15 strings or so. Runs whose anchor no other text has
can't hold a shared string, so only anchors are exchanged to find the others.

Those runs then meet by anchor, each with its piece of text. There the
suffixes that start in them are sorted by their first 50 bytes, and equal
neighbours are compared by document. An anchor of very many texts is divided
by whole 50-byte strings, so that no bucket outgrows a task.

Equal texts take part once, as the one of the smallest id; the others are
repeated from end to end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.corpus import corpus_table, stored
from marketlens.llm.text_arrays import SliceHashes, text_chunks

LENGTH = 50
#: Bytes hashed for an anchor, and how many such strings lie in one of ``LENGTH`` bytes.
ANCHOR = 22
CHOICES = LENGTH - ANCHOR + 1
#: Bits kept of an anchor. Different strings may share one, as the strings themselves are compared in the end.
ANCHOR_BITS = 40
ANCHOR_MASK = (1 << ANCHOR_BITS) - 1
#: A span is its start and, in this many last bits, its length, which is below ``2 * LENGTH``.
SPAN_BITS = 7
#: Anchors that more texts share than this are divided by whole strings.
CROWD = 20_000
#: Rows handed on at a time.
ROWS = 20_000


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring 50-byte strings with one anchor: where the first starts, how many there are, and row and anchor in one number."""
    hashed = np.arange(max(len(data) - ANCHOR + 1, 0))
    least = SliceHashes(data).of(hashed, hashed + ANCHOR) >> np.uint64(64 - ANCHOR_BITS)
    # The smallest of 2, 4, 8, 16 and at last all choices.
    for step in (1, 2, 4, 8, CHOICES - 16):
        least = np.minimum(least[:-step], least[step:])
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(rows[: len(least)] == rows[LENGTH - 1 :])
    keys = rows[starts] << ANCHOR_BITS | least[starts].astype(np.int64)
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    # Periodic text can keep its anchor for long; such runs are cut.
    order = np.arange(len(starts))
    new |= (order - np.maximum.accumulate(np.where(new, order, 0))) % CHOICES == 0
    begins = np.flatnonzero(new)
    return starts[begins], np.diff(begins, append=len(starts)), keys[begins]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct anchors of every text."""
    for batch in batches:
        for first, data, offsets in text_chunks(batch["text"]):
            keys = np.unique(_runs(data, offsets)[2])
            yield pa.RecordBatch.from_arrays([
                pa.array(keys & ANCHOR_MASK), batch["number"].take(pa.array(first + (keys >> ANCHOR_BITS)))], ["anchor", "number"])


def _slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """``data[start:start + length]`` for each pair."""
    ends = np.cumsum(lengths)
    taken = data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(taken)])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every run with a shared anchor.

    Crowded anchors are listed with their bits inverted; their runs come as
    single strings, with their own hash for an anchor.
    """
    for batch in batches:
        for first, data, offsets in text_chunks(batch["text"]):
            starts, counts, keys = _runs(data, offsets)
            listed = batch["shared"].slice(first, len(offsets) - 1)
            anchor = np.asarray(listed.flatten())
            known = np.repeat(np.arange(len(listed)), np.asarray(listed.value_lengths())) << ANCHOR_BITS | np.maximum(anchor, ~anchor)
            shared = np.isin(keys, known)
            starts, counts, keys = starts[shared], counts[shared], keys[shared]
            crowded = np.isin(keys, known[anchor < 0])
            hashes = SliceHashes(data) if crowded.any() else None
            for part in range(0, len(keys), ROWS):
                at, n, key, single = (values[part : part + ROWS] for values in (starts, counts, keys, crowded))
                anchors = key & ANCHOR_MASK
                if single.any():
                    times = np.where(single, n, 1)
                    at = np.repeat(at, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    n, key, anchors, single = (np.repeat(values, times) for values in (np.where(single, 1, n), key, anchors, single))
                    anchors[single] = hashes.of(at[single], at[single] + LENGTH).view(np.int64)
                rows = key >> ANCHOR_BITS
                taken = pa.array(first + rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors), batch["document"].take(taken), batch["number"].take(taken), pa.array(at - offsets[rows]),
                    _slices(data, at, n + LENGTH - 1),
                ], ["anchor", "document", "number", "place", "piece"])


def _repeated(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows with strings that a row of an earlier document holds; where the first of these starts and the last ends.

    Rows are in the order of their anchors and documents.
    """
    data = pieces["piece"].combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    counts = np.diff(offsets) - LENGTH + 1
    rows = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    content = np.frombuffer(data.buffers()[2], np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(content, LENGTH)[offsets[rows] + step].view(f"S{LENGTH}")[:, 0]
    order = np.argsort(suffixes, kind="stable")
    ordered = suffixes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    ids = np.asarray(pieces["document"].combine_chunks().dictionary_encode("encode").indices)
    document = ids[rows[order]]
    # Equal suffixes stay in the order of their documents, so the first one's is the earliest.
    repeated = np.zeros(len(rows), bool)
    repeated[order] = document != document[np.flatnonzero(new)][np.cumsum(new) - 1]
    found = np.flatnonzero(repeated)
    hit, first = np.unique(rows[found], return_index=True)
    last = np.append(first[1:], len(found)) - 1
    # The strings of one run overlap, so they cover everything from the first to the last.
    place = np.asarray(pieces["place"].combine_chunks())[hit]
    return hit, place + step[found[first]], place + step[found[last[: len(hit)]]] + LENGTH


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What earlier documents hold of each piece, for pieces in the order of their anchors and documents."""
    known = None
    for batch in batches:
        if not batch.num_rows:
            continue
        pieces = pa.Table.from_batches([batch])
        before = 0
        if known is not None:
            before = known.num_rows
            pieces = pa.concat_tables([known, pieces])
        hit, start, end = _repeated(pieces)
        new = hit >= before
        yield pa.RecordBatch.from_arrays([
            pieces["number"].combine_chunks().take(pa.array(hit[new])), pa.array(start[new] << SPAN_BITS | (end - start)[new]),
        ], ["number", "span"])
        # Later rows of the last anchor only need the first row of each piece.
        anchors = np.asarray(pieces["anchor"].combine_chunks())
        open_rows = pieces.slice(int(np.searchsorted(anchors, anchors[-1])))
        codes = np.asarray(open_rows["piece"].combine_chunks().dictionary_encode().indices)
        known = open_rows.take(pa.array(np.sort(np.unique(codes, return_index=True)[1])))


def _cut(text: bytes | None, first: bool, found: np.ndarray | None) -> tuple[int, int, int, str]:
    data = np.frombuffer(text or b"", np.uint8)
    edges = np.zeros(len(data) + 1, np.int64)
    if not first and len(data) >= LENGTH:  # a copy of an earlier text
        edges[0] = 1
    elif found is not None:
        starts = found >> SPAN_BITS
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + (found & (1 << SPAN_BITS) - 1), -1)
    removed = np.cumsum(edges[:-1]) > 0
    spans = int(np.sum(removed[1:] & ~removed[:-1])) + int(removed[:1].sum())
    return len(data), int(removed.sum()), spans, hashlib.sha256(data[~removed].tobytes()).hexdigest()


def find_repeated_bytes(documents: DataFrame, document: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, how much of it lies in 50-byte strings that a document with a smaller id holds too.

    Returns the length in bytes, the bytes and runs to remove, and the
    checksum of what remains. Null texts are empty. Rows that repeat an id
    don't count as earlier than each other; documents without an id come
    after all others.
    """
    texts = documents.select(F.col(document).alias("document"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("text_id", F.xxhash64("text"))
    id_type = texts.schema["document"].dataType.simpleString()
    firsts = texts.where(F.length("text") >= LENGTH).groupBy("text_id").agg(F.min("document").alias("document"))
    firsts = stored(firsts.withColumn("number", F.monotonically_increasing_id()), "first-texts")

    def joined(known: DataFrame, how: str = "inner") -> DataFrame:
        """The texts with what is known of the first of each."""
        known = known.withColumnsRenamed({"text_id": "first_id", "document": "first_document"})
        same = (F.col("text_id") == F.col("first_id")) & F.col("document").eqNullSafe(F.col("first_document"))
        return texts.join(known, same, how)

    anchors = joined(firsts).select("number", "text").mapInArrow(_anchors, "anchor long, number long")
    counted = anchors.withColumn("texts", F.count("*").over(Window.partitionBy("anchor"))).where("texts > 1")
    listed = F.when(F.col("texts") > CROWD, F.bitwise_not("anchor")).otherwise(F.col("anchor"))
    shared = counted.groupBy("number").agg(F.collect_list(listed).alias("shared"))
    pieces = joined(firsts.join(shared, "number")).select("document", "number", "text", "shared").mapInArrow(
        _pieces, f"anchor long, document {id_type}, number long, place long, piece binary")
    repeats = pieces.repartition("anchor").sortWithinPartitions("anchor", F.asc_nulls_last("document")).mapInArrow(
        _compare, "number long, span long")
    spans = repeats.groupBy("number").agg(F.collect_list("span").alias("spans"))

    @F.pandas_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept_sha256:string>")
    def cut(contents: pd.Series, first: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(*row) for row in zip(contents, first, spans)],
                            columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    marks = firsts.join(spans, "number", "left")
    return joined(marks, "left").select(
        F.col("document").alias(document), cut("text", F.col("first_id").isNotNull(), "spans").alias("cut"),
    ).select(document, "cut.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The bytes of every document that earlier documents already hold."""
    return find_repeated_bytes(corpus_table(spark, folder, "documents"))
