"""Benchmark passages in a corpus, found by q-gram counts in diagonal bands.

If a passage of m bytes occurs in a text with at most e edits, the two
share at least m - q + 1 - e q q-grams, all on neighbouring diagonals (text
position less passage position). So shared q-grams are counted in
overlapping bands of diagonals, only bands that reach the bound are kept,
and banded alignment confirms them.

Both sides are lower-cased and reduced to words of letters and digits with
one space between, so that case, punctuation and line breaks don't hide a
passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import corpus_table
from marketlens.llm.text_arrays import lower, text_chunks

#: Bytes per q-gram; eight fill one machine word, so q-grams are compared exactly.
Q = 8
FILTER_BITS = 22
FOUND = "array<struct<item_id:long,start:long,end:long,edits:int>>"

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8)] = True
_WORD_BYTE[128:] = True


def normalise(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words with one space between them, and where each kept byte stood."""
    data = lower(data)
    # Latin capitals with accents: the second byte after 0xC3 decides the case.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[accented] += 0x20
    word = _WORD_BYTE[data]
    keep = word.copy()
    keep[1:] |= word[:-1]  # the first byte after a word becomes its space
    places = np.flatnonzero(keep)
    return np.where(word[places], data[places], 32).astype(np.uint8), places


def qgrams(data: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one integer."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    grams, held = data.astype(np.uint64), 1
    while held < Q:  # runs of one byte, then two, four and eight
        grams = grams[:-held] | grams[held:] << np.uint64(8 * held)
        held *= 2
    return grams


def edit_distance(passage: np.ndarray, region: np.ndarray, budget: int) -> int | None:
    """The fewest edits that turn the passage into some part of the region, if within the budget.

    Only diagonals that the region allows are filled: row i of the table
    covers region positions from i - budget on.
    """
    band = len(region) - len(passage) + 2 * budget
    if band < budget:
        return None
    padded = np.concatenate([np.zeros(budget, np.uint8), region, np.zeros(budget, np.uint8)])
    steps = np.arange(band + 1)
    # Cell j of row i ends at region position i + j - budget; a passage may start anywhere at no cost.
    row = np.where(steps < budget, 1 << 30, 0)
    for i, byte in enumerate(passage):
        replaced = row + (padded[i : i + band + 1] != byte)
        dropped = np.append(row[1:] + 1, 1 << 30)
        row = np.minimum(replaced, dropped)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > budget:
            return None
    return int(row.min())


class PassageIndex:
    """The q-grams of a block of passages, ready to be searched for in texts."""

    def __init__(self, items: list[tuple[int, bytes]], edit_share: float):
        self.ids, self.passages, self.budgets, self.bounds = [], [], [], []
        grams, owners, places = [], [], []
        for item_id, text in items:
            passage = normalise(np.frombuffer(text, np.uint8))[0]
            passage = passage[:-1] if len(passage) and passage[-1] == 32 else passage
            if not len(passage):
                continue
            # Short passages allow fewer edits, so that the bound never falls below one q-gram.
            count = max(len(passage) - Q + 1, 0)
            budget = min(int(edit_share * len(passage)), max(count - 1, 0) // Q)
            found = qgrams(passage)
            grams.append(found)
            owners.append(np.full(len(found), len(self.ids)))
            places.append(np.arange(len(found)))
            self.ids.append(item_id)
            self.passages.append(passage)
            self.budgets.append(budget)
            self.bounds.append(count - budget * Q)
        every = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.owners = np.concatenate(owners)[order] if owners else np.empty(0, np.int64)
        self.places = np.concatenate(places)[order] if places else np.empty(0, np.int64)
        self.budgets, self.bounds = np.array(self.budgets, np.int64), np.array(self.bounds, np.int64)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self._slots(self.grams)] = True

    @staticmethod
    def _slots(grams: np.ndarray) -> np.ndarray:
        return grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FILTER_BITS)

    def search(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item id, start byte, end byte, edits) of every passage found in a chunk of texts."""
        text, places = normalise(data)
        found = qgrams(text)
        at = np.flatnonzero(self.filter[self._slots(found)])
        if not len(at):
            return
        gram = np.minimum(np.searchsorted(self.grams, found[at]), len(self.grams) - 1)
        known = self.grams[gram] == found[at]
        at, first, count = at[known], self.first[gram[known]], self.count[gram[known]]
        at = np.repeat(at, count)
        entry = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        owner, diagonal = self.owners[entry], at - self.places[entry] + (1 << 16)
        if not len(at):
            return
        # Each band is twice the edit budget wide and overlaps the next by half, so no match is split.
        width = np.maximum(self.budgets[owner], 1) * 2
        candidates = set()
        for shift in (0, 1):
            bands, counts = np.unique(owner << 40 | (diagonal + shift * width // 2) // width, return_counts=True)
            item = bands >> 40
            for i in np.flatnonzero(counts >= self.bounds[item]):
                wide = max(int(self.budgets[item[i]]), 1) * 2
                low = int(bands[i] & ((1 << 40) - 1)) * wide - shift * wide // 2 - (1 << 16)
                candidates.add((int(item[i]), low, low + wide))
        rows = np.searchsorted(places, offsets)  # where each text begins in the normalised bytes
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for item, low, high in sorted(candidates):
            passage, budget = self.passages[item], int(self.budgets[item])
            middle = low + (high - low + len(passage)) // 2
            row = int(np.searchsorted(rows, middle, "right")) - 1
            if not 0 <= row < len(rows) - 1 or best.get((row, item), (0, 0, 1))[2] == 0:
                continue
            start = max(low - budget, int(rows[row]))
            end = min(high + len(passage) + budget, int(rows[row + 1]))
            region = text[start:end]
            exact = region.tobytes().find(passage.tobytes())
            edits = 0 if exact >= 0 else edit_distance(passage, region, budget)
            if edits is not None and ((row, item) not in best or edits < best[row, item][2]):
                span = (start + exact, start + exact + len(passage)) if exact >= 0 else (start, end)
                best[row, item] = (*span, edits)
        for (row, item), (start, end, edits) in sorted(best.items()):
            yield row, self.ids[item], int(places[start] - offsets[row]), int(places[end - 1] + 1 - offsets[row]), edits


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", edit_share: float = 0.08,
                  block_bytes: int = 4_000_000) -> DataFrame:
    """Add ``passages`` to ``documents``: every benchmark item found in the text, with its bytes and edits.

    ``benchmark`` has ``item_id`` and ``text``. Its items are sent to the
    tasks in blocks of at most ``block_bytes``, each block searched in one
    pass over the documents. Null and empty texts and items match nothing.
    """
    items = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    blocks: list[list[tuple[int, bytes]]] = [[]]
    size = 0
    for row in items.orderBy("item_id", "text").toLocalIterator():
        if size + len(row["text"]) > block_bytes and blocks[-1]:
            blocks.append([])
            size = 0
        blocks[-1].append((row["item_id"], bytes(row["text"])))
        size += len(row["text"])

    def searcher(block: list[tuple[int, bytes]]):
        made: list[PassageIndex] = []

        @F.pandas_udf(FOUND)
        def searched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            if not made:
                made.append(PassageIndex(block, edit_share))
            for batch in batches:
                found: list[list[dict]] = [[] for _ in range(len(batch))]
                for first, data, offsets in text_chunks(pa.array(batch, pa.large_string(), from_pandas=True)):
                    for row, item_id, start, end, edits in made[0].search(data, offsets):
                        found[first + row].append({"item_id": item_id, "start": start, "end": end, "edits": edits})
                yield pd.Series(found, dtype=object)

        return searched(F.col(text))

    return documents.withColumn("passages", F.concat(*(searcher(block) for block in blocks)))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    return find_passages(documents, benchmark).where(F.size("passages") == 0).select(*documents.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it holds."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return find_passages(documents, corpus_table(spark, folder, "benchmark")).select("doc_id", F.inline("passages"))
