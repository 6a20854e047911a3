"""Spelling variants in the vocabulary of a corpus: rare words one edit away from much more common ones.

Words of a group are sorted, so those that begin alike stand together. All
words are then compared with the list at once, letter by letter: a row of
the edit table belongs to a beginning, not to a word, and is worked out once
for all words that share it. Only the three cells around the diagonal can
stay within one edit; where none does, the whole range of words with that
beginning is passed over.

Two words one edit apart share their first half or their last half. So the
vocabulary is first grouped by length, and a group with too many words is
split twice: by the next half of what its words don't yet share at the
front, and by that at the back. No pair is lost, and no group stays large.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.corpus import stored

#: Runs of letters from A to Z and of accented Latin ones, in a text of one byte per character.
RUN = re.compile(b"[A-Za-z\xc0-\xff]+")
#: Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 500_000
#: A group with more words is split, as long as its words may differ in more than one place.
GROUP_WORDS = 2000
#: Letters of a sorted list handled together; a group is never cut.
LIST_LETTERS = 2_000_000
#: Beginnings compared at a time.
COMPARED = 200_000


def count_words(documents: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)``: the runs of Latin letters in all texts, A-Z in lower case, and how often they occur.

    Runs with fewer letters or occurrences are left out; a null text has none.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counts() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in held]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch[0]:
                # Other characters become a question mark, which ends a run as they do.
                found = RUN.findall((value.as_py() or "").encode("latin-1", "replace").lower())
                held.update(word for word in found if len(word) >= min_letters)
                if len(held) > HELD_WORDS:
                    yield counts()
                    held.clear()
        if held:
            yield counts()

    return documents.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count)


def _groups(words: DataFrame) -> DataFrame:
    """``(length, front, back, shared, word)``: groups in which all words one edit apart meet.

    A group has words of ``length`` letters and of one more that share their
    first ``front`` and last ``back`` letters, which ``shared`` holds.
    """
    lengths = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("length")
    open_groups = words.select(lengths, F.lit(0).alias("front"), F.lit(0).alias("back"), F.lit("").alias("shared"), "word")
    key = ["length", "front", "back", "shared"]
    settled = None
    while True:
        sizes = open_groups.groupBy(*key).agg(F.count("*").alias("n"), F.min(F.length("word")).alias("shortest"))
        # Without a word of the group's own length, its pairs all meet in the next one.
        sizes = sizes.where("n > 1 and shortest = length")
        splits = (F.col("n") > GROUP_WORDS) & (F.col("length") - F.col("front") - F.col("back") > 1)
        placed = stored(open_groups.join(sizes.select(*key, splits.alias("splits")), key), "word-groups")
        whole = placed.where("not splits").select(*key, "word")
        settled = whole if settled is None else settled.union(whole)
        crowded = placed.where("splits")
        if crowded.isEmpty():
            return settled
        # One edit leaves all letters but one of the shorter word in place, so one of these halves is untouched.
        half = F.floor((F.col("length") - F.col("front") - F.col("back")) / 2).cast("int")
        halves = [(F.col("front") + half, F.col("back")), (F.col("front"), F.col("back") + half)]
        each = F.explode(F.array(*(F.struct(front.alias("front"), back.alias("back")) for front, back in halves))).alias("half")
        open_groups = crowded.select("length", "word", each).select("length", "half.*", "word").withColumn(
            "shared", _shared(F.col("word"), F.col("front"), F.col("back"))).select(*key, "word")


def _shared(word: Column, front: Column, back: Column) -> Column:
    return F.concat(F.substring(word, F.lit(1), front), F.substring(word, F.length(word) - back + 1, back))


def _pairs_in_list(words: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, one edit apart and in one group, of a list sorted by group and word.

    ``words`` has a word per row, its code points with zeros behind them.
    """
    n, width = words.shape
    # Beginnings of one more letter start where a row differs from the one before in these letters.
    begins = np.ones(n, bool)
    begins[1:] = groups[1:] != groups[:-1]
    starts = np.flatnonzero(begins)
    padded = np.concatenate([words, np.zeros((n, 3), words.dtype)], axis=1)
    word, start = np.arange(n), starts[np.cumsum(begins) - 1]
    # Edits between a beginning of d letters and the word's first d - 1, d and d + 1.
    rows = np.tile(np.array([2, 0, 1], np.uint8), (n, 1))
    for d in range(width + 1):
        longer = begins.copy()
        longer[1:] |= padded[1:, d] != padded[:-1, d]
        children = np.flatnonzero(longer)
        first = np.searchsorted(children, start)
        last = np.searchsorted(children, np.append(starts, n)[np.searchsorted(starts, start, "right")])
        kept = []
        step = 1 + COMPARED * len(word) // max(int((last - first).sum()), 1)
        for at in range(0, len(word), step):
            part = slice(at, at + step)
            fan = last[part] - first[part]
            who = np.repeat(np.arange(at, min(at + step, len(word))), fan)
            child = children[np.arange(len(who)) - np.repeat(np.cumsum(fan) - fan, fan) + np.repeat(first[part], fan)]
            letter, own, row = padded[child, d], word[who], rows[who]
            ended = letter == 0
            # The list's word ends here: the cell at the other word's end holds their edits.
            cell = lengths[own[ended]].astype(np.int64) - d + 1
            near = (cell >= 0) & (cell <= 2)
            near[near] = row[ended][near, cell[near]] == 1
            yield own[ended][near], child[ended][near]
            child, own, row, letter = child[~ended], own[~ended], row[~ended], letter[~ended]
            new = np.empty_like(row)
            new[:, 0] = np.minimum(row[:, 0] + (padded[own, max(d - 1, 0)] != letter), row[:, 1] + 1)
            new[:, 1] = np.minimum(np.minimum(row[:, 1] + (padded[own, d] != letter), row[:, 2] + 1), new[:, 0] + 1)
            new[:, 2] = np.minimum(row[:, 2] + (padded[own, d + 1] != letter), new[:, 1] + 1)
            alive = new.min(axis=1) <= 1
            kept.append((own[alive], child[alive], np.minimum(new[alive], 2)))
        if not kept or d == width:
            return
        word, start, rows = (np.concatenate(parts) for parts in zip(*kept))
        begins, starts = longer, children


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of each pair of words one edit apart, from rows sorted by length, group and word."""
    def compared(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows)
        lengths = table["length"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(lengths)) + 1).tolist(), len(lengths)]
        # Lists with words of one length have no wide rows for the sake of a few long words.
        for part in (table.slice(start, end - start) for start, end in zip(edges, edges[1:])):
            width = part["length"][0].as_py() + 1
            names = part["word"].combine_chunks()
            words = np.array(names.to_pylist(), f"U{width}").view(np.uint32).reshape(-1, width)
            for a, b in _pairs_in_list(words, (words != 0).sum(axis=1), part["group"].to_numpy()):
                if len(a):
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b))], ["word", "near"])

    held: list[pa.RecordBatch] = []
    letters, open_group = 0, None
    for batch in filter(len, batches):
        groups = batch["group"].to_numpy()
        # What stands before the last group of a batch is complete.
        last = int(np.argmax(groups == groups[-1]))
        if letters > LIST_LETTERS and (last or groups[0] != open_group):
            yield from compared([*held, batch.slice(0, last)])
            held, letters, batch = [], 0, batch.slice(last)
        held.append(batch)
        letters, open_group = letters + batch["word"].nbytes, groups[-1]
    if held:
        yield from compared(held)


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """For each word its most frequent near word, if that is ``ratio`` times as frequent, and where such steps lead.

    ``words`` has distinct ``word`` and ``n``. Returns ``word``, ``form`` (the
    near word, or null), ``root`` (from the word along forms to the last),
    ``n``, ``n_near`` (words one edit away) and ``form_n``. Ties go to the
    first word in the order of code points. ``ratio`` is above 1.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    group = F.xxhash64("length", "front", "back", "shared")
    lists = _groups(words).select("length", group.alias("group"), "word")
    pairs = lists.repartition("group").sortWithinPartitions("length", "group", "word").mapInArrow(
        _near_pairs, "word string, near string").distinct()
    best = pairs.join(words.toDF("near", "near_n"), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "spelling-forms")

    # Every step leads to a more frequent word; doubling the steps, few rounds reach the last.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.toDF("root", "later")
        stepped = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("later", "root").alias("root"), F.col("later").isNotNull().alias("moved")), "spelling-roots")
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
