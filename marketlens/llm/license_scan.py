"""Licences in text: windows of words compared with templates by Dice coefficient over word bigrams.

Texts and templates are normalised to lower-case words; line breaks don't
matter. A window is compared with a template only if its size allows the
coefficient to reach the threshold: with threshold t, a template of n
bigrams can match windows of t/(2-t) n to (2-t)/t n bigrams. Windows start
and end at bigrams of the template, so most words are never compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import corpus_table
from marketlens.llm.license_templates import TEMPLATES

WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
MATCHES = "array<struct<license:string,dice:double,first_line:int,last_line:int>>"


def bigrams(text: str) -> list[tuple[str, str]]:
    words = WORD.findall(text.lower())
    return list(zip(words, words[1:]))


class LicenseMatcher:
    """Finds templates in texts; ``templates`` are (identifier, text) pairs."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = 0.8):
        self.threshold = threshold
        self.templates = [(name, Counter(grams)) for name, text in templates if (grams := bigrams(text))]
        self.holders: dict[tuple[str, str], list[int]] = {}
        for i, (_, grams) in enumerate(self.templates):
            for gram in grams:
                self.holders.setdefault(gram, []).append(i)

    def matches(self, text: str | None) -> list[dict]:
        """The best non-overlapping matches of a text, in its order."""
        words, line_of = [], []
        for i, line in enumerate((text or "").lower().split("\n")):
            found = WORD.findall(line)
            words += found
            line_of += [i] * len(found)
        grams = list(zip(words, words[1:]))
        sharing: dict[int, list[int]] = {}
        for place, gram in enumerate(grams):
            for t in self.holders.get(gram, ()):
                sharing.setdefault(t, []).append(place)
        windows = [window for t, at in sharing.items() for window in self._windows(t, at, grams)]
        windows.sort(key=lambda w: (-w[0], w[1] - w[2], w[1], w[3]))
        kept: list[tuple] = []
        for window in windows:
            if all(window[2] < first or last < window[1] for _, first, last, _ in kept):
                kept.append(window)
        return [{"license": name, "dice": dice, "first_line": line_of[first], "last_line": line_of[last]}
                for dice, first, last, name in sorted(kept, key=lambda w: w[1])]

    def _windows(self, template: int, at: list[int], grams: list[tuple]) -> Iterator[tuple[float, int, int, str]]:
        """Coefficient, first and last word and name of the windows that match a template, which shares the bigrams ``at``."""
        name, wanted = self.templates[template]
        size = wanted.total()
        least = max(math.ceil(self.threshold / (2 - self.threshold) * size - 1e-9), 1)
        most = (2 - self.threshold) / self.threshold * size

        def best(ends: Iterable[int]) -> tuple[float, int, float]:
            """The best coefficient of windows from the first to any of ``ends``, that end, and how many bigrams all of them lack."""
            used: dict[tuple, int] = defaultdict(int)
            shared, start, found, lacking = 0, None, (0.0, 0), math.inf
            for end in ends:
                start = at[end] if start is None else start
                length = abs(at[end] - start) + 1
                if length > most:
                    break
                gram = grams[at[end]]
                if used[gram] < wanted[gram]:
                    used[gram] += 1
                    shared += 1
                    found = max(found, (2 * shared / (length + size), end))
                    lacking = min(lacking, self.threshold / 2 * (length + size) - shared)
            return *found, lacking

        k = 0
        while k + least <= len(at):
            if at[k + least - 1] - at[k] >= most:
                k += 1
                continue
            dice, end, lacking = best(range(k, len(at)))
            if dice >= self.threshold:
                dice, start, _ = best(range(end, k - 1, -1))
                yield dice, at[start], at[end] + 1, name
                k = end + 1
            else:
                # A start one word later lacks at most one bigram less.
                following = at[k] + max(lacking - 1e-6, 1)
                while k < len(at) and at[k] < following:
                    k += 1


def find_licenses(df: DataFrame, text: str = "text", threshold: float = 0.8) -> DataFrame:
    """Add ``licenses`` to ``df``: the matched identifier, coefficient and lines of each licence in the text.

    Null, empty and wordless texts match nothing. Texts are compared whole
    and alone. A column of ``df`` named ``licenses`` is replaced.
    """
    matcher = LicenseMatcher(threshold=threshold)

    @F.pandas_udf(MATCHES)
    def matched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([matcher.matches(value) for value in batch], dtype=object)

    return df.withColumn("licenses", matched(F.col(text)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document carries, by place; most carry none."""
    return find_licenses(corpus_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")
