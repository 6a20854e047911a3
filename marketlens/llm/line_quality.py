"""Line-first quality rules: drop bad lines, then reject documents that lose too much text.

A line fails when it is

* navigation: a large share of its words are separators, as in menus and link bars;
* boilerplate: it carries a stock phrase of web pages (cookie notices, script warnings, rights notices);
* a menu entry: it is one of several short lines in a row that don't end like a sentence;
* symbols: it holds many of them for its number of words;
* unended: it has many words, but neither ends like a sentence nor goes on in the next line.

A document is rejected when failing lines hold more than a given share of
its characters, or when it fails one of the whole-text rules: too few
words, or too many words inside repeated three-word sequences. All of it
runs as built-in column functions inside one scan, without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import WORD_SPACE, corpus_table, let, replaced, word_array

#: Characters that separate the entries of a menu or link bar.
SEPARATORS = "|»›«·•"

#: Stock phrases of web pages, in lower case.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "terms of use",
    "this site uses cookies",
    "we use cookies",
)

SYMBOLS = "#*$%&|<>"
#: How a line that ends a sentence or introduces a list ends, closing quotes and brackets included.
SENTENCE_END = r"""[.!?…。！？:;]["'”’»)\]]*\s*\z"""
#: A line break before a line that isn't blank; blank lines belong to the line before them.
LINE_BREAK = r"\n(?![ \t\x0B\f\r]*(?:\n|\z))"
#: Entries of a menu have at most so many words.
ENTRY_WORDS = 5


def _n_words(line: Column) -> Column:
    return F.length(line) - F.length(replaced(line, " ", "")) + 1


def line_fails(line: Column, stock_phrases: Column, following: Column, separator_share: float = 0.25,
               symbol_share: float = 0.5, unended_words: int = 10) -> Column:
    """Whether a line is navigation, boilerplate, full of symbols or a long run without an end; blank lines pass.

    ``stock_phrases`` tells whether the whole text holds any stock phrase, so
    that most lines need no search for them. A line goes on in the
    ``following`` one if that begins with a small letter, as in wrapped text.
    The last line has none; it may be cut off after whole sentences.
    """
    n_words = _n_words(line)
    separators = F.length(line) - F.length(replaced(line, SEPARATORS, ""))
    symbols = F.length(line) - F.length(replaced(line, SYMBOLS, ""))
    return (
        ((separators >= 3) & (separators >= separator_share * n_words))
        | ((symbols >= 3) & (symbols >= symbol_share * n_words))
        | (stock_phrases & holds_stock_phrase(line))
        | ((n_words >= unended_words) & ~line.rlike(SENTENCE_END) & ~F.coalesce(following.rlike(r"^\s*\p{Ll}"), line.rlike(r"[.!?…。！？]\s")))
    )


def _is_entry(line: Column) -> Column:
    """Whether a line could be the entry of a menu: a few words that don't end like a sentence."""
    return (_n_words(line) <= ENTRY_WORDS) & (F.length(replaced(line, WORD_SPACE, "")) > 0) & ~line.rlike(SENTENCE_END)


def _in_menu(entries: Column, i: Column) -> Column:
    """Whether line ``i`` is one of at least three entries in a row."""
    def entry(offset: int) -> Column:
        return F.coalesce(F.get(entries, i + offset), F.lit(False))

    return entry(0) & ((entry(-1) & (entry(-2) | entry(1))) | (entry(1) & entry(2)))


def holds_stock_phrase(text: Column) -> Column:
    """Whether any stock phrase occurs in the text, in whatever case."""
    return let(F.lower(text), lambda lowered: reduce(or_, (lowered.contains(phrase) for phrase in BOILERPLATE)))


#: The low bits of a sort key hold a window's position, the high bits the head of its hash.
POSITION_BITS = 24


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice.

    Windows are sorted as plain longs: the head of the hash, then the
    position. Equal windows become neighbours, which the whole hashes
    confirm; their start positions then cover up to three words each.
    """
    def window_hashes(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def repeated_starts(windows: Column) -> Column:
        position = F.lit((1 << POSITION_BITS) - 1)
        keys = F.sort_array(F.transform(windows, lambda w, i: w.bitwiseAND(F.lit(-(1 << POSITION_BITS))).bitwiseOR(i)))

        def start(key: Column) -> Column:
            return key.bitwiseAND(position).cast("int")

        def same(ordered: Column, key: Column, j: Column) -> Column:
            other = F.get(ordered, j)
            return (F.shiftright(key.bitwiseXOR(other), POSITION_BITS) == 0) & (
                F.get(windows, start(key)) == F.get(windows, start(other)))

        return let(keys, lambda ordered: F.sort_array(F.transform(
            F.filter(ordered, lambda key, i: F.coalesce(same(ordered, key, i + 1), F.lit(False))
                     | F.coalesce(same(ordered, key, i - 1), F.lit(False))),
            start)))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return let(hashes, lambda h: let(window_hashes(h), lambda w: let(repeated_starts(w), covered)))


def measure_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol and repetition counts of each text to ``df`` under a ``measures`` struct column.

    Null texts count as empty. A column of ``df`` named ``measures`` is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: F.length(replaced(line, WORD_SPACE, "")) > 0)
    return df.withColumn("measures", let(word_array(F.col(text)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(replaced(content, WORD_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(content) - F.length(replaced(content, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
    )))


def clean_lines(df: DataFrame, text: str = "text", max_lost: float = 0.5) -> DataFrame:
    """Add ``cleaned`` (the ``text`` without failing lines, the share ``lost``) and ``lines_ok`` to ``df``.

    ``lines_ok`` is false when failing lines hold more than ``max_lost`` of the
    characters. Null and empty texts lose nothing.
    """
    content = F.coalesce(F.col(text), F.lit(""))

    def passing(lines: Column, stock: Column) -> Column:
        return let(F.transform(lines, _is_entry), lambda entries: F.filter(
            lines, lambda line, i: ~_in_menu(entries, i) & ~line_fails(line, stock, F.get(lines, i + 1))))

    kept = let(holds_stock_phrase(content), lambda stock: let(
        F.split(content, LINE_BREAK), lambda lines: F.array_join(passing(lines, stock), "\n")))
    lost = let(kept, lambda clean: F.struct(
        clean.alias("text"),
        F.when(F.length(content) > 0, 1 - F.length(clean) / F.length(content)).otherwise(F.lit(0.0)).alias("lost")))
    return (
        df.withColumn("cleaned", lost)
        .withColumn("lines_ok", F.col("cleaned.lost") <= max_lost)
    )


def judge_documents(df: DataFrame, text: str = "text", min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Measure, clean and judge each document: ``measures``, ``cleaned``, ``base_failed`` and ``kept``."""
    judged = clean_lines(measure_texts(df, text), text)
    m = F.col("measures")
    failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("lines_ok"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return judge_documents(documents).select("doc_id", "measures.*", "base_failed", "kept")
