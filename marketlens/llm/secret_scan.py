"""Secrets in text: known forms, and tokens that pass a battery of randomness tests.

Known forms are assignments to password-like names, access key ids and long
hexadecimal strings. Beyond them, every long token is read as the smallest
encoding that holds it (digits, hexadecimal, base 32, base 64) and tested
for randomness: chi-squared for uniform use of the alphabet, the number of
runs above and below the middle of the alphabet, and correlation between
neighbours. The three are combined into one p-value.

A key drawn at random fits the hypothesis of randomness; names, words and
counters don't. So the Benjamini-Hochberg procedure, run over all tokens of
the corpus within each encoding and length class, finds the tokens that are
not random at a controlled false-discovery rate. Those that remain are
secrets, if tokens of their length are long enough for the tests to tell.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import corpus_table, stored

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]+")
TOKEN = re.compile("[A-Za-z0-9+/_-]{16,}={0,2}")
KINDS = ("assign", "access", "hex", "random")

#: The alphabets of encodings, smallest first, and the shortest token whose natural look-alikes the tests can tell.
ENCODINGS = (
    ("hex", "0123456789abcdef", 24),
    ("hex", "0123456789ABCDEF", 24),
    ("base32", string.ascii_uppercase + "234567", 32),
    ("base62", string.digits + string.ascii_uppercase + string.ascii_lowercase, 24),
    ("base64", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/", 24),
    ("base64url", string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_", 24),
)
#: p-values are counted in this many bins per factor of ten.
BINS = 20

FOUND = "struct<kind:string,start:int,end:int>"
TESTED = "struct<start:int,end:int,encoding:string,length_class:int,p_bin:int>"


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every known form, leftmost and non-overlapping within a kind, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _upper_normal(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(token: str) -> tuple[str, float] | None:
    """The token's encoding and the p-value of its being random; None if no encoding fits or it is too short.

    Base 62 and larger need both cases and a digit, as words and identifiers
    lack one of them.
    """
    token = token.rstrip("=")
    letters = set(token)
    for name, alphabet, shortest in ENCODINGS:
        if letters <= set(alphabet):
            break
    else:
        return None
    classes = sum(any(low <= c <= high for c in letters) for low, high in ("az", "AZ", "09"))
    if len(token) < shortest or classes < (3 if name.startswith("base6") else 2):
        return None
    n, k = len(token), len(alphabet)
    codes = [alphabet.index(c) for c in token]
    # Chi-squared with its exact mean and variance, as expected counts are small.
    squares = sum(codes.count(c) ** 2 for c in set(codes))
    chi = (squares * k / n - n - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)
    high = [c >= k / 2 for c in codes]
    ones = sum(high)
    expected = 1 + 2 * ones * (n - ones) / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs = (1 + sum(a != b for a, b in zip(high, high[1:])) - expected) / spread if 0 < ones < n else 9.0
    centre = sum(codes) / n
    power = sum((c - centre) ** 2 for c in codes)
    serial = sum((a - centre) * (b - centre) for a, b in zip(codes, codes[1:])) / power * math.sqrt(n) if power else 9.0
    p = (_upper_normal(chi), 2 * _upper_normal(abs(runs)), 2 * _upper_normal(abs(serial)))
    return name, min(1.0, 3 * min(p))  # Bonferroni over the three tests


def _scan(text: str | None) -> dict:
    text = text or ""
    base = known_secrets(text)
    tested = []
    for m in TOKEN.finditer(text):
        if any(start < m.end() and m.start() < end for _, start, end in base):
            continue
        if found := randomness(m[0]):
            length_class = int(math.log2(len(m[0])))
            p_bin = min(12 * BINS, int(-math.log10(max(found[1], 1e-12)) * BINS))
            tested.append({"start": m.start(), "end": m.end(), "encoding": found[0], "length_class": length_class, "p_bin": p_bin})
    return {"known": [{"kind": k, "start": s, "end": e} for k, s, e in base], "tested": tested}


def _rejection_limits(counts: list, rate: float) -> dict[tuple[str, int], int]:
    """Per encoding and length class, the lowest p-value bin that Benjamini-Hochberg rejects as not random."""
    limits: dict[tuple[str, int], int] = {}
    groups: dict[tuple[str, int], list[tuple[int, int]]] = {}
    for row in counts:
        groups.setdefault((row["encoding"], row["length_class"]), []).append((row["p_bin"], row["count"]))
    for key, bins in groups.items():
        total, seen = sum(n for _, n in bins), 0
        for p_bin, n in sorted(bins, reverse=True):  # smallest p-values first
            seen += n
            if 10 ** (-p_bin / BINS) <= rate * seen / total:
                limits[key] = p_bin
    return limits


def scan_secrets(df: DataFrame, text: str = "text", rate: float = 0.05) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) in code points by start, to ``df``.

    Null and empty texts hold none. Texts are scanned once; the p-value
    counts that the false-discovery control needs are one small row per
    encoding, length class and bin, whatever the size of the corpus.
    """
    @F.pandas_udf(f"struct<known:array<{FOUND}>,tested:array<{TESTED}>>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_scan(value) for value in batch], columns=["known", "tested"])

    others = [name for name in df.columns if name not in (text, "secrets")]
    found = stored(df.select(*others, scanned(F.col(text)).alias("secrets")), "secret-scan")
    tested = found.select(F.inline("secrets.tested")).groupBy("encoding", "length_class", "p_bin").count()
    limits = _rejection_limits(tested.collect(), rate)

    def passes(t: Column) -> Column:
        out = F.lit(True)
        for (encoding, length_class), p_bin in sorted(limits.items()):
            out = out & ~((t["encoding"] == encoding) & (t["length_class"] == length_class) & (t["p_bin"] >= p_bin))
        return out

    random = F.transform(F.filter("secrets.tested", passes), lambda t: F.struct(
        F.lit("random").alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    # Known forms come first, so that a stable order by start keeps the order of kinds.
    ordered = F.array_sort(F.concat("secrets.known", random), lambda a, b: a["start"] - b["start"])
    return found.withColumn("secrets", ordered)


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda secret: secret["kind"] == kind


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = scan_secrets(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(F.size(F.filter("secrets", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
