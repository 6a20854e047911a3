"""Packing documents into token sequences along a space-filling curve.

Each document becomes a point: every word has a fixed random direction, and
the directions of a text's words are averaged. Points are put on a Hilbert
curve, documents are range-partitioned and sorted by their place on it, and
neighbours are packed one after another. So a sequence holds documents that
use the same words.

Documents are cut wherever a sequence is full. What is left at the end of a
partition is dealt into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketlens.llm.corpus import corpus_table
from marketlens.llm.text_arrays import SliceHashes, lower, text_chunks, words

#: Letters and the marks behind them, which tokenizers part; an apostrophe may belong to the letters.
PLAIN_WORD = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf]){1,50})([!-&(-/:-@\[-`{-~]*)")
DIMENSIONS = 3
BITS = 16


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of unsigned coordinates."""
    x = points.T.astype(np.uint64).copy()
    n = len(x)
    one = np.uint64(1)
    for b in range(bits - 1, 0, -1):
        bit, below = one << np.uint64(b), (one << np.uint64(b)) - one
        for i in range(n):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below).astype(np.uint64)
            x[0] = np.where(high, x[0] ^ below, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[n - 1] >> np.uint64(b)) & one, (one << np.uint64(b)) - one, 0).astype(np.uint64)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << one | (x[i] >> np.uint64(b)) & one
    return key.astype(np.int64)


def curve_keys(texts: pa.Array) -> np.ndarray:
    """The Hilbert key of each text; texts without words lie at the centre."""
    keys = []
    for _, data, offsets in text_chunks(texts):
        starts, ends, before = words(data, offsets)
        hashes = SliceHashes(lower(data)).of(starts, ends)
        counts = np.diff(before)
        coordinates = np.empty((len(counts), DIMENSIONS), np.int64)
        for d in range(DIMENSIONS):
            direction = (hashes >> np.uint64(21 * d) & np.uint64((1 << 21) - 1)).astype(np.float64) / (1 << 20) - 1
            sums = np.concatenate([[0.0], np.cumsum(direction)])
            mean = (sums[before[1:]] - sums[before[:-1]]) / np.maximum(counts, 1)
            coordinates[:, d] = (np.tanh(4 * mean) + 1) / 2 * ((1 << BITS) - 1)
        keys.append(hilbert_keys(coordinates))
    return np.concatenate(keys) if keys else np.empty(0, np.int64)


class TokenIds:
    """Token ids of texts as little-endian unsigned 32-bit integers, remembering the words it has seen.

    For tokenizers that lower-case, split at white space and drop it, so that
    a word has the same ids wherever it stands.
    """

    #: Remembered words; when there are more, all are forgotten.
    CAPACITY = 700_000

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        # How the vocabulary writes accented letters: byte by byte.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(0xDF, 0x100)}
        self._known: dict[bytes, bytes] = {}

    def of(self, text: str) -> bytes:
        data = text.encode()
        # The names of special tokens are told apart by case.
        parts = (data if b"<|" in data else data.lower()).split()
        missing = set(parts).difference(self._known)
        if len(missing) + len(self._known) > self.CAPACITY:
            self._known.clear()
            missing = set(parts)
        # Plain words are their own normal form, so the vocabulary's model can take them directly.
        plain = {match[0]: match for match in map(PLAIN_WORD.fullmatch, missing) if match}
        marks = {mark for mark in {match[2] for match in plain.values()} if mark not in self._known}
        others = [*marks, *(word for word in missing if word not in plain and word not in marks)]
        found = self._tokenizer.encode_batch_fast([word.decode() for word in others], add_special_tokens=False)
        for word, encoded in zip(others, found):
            self._known[word] = np.array(encoded.ids, "<u4").tobytes()
        for word, match in plain.items():
            ids = [token.id for token in self._model.tokenize(match[1].decode().translate(self._letters))]
            self._known[word] = np.array(ids, "<u4").tobytes() + self._known[match[2]]
        return b"".join(map(self._known.__getitem__, parts))


class SequenceFiller:
    """Deals a stream of documents into sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: list[tuple] = []  # (document, start, ids, tokens of the document), of the open sequence
        self.filled = 0

    def add(self, document: object, ids: bytes) -> Iterator[tuple]:
        """Take a document in; yields the pieces of every sequence that it fills."""
        start, total = 0, len(ids) // 4
        while start < total:
            taken = min(total - start, self.capacity - self.filled)
            self.waiting.append((document, start, ids[4 * start : 4 * (start + taken)], total))
            self.filled += taken
            start += taken
            if self.filled == self.capacity:
                yield from self._close(self.capacity)

    def finish(self) -> Iterator[tuple]:
        """Deal the open sequence into ones whose lengths are powers of two."""
        while self.filled:
            yield from self._close(1 << (self.filled.bit_length() - 1))

    def _close(self, length: int) -> Iterator[tuple]:
        offset, rest = 0, []
        for document, start, ids, total in self.waiting:
            taken = min(len(ids) // 4, length - offset)
            if taken:
                piece = ids[: 4 * taken]
                yield document, start, taken, zlib.crc32(piece), total, self.sequence, offset
            if 4 * taken < len(ids):
                rest.append((document, start + taken, ids[4 * taken :], total))
            offset += taken
        self.sequence += 1
        self.waiting, self.filled = rest, self.filled - length


_TOKENIZERS: dict[str, TokenIds] = {}


def pack_documents(df: DataFrame, tokenizer: str, document: str = "doc_id", text: str = "text", capacity: int = 4096,
                   end_id: int = 2) -> DataFrame:
    """Cut and pack all documents into token sequences; returns one row per piece.

    A piece has the ``document`` column, its ``start`` and ``length`` in the
    document's ids (the closing ``end_id`` included), their checksum, the
    document's length, and its sequence and ``offset`` there. Null and empty
    texts are documents of one id. Rows that repeat an id are packed each.
    Equal points are spread by document id, so a group of copies is no single
    task's work.
    """
    @F.pandas_udf("long")
    def placed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(curve_keys(pa.array(batch, pa.large_string(), from_pandas=True)))

    names = [document, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    closing = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _TOKENIZERS:
            _TOKENIZERS[tokenizer] = TokenIds(tokenizer)
        ids = _TOKENIZERS[tokenizer]
        filler = SequenceFiller(capacity, TaskContext.get().partitionId() << 40)
        kind = None

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], kind), *(pa.array(column, pa.int64()) for column in columns[1:])], names)

        for batch in batches:
            kind = batch.schema.field("document").type
            pieces: list[tuple] = []
            for name, value in zip(batch["document"], batch["text"]):
                pieces.extend(filler.add(name.as_py(), ids.of(value.as_py() or "") + closing))
            if pieces:
                yield batch_of(pieces)
        if filler.filled:
            yield batch_of(list(filler.finish()))

    id_type = df.schema[document].dataType.simpleString()
    return (
        df.select(F.col(document).alias("document"), F.col(text).alias("text"), placed(F.col(text)).alias("place"))
        .repartitionByRange("place", F.xxhash64("document"))
        .sortWithinPartitions("place", F.xxhash64("document"), "document")
        .select("document", "text")
        .mapInArrow(packed, f"`{document}` {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
                            "sequence_id long, offset long")
    )


def default_tokenizer() -> str:
    """The lower-case word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack_documents(corpus_table(spark, folder, "documents"), default_tokenizer())
