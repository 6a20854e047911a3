"""Toxicity of text by a linear classifier over character n-grams.

Features are the distinct byte n-grams of the lower-cased text, hashed.
Each is scaled by its naive Bayes log-count ratio: how much more often
toxic than clean training texts hold it. A logistic regression over the
scaled features gives the score.

Training uses at most ``max_rows`` labelled documents, those with the
smallest hashed ids, and the ``n_features`` n-grams that tell the classes
apart best. Scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import corpus_table, stored
from marketlens.llm.text_arrays import SliceHashes, lower, text_chunks

LENGTHS = (4, 5, 6)
BUCKET_BITS = 22
#: Every byte of a chunk begins three n-grams, each a few numbers long while it is hashed and sorted.
CHUNK_BYTES = 1 << 17


def _row_features(texts: pa.Array, keep: np.ndarray | None = None) -> Iterator[tuple]:
    """Per chunk of texts, the first and last row and the distinct (row in the chunk, bucket) pairs, of those in ``keep``."""
    for first, data, offsets in text_chunks(texts, CHUNK_BYTES):
        hashes = SliceHashes(lower(data))
        rows_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        found = []
        for n in LENGTHS:
            starts = np.arange(max(len(data) - n + 1, 0))
            buckets = (hashes.of(starts, starts + n) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            rows = rows_of[: len(starts)]
            use = rows == rows_of[n - 1 :][: len(starts)]  # within one text
            if keep is not None:
                use &= keep[buckets]
            found.append(rows[use] << BUCKET_BITS | buckets[use])
        pairs = np.unique(np.concatenate(found))
        yield first, first + len(offsets) - 1, pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts of this part hold each bucket."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        toxic = np.asarray(batch["toxic"]).astype(np.int64)
        for first, _, rows, buckets in _row_features(batch["text"]):
            label = toxic[first + rows]
            for c in (0, 1):
                np.add.at(counts[c], buckets[label == c], np.int32(1))
    used = np.flatnonzero(counts.any(axis=0))
    for part in np.array_split(used, len(used) // 100_000 + 1):
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(counts[0, part].astype(np.int64)), pa.array(counts[1, part].astype(np.int64))],
            ["bucket", "clean", "toxic"])


class ToxicityModel:
    """Weights of n-gram buckets, an intercept and the score of a text."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, intercept: float):
        self.buckets, self.weights, self.intercept = buckets, weights, intercept

    def add_scores(self, df: DataFrame, text: str = "text", output: str = "score") -> DataFrame:
        """Add each text's probability of being toxic; null and empty texts get that of a text without features."""
        buckets, weights, intercept = self.buckets, self.weights, self.intercept

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            weight = np.zeros(1 << BUCKET_BITS)
            weight[buckets] = weights
            keep = weight != 0
            for batch in batches:
                total = np.full(len(batch), intercept)
                for first, _, rows, found in _row_features(pa.array(batch, pa.large_string(), from_pandas=True), keep):
                    np.add.at(total, first + rows, weight[found])
                yield pd.Series(1 / (1 + np.exp(-np.clip(total, -500, 500))))

        return df.withColumn(output, scored(F.col(text)))


def train_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, n_features: int = 500,
                   min_texts: int = 3, regularisation: float = 0.01) -> ToxicityModel:
    """Fit the classifier on ``labels`` (doc_id, toxic) and the texts of ``documents``.

    Labels that are null count for nothing; an id labelled twice is toxic if
    either label says so. Without both classes the model gives the share of
    toxic labels (one half without any) to every text.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
    texts = stored(texts, "toxicity-training")
    totals = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        share = toxic / (clean + toxic) if clean + toxic else 0.5
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    counts = (
        texts.mapInArrow(_class_counts, "bucket long, clean long, toxic long")
        .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") + F.col("toxic") >= min_texts)
    )
    ratio = F.log(((F.col("toxic") + 1) / (toxic + 1)) / ((F.col("clean") + 1) / (clean + 1)))
    held = F.col("toxic") + F.col("clean")
    expected = held * toxic / (clean + toxic)
    surprise = (F.col("toxic") - expected) ** 2 / (expected * clean / (clean + toxic) * (1 - held / (clean + toxic + 1)))
    best = counts.select("bucket", ratio.alias("ratio")).orderBy(F.desc(surprise), "bucket").limit(n_features).toPandas()
    best = best.sort_values("bucket")
    buckets, ratios = best["bucket"].to_numpy(), best["ratio"].to_numpy()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = np.zeros(1 << BUCKET_BITS, bool)
        keep[buckets] = True
        for batch in batches:
            toxic = np.asarray(batch["toxic"])
            for first, last, rows, found in _row_features(batch["text"], keep):
                values = np.zeros((last - first, len(buckets)))
                at = np.searchsorted(buckets, found)
                values[rows, at] = ratios[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(toxic[first:last]), pa.array(list(values), pa.list_(pa.float64()))], ["toxic", "features"])

    training = stored(texts.mapInArrow(vectors, "toxic int, features array<double>"), "toxicity-vectors")
    fitted = LogisticRegression(
        labelCol="toxic", featuresCol="features", regParam=regularisation, standardization=False, maxIter=50,
    ).fit(training.withColumn("features", array_to_vector("features")))
    return ToxicityModel(buckets, fitted.coefficients.toArray() * ratios, fitted.intercept)


#: One labelled document in this many is held out of training, by the checksum of its id.
FOLDS = 5


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, by a model that never saw the labels of the held-out fifth."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(F.col("doc_id")) == 0, F.lit(False))
    model = train_toxicity(documents, corpus_table(spark, folder, "labels").where(~held_out))
    return model.add_scores(documents).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
