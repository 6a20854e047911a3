"""Live feature maintenance inside ``foreachBatch``.

Each micro-batch lands its decoded ticks and transactions in keyed stores
(ticks by (product_id, trade_id), transactions by hash, both partitioned
by UTC date), then recomputes the features of every tick the new events
can affect: a tick in second ``s`` depends on events in ``[s-60, s-1]``,
so only ticks in ``[first new second, last new second + 60]`` change.
Those ticks are recomputed with the same operators as the batch features
over a context slice of the stores and upserted by key. Late events
therefore update the features of the ticks they precede, the final state
equals the batch features over the same ticks and transactions, and a
re-delivered micro-batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.constants import FEATURE_COLUMNS, HORIZONS, TICK_EVENT
from marketlens.functions.parsing import epoch_second, utc_date
from marketlens.operators.normalize import SERVED_TICK_COLUMNS
from marketlens.plans.features import features_from_typed
from marketlens.sources.sinks import path_exists, read_parquet_table, upsert_by_key
from marketlens.streaming.feed import decode_ticks, decode_transactions

TICK_KEY = ("product_id", "trade_id")
FEATURE_TABLE_COLUMNS = ("product_id", "trade_id", "timestamp", "event", *FEATURE_COLUMNS)


@dataclass(frozen=True)
class LiveStores:
    """Folders of the live stores under one base folder."""

    base: str

    @property
    def ticks(self) -> str:
        return f"{self.base}/live_ticks"

    @property
    def transactions(self) -> str:
        return f"{self.base}/live_transactions"

    @property
    def features(self) -> str:
        return f"{self.base}/live_features"

    @property
    def predictions(self) -> str:
        return f"{self.base}/predictions"


# Live stores are partitioned by UTC date and hour, so a micro-batch rewrites only the hours it touches.
PARTITIONS = ["date", "hour"]


def dated(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add the ``date`` and ``hour`` partition columns of a live store."""
    hour = F.pmod(F.floor(F.unix_seconds(F.col(ts_col)) / F.lit(3600)), F.lit(24)).cast("int")
    return df.withColumn("date", utc_date(ts_col)).withColumn("hour", hour)


def live_tick_rows(batch: DataFrame) -> DataFrame:
    """Decoded ticks with an event time and a key."""
    return decode_ticks(batch).where(
        F.col("timestamp").isNotNull() & F.col("product_id").isNotNull() & F.col("trade_id").isNotNull()
    )


def live_transaction_rows(batch: DataFrame) -> DataFrame:
    """Decoded transactions with an event time and a hash."""
    return decode_transactions(batch).where(F.col("timestamp").isNotNull() & F.col("hash").isNotNull())


def store_slice(spark: SparkSession, path: str, lo_sec: int, hi_sec: int) -> DataFrame | None:
    """Rows of a dated store with event second in [lo_sec, hi_sec] (date partitions pruned)."""
    stored = read_parquet_table(spark, path) if path_exists(spark, path) else None
    if stored is None:
        return None
    sec = epoch_second("timestamp")
    lo_date = F.date_from_unix_date(F.lit(lo_sec // 86400))
    hi_date = F.date_from_unix_date(F.lit(hi_sec // 86400))
    return stored.where(
        F.col("date").between(lo_date, hi_date) & sec.between(F.lit(lo_sec), F.lit(hi_sec))
    )


def land_batch(batch: DataFrame, stores: LiveStores) -> tuple[int, int] | None:
    """Upsert a micro-batch's ticks and transactions; return its event-second range."""
    ticks = live_tick_rows(batch).select(*SERVED_TICK_COLUMNS)
    txs = live_transaction_rows(batch).select("hash", "timestamp")
    upsert_by_key(dated(ticks), stores.ticks, TICK_KEY, PARTITIONS)
    upsert_by_key(dated(txs), stores.transactions, ["hash"], PARTITIONS)
    span = (
        ticks.select(epoch_second("timestamp").alias("s"))
        .unionByName(txs.select(epoch_second("timestamp").alias("s")))
        .agg(F.min("s").alias("lo"), F.max("s").alias("hi"))
        .first()
    )
    if span is None or span["lo"] is None:
        return None
    return int(span["lo"]), int(span["hi"])


def affected_features(
    spark: SparkSession, stores: LiveStores, span: tuple[int, int], pivoted: DataFrame
) -> DataFrame | None:
    """Features of the stored ticks that events in ``span`` can change (None without ticks)."""
    longest = max(HORIZONS)
    lo, hi = span[0], span[1] + longest
    ticks = store_slice(spark, stores.ticks, lo - longest, hi)
    if ticks is None:
        return None
    txs = store_slice(spark, stores.transactions, lo - longest, hi)
    tx_seconds = (
        txs.select("hash", epoch_second("timestamp").alias("sec"))
        if txs is not None
        else spark.createDataFrame([], "hash string, sec bigint")
    )
    features = features_from_typed(ticks, tx_seconds, pivoted)
    return features.where(epoch_second("timestamp").between(F.lit(lo), F.lit(hi)))


def feature_batches(spark: SparkSession, stores: LiveStores, sentiment_loader, scorer=None):
    """A ``foreachBatch`` function maintaining live features (and predictions with ``scorer``).

    ``sentiment_loader()`` returns the pivoted sentiment history, read
    again for every micro-batch so new snapshots are picked up.
    ``scorer(features) -> DataFrame`` adds ``probability`` and ``prediction``.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            span = land_batch(batch, stores)
            if span is None:
                return
            features = affected_features(spark, stores, span, sentiment_loader())
            if features is None:
                return
            features = features.select(*FEATURE_TABLE_COLUMNS).persist()
            upsert_by_key(dated(features), stores.features, TICK_KEY, PARTITIONS)
            if scorer is not None:
                upsert_by_key(dated(scorer(features)), stores.predictions, TICK_KEY, PARTITIONS)
            features.unpersist()
        finally:
            batch.unpersist()

    return process


def keyed_tick_batches(path: str, columns, extra=None):
    """A ``foreachBatch`` function upserting decoded live ticks keyed by (product_id, trade_id).

    ``extra(ticks) -> DataFrame`` may add columns before the upsert.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        ticks = live_tick_rows(batch).withColumn("event", F.lit(TICK_EVENT))
        if extra is not None:
            ticks = extra(ticks)
        upsert_by_key(dated(ticks.select(*columns)), path, TICK_KEY, PARTITIONS)

    return process


def keyed_rows_batches(path: str, keys, ts_col: str):
    """A ``foreachBatch`` function upserting each batch's rows by ``keys``, dated by ``ts_col``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(dated(batch, ts_col), path, keys, PARTITIONS)

    return process
