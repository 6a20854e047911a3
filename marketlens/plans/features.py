"""Point-in-time features of historical ticks.

For a tick in whole epoch second ``s`` every feature uses only data from
seconds before ``s``:

* ``avg_price_last_N`` - mean non-NULL price of the same market over
  seconds ``[s-N, s-1]``;
* ``transaction_count_last_N`` - chain transactions over the same seconds
  (transactions carry no market, so every market sees the same counts);
* twelve sentiment columns - the pivoted news statistics of the newest
  snapshot loaded strictly before second ``s``.

Everything a feature depends on is keyed by (market, second) or by second,
so the work is done on per-second summaries and joined back to the ticks
once. Per-second summaries are bounded by the time span of the data, not
by its volume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.constants import (
    AVG_PRICE_COLUMNS,
    FEATURE_BUCKET_SECONDS,
    FEATURE_COLUMNS,
    FEATURE_QUOTES,
    HORIZONS,
    SENTIMENT_COLUMNS,
    TICK_EVENT,
    TX_COUNT_COLUMNS,
)
from marketlens.functions import sql_text as q
from marketlens.functions.parsing import epoch_second
from marketlens.operators.asof import asof_backward
from marketlens.operators.normalize import normalize_ticks, timed_ticks, transaction_seconds
from marketlens.operators.sentiment import pivot_sentiment
from marketlens.operators.series import trailing_means, trailing_sums

TICK_KEY = ("product_id", "trade_id")


def tick_seconds(ticks: DataFrame) -> DataFrame:
    """Typed, distinct ticks with an event time, plus their epoch second ``sec``."""
    return ticks.withColumn("sec", epoch_second("timestamp"))


def keyed_ticks(typed: DataFrame) -> DataFrame:
    """Distinct typed ticks with an event time and their epoch second ``sec``.

    Copies of a trade are dropped with a partially aggregated dedupe
    (map-side combine before the shuffle), so even a trade repeated a huge
    number of times never sends its copies to one task.
    """
    timed = typed.where(F.col("timestamp").isNotNull()).withColumn("sec", epoch_second("timestamp"))
    return timed.dropDuplicates(["product_id", "trade_id"])


def with_price_means(ticks: DataFrame, bucket_seconds: int = FEATURE_BUCKET_SECONDS) -> DataFrame:
    """Add each tick's trailing mean prices and its time bucket ``_bucket``.

    ``ticks`` must carry ``product_id``, ``trade_id``, ``timestamp``, ``sec``
    and ``price``.
    """
    horizons = dict(zip(AVG_PRICE_COLUMNS, HORIZONS))
    return trailing_means(
        ticks, ["product_id"], ["timestamp", "trade_id"], "sec", "price", horizons, "_bucket", bucket_seconds
    )


def transaction_counts_by_second(
    seconds: DataFrame,
    tx_seconds: DataFrame,
    horizons=HORIZONS,
    bucket_seconds: int = FEATURE_BUCKET_SECONDS,
) -> DataFrame:
    """Trailing transaction counts for each distinct ``sec`` of ``seconds``.

    ``tx_seconds`` holds one row per distinct transaction with its ``sec``.
    """
    per_second = (
        tx_seconds
        .groupBy("sec")
        .agg(F.count("*").alias("tx_n"))
    )
    sums = trailing_sums(
        seconds.select("sec").distinct(), per_second, [], "sec", ["tx_n"], horizons, bucket_seconds
    )
    return sums.select(
        "sec",
        *[F.coalesce(F.col(f"tx_n_{n}"), F.lit(0)).alias(f"transaction_count_last_{n}s") for n in horizons],
    )


def sentiment_by_second(seconds: DataFrame, pivoted: DataFrame) -> DataFrame:
    """For each distinct ``sec``: the newest snapshot strictly before it and its 12 columns."""
    snapshots = pivoted.select(epoch_second("timestamp").alias("snap_sec"), *SENTIMENT_COLUMNS)
    matched = asof_backward(
        seconds.select("sec").distinct(),
        snapshots.select("snap_sec"),
        point_sec="sec",
        snapshot_sec="snap_sec",
        out="snap_sec",
    )
    joined = matched.join(snapshots, on="snap_sec", how="left")
    return joined.select(
        "sec",
        F.timestamp_seconds("snap_sec").alias("snapshot_time"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SENTIMENT_COLUMNS],
    )


def trailing_avg_price(ticks_raw: DataFrame, bucket_seconds: int = FEATURE_BUCKET_SECONDS) -> DataFrame:
    """Per tick: mean price of the same market over the previous 15, 30 and 60 whole seconds."""
    ticks = keyed_ticks(normalize_ticks(ticks_raw))
    return with_price_means(ticks, bucket_seconds).select("product_id", "trade_id", "timestamp", *AVG_PRICE_COLUMNS)


def trailing_transaction_count(
    ticks_raw: DataFrame, transactions_raw: DataFrame, bucket_seconds: int = FEATURE_BUCKET_SECONDS
) -> DataFrame:
    """Per tick: chain transactions in the previous 15, 30 and 60 whole seconds."""
    ticks = tick_seconds(timed_ticks(ticks_raw)).select("product_id", "trade_id", "timestamp", "sec")
    counts = transaction_counts_by_second(
        ticks, transaction_seconds(transactions_raw), bucket_seconds=bucket_seconds
    )
    return ticks.join(counts, on="sec", how="left").select(
        "product_id", "trade_id", "timestamp", *TX_COUNT_COLUMNS
    )


def asof_sentiment(ticks_raw: DataFrame, news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per tick: the sentiment of the newest snapshot loaded in a strictly earlier second."""
    ticks = tick_seconds(timed_ticks(ticks_raw)).select("product_id", "trade_id", "timestamp", "sec")
    by_second = sentiment_by_second(ticks, pivot_sentiment(news, lexicon))
    return ticks.join(by_second, on="sec", how="left").select(
        "product_id", "trade_id", "timestamp", "snapshot_time", *SENTIMENT_COLUMNS
    )


def features_from_typed(
    ticks: DataFrame,
    tx_seconds: DataFrame,
    pivoted: DataFrame,
    bucket_seconds: int = FEATURE_BUCKET_SECONDS,
    label: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The 28 features for typed ticks (repeats and ticks without an event time are dropped).

    ``ticks`` carries the normalized tick columns; ``tx_seconds`` one row
    per distinct transaction with its epoch second ``sec``; ``pivoted`` is
    the pivoted sentiment history. Prices are averaged, and ticks labelled,
    where a market's ticks lie side by side; what depends on the second
    alone is joined last. ``label`` may add columns to the distinct ticks,
    zero-filled price included, and drop some of them; they still count in
    the means.
    """
    # Copies of a tick share its second, so the seconds need no other dedupe.
    seconds = ticks.where(F.col("timestamp").isNotNull()).select(epoch_second("timestamp").alias("sec")).distinct()
    counts = transaction_counts_by_second(seconds, tx_seconds, bucket_seconds=bucket_seconds)
    sentiment = sentiment_by_second(seconds, pivoted).drop("snapshot_time")
    per_second = counts.join(sentiment, on="sec", how="inner")
    ticks = keyed_ticks(ticks).select("product_id", "trade_id", "timestamp", "sec", *FEATURE_QUOTES)
    rows = with_price_means(ticks, bucket_seconds)
    columns = rows.columns
    if label is not None:
        # Labelled before the join, the rows are moved without the other features.
        rows = label(rows.withColumn("price", F.coalesce(F.col("price").cast("double"), F.lit(0.0))))
    joined = rows.join(per_second, on="sec", how="left")
    return joined.select(
        "product_id",
        "trade_id",
        "timestamp",
        F.lit(TICK_EVENT).alias("event"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS],
        *[c for c in rows.columns if c not in columns],
    )


def batch_features(
    ticks_raw: DataFrame,
    transactions_raw: DataFrame,
    news: DataFrame,
    lexicon: DataFrame,
    bucket_seconds: int = FEATURE_BUCKET_SECONDS,
    label: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """One row of 28 zero-filled features per distinct historical tick with an event time, and what ``label`` adds."""
    return features_from_typed(
        normalize_ticks(ticks_raw),
        transaction_seconds(transactions_raw),
        pivot_sentiment(news, lexicon),
        bucket_seconds,
        label,
    )


# DuckDB statements of the feature results over views named like the tables.

def _trailing_avgs(partition: str = "product_id") -> str:
    return ", ".join(
        f"avg(price) OVER (PARTITION BY {partition} ORDER BY s RANGE BETWEEN {n} PRECEDING AND 1 PRECEDING) "
        f"AS avg_price_last_{n}s"
        for n in HORIZONS
    )


TRAILING_AVG_PRICE_SQL = f"""
SELECT product_id, trade_id, timestamp, {_trailing_avgs()} FROM ({q.TIMED_TICKS})
"""

_TX_COUNTS_BY_SECOND = f"""
SELECT secs.s,
  {", ".join(f"CAST(coalesce(sum(per.n) FILTER (WHERE per.s >= secs.s - {n}), 0) AS BIGINT) AS transaction_count_last_{n}s" for n in HORIZONS)}
FROM (SELECT DISTINCT s FROM ({q.TIMED_TICKS})) secs
LEFT JOIN (SELECT s, count(*) AS n FROM ({q.TX_SECONDS}) GROUP BY s) per
  ON per.s BETWEEN secs.s - {max(HORIZONS)} AND secs.s - 1
GROUP BY secs.s
"""

TRAILING_TRANSACTION_COUNT_SQL = f"""
SELECT k.product_id, k.trade_id, k.timestamp, {", ".join(TX_COUNT_COLUMNS)}
FROM ({q.TIMED_TICKS}) k JOIN ({_TX_COUNTS_BY_SECOND}) c USING (s)
"""

_ASOF_BY_TICK = f"""
SELECT k.product_id, k.trade_id, p.timestamp AS snapshot_time,
  {", ".join(f"coalesce(p.{c}, 0.0) AS {c}" for c in SENTIMENT_COLUMNS)}
FROM ({q.TIMED_TICKS}) k
ASOF LEFT JOIN (SELECT *, epoch(timestamp) AS ps FROM ({q.PIVOT_SENTIMENT})) p ON k.s > p.ps
"""

ASOF_SENTIMENT_SQL = f"""
SELECT k.product_id, k.trade_id, k.timestamp, a.snapshot_time, {", ".join(f"a.{c}" for c in SENTIMENT_COLUMNS)}
FROM ({q.TIMED_TICKS}) k JOIN ({_ASOF_BY_TICK}) a USING (product_id, trade_id)
"""

BATCH_FEATURES_SQL = f"""
SELECT k.product_id, k.trade_id, k.timestamp, 'ticker' AS event,
  {", ".join(f"coalesce(k.{c}, 0.0) AS {c}" for c in FEATURE_QUOTES)},
  {", ".join(f"coalesce(m.{c}, 0.0) AS {c}" for c in AVG_PRICE_COLUMNS)},
  {", ".join(f"CAST(c.{col} AS DOUBLE) AS {col}" for col in TX_COUNT_COLUMNS)},
  {", ".join(f"a.{c}" for c in SENTIMENT_COLUMNS)}
FROM ({q.TIMED_TICKS}) k
JOIN (SELECT product_id, trade_id, {_trailing_avgs()} FROM ({q.TIMED_TICKS})) m USING (product_id, trade_id)
JOIN ({_TX_COUNTS_BY_SECOND}) c USING (s)
JOIN ({_ASOF_BY_TICK}) a USING (product_id, trade_id)
"""
