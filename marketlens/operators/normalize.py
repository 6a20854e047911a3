"""Typing of landed records: ticks, transactions and news."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.constants import QUOTE_FIELDS, TICK_EVENT, TRANSACTION_EVENT
from marketlens.functions.parsing import epoch_text, iso_utc_timestamp, quote_double

# Column order of a normalized tick.
TICK_COLUMNS = (
    "type", "sequence", "product_id", *QUOTE_FIELDS, "side", "time", "trade_id",
    "timestamp", "event",
)

# Column order of a served tick (no sequence and time).
SERVED_TICK_COLUMNS = (
    "type", "product_id", *QUOTE_FIELDS[:10], "side", "trade_id", "last_size",
    "timestamp", "event",
)

TRANSACTION_COLUMNS = ("op", "time", "hash", "relayed_by", "event", "timestamp")


def normalize_ticks(raw: DataFrame) -> DataFrame:
    """Type the wire fields of ticker messages.

    Quote texts become doubles, ``time`` is parsed as an ISO-8601 UTC
    instant into ``timestamp``, and every row is tagged ``event='ticker'``.
    Rows are neither dropped nor deduplicated.
    """
    return raw.select(
        "type",
        "sequence",
        "product_id",
        *[quote_double(name).alias(name) for name in QUOTE_FIELDS],
        "side",
        "time",
        "trade_id",
        iso_utc_timestamp("time").alias("timestamp"),
        F.lit(TICK_EVENT).alias("event"),
    )


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """One row per (product_id, trade_id); rows sharing the key are copies."""
    return ticks.dropDuplicates(["product_id", "trade_id"])


def timed_ticks(raw: DataFrame) -> DataFrame:
    """Distinct normalized ticks that have an event time."""
    return distinct_ticks(normalize_ticks(raw)).where(F.col("timestamp").isNotNull())


def flatten_transactions(raw: DataFrame) -> DataFrame:
    """Keep the flat fields of a nested transaction; inputs and outputs are dropped."""
    t = F.col("x.time")
    return raw.select(
        "op",
        epoch_text(t).alias("time"),
        F.col("x.hash").alias("hash"),
        F.col("x.relayed_by").alias("relayed_by"),
        F.lit(TRANSACTION_EVENT).alias("event"),
        F.timestamp_seconds(t).alias("timestamp"),
    )


def distinct_transactions(raw: DataFrame) -> DataFrame:
    """One flattened row per transaction hash; rows sharing a hash are copies."""
    return (
        flatten_transactions(raw.where(F.col("x").isNotNull() & F.col("x.hash").isNotNull()))
        .dropDuplicates(["hash"])
    )


def transaction_seconds(raw: DataFrame) -> DataFrame:
    """Distinct transactions with their epoch second ``sec`` (NULL times dropped)."""
    return (
        raw.where(F.col("x.hash").isNotNull() & F.col("x.time").isNotNull())
        .select(F.col("x.hash").alias("hash"), F.col("x.time").alias("sec"))
        .dropDuplicates(["hash"])
    )


def stamp_news(raw: DataFrame) -> DataFrame:
    """Give each headline the load time of its snapshot (``version`` epoch seconds)."""
    return raw.select(
        "summary", "headline", "version", "source",
        F.timestamp_seconds("version").alias("timestamp"),
    )
