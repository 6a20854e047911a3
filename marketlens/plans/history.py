"""History extended by the live feed, so that the next training run learns from it.

A trade or transaction that history has keeps its row there; others come
from the feed record that was delivered first. Both histories are kept as
replaced tables partitioned by UTC date: a stop while writing leaves the
old version in place, and running the job again gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.constants import TICK_TOPIC, TRANSACTION_TOPIC
from marketlens.functions.parsing import iso_utc_timestamp, utc_date
from marketlens.sources.schemas import TICK_SCHEMA, TRANSACTION_SCHEMA
from marketlens.sources.sinks import replace_table
from marketlens.streaming import feed

TICK_KEY = ("product_id", "trade_id")
DELIVERY = ("timestamp", "partition", "offset")


def merge_earliest(history: DataFrame, delivered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the one in ``history`` if there is any, else the one delivered first.

    ``delivered`` has the columns of ``history`` and a struct ``delivery``
    that orders its rows.
    """
    columns = history.columns
    nothing = F.lit(None).cast(delivered.schema["delivery"].dataType)
    rows = history.select("*", F.struct(F.lit(0), nothing).alias("precedence")).union(
        delivered.select(*columns, F.struct(F.lit(1), "delivery")))
    first = F.min_by(F.struct(*columns), "precedence").alias("row")
    return rows.groupBy(*[F.col(key).alias(f"key_{i}") for i, key in enumerate(keys)]).agg(first).select("row.*")


def _messages(records: DataFrame, topic: str, schema) -> DataFrame:
    message = F.from_json(feed.object_text(), schema).alias("message")
    return records.where(F.col("topic") == topic).select(message, F.struct(*DELIVERY).alias("delivery")).select("message.*", "delivery")


def extended_ticks(ticks: DataFrame, records: DataFrame) -> DataFrame:
    """Tick history with the trades that only the feed records hold; texts stay as they were sent."""
    live = _messages(records, TICK_TOPIC, TICK_SCHEMA).where("product_id is not null and trade_id is not null")
    return merge_earliest(ticks, live, TICK_KEY)


def extended_transactions(transactions: DataFrame, records: DataFrame) -> DataFrame:
    """Transaction history with those that only the feed records hold; rows without a hash stay as they are."""
    live = _messages(records, TRANSACTION_TOPIC, TRANSACTION_SCHEMA).where("x.hash is not null")
    return merge_earliest(transactions.where("x.hash is not null"), live, ["x.hash"]).union(transactions.where("x.hash is null"))


def store_ticks(ticks: DataFrame, path: str) -> DataFrame:
    """Replace the tick history stored at ``path``."""
    return replace_table(ticks.withColumn("date", utc_date(iso_utc_timestamp("time"))), path, ["date"]).drop("date")


def store_transactions(transactions: DataFrame, path: str) -> DataFrame:
    """Replace the transaction history stored at ``path``."""
    return replace_table(transactions.withColumn("date", utc_date(F.timestamp_seconds("x.time"))), path, ["date"]).drop("date")


_LIVE_FIELDS = ", ".join(
    f"{(feed.json_long if name in ('sequence', 'trade_id') else feed.json_text)('$.' + name)} AS {name}" for name in TICK_SCHEMA.names)

EXTENDED_TICKS_SQL = f"""
SELECT {', '.join(TICK_SCHEMA.names)} FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, trade_id ORDER BY live, delivered, partition, "offset") AS place
  FROM (
    SELECT {', '.join(TICK_SCHEMA.names)}, 0 AS live, NULL AS delivered, NULL AS partition, NULL AS "offset" FROM ticker_messages
    UNION ALL
    SELECT * FROM (SELECT {_LIVE_FIELDS}, 1, timestamp, partition, "offset" FROM ({feed.RECORDS_SQL}) WHERE topic = 'exchange-ticker')
    WHERE product_id IS NOT NULL AND trade_id IS NOT NULL
  )
) WHERE place = 1
"""
