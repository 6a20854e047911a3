"""Decoding of raw feed records (one JSON message per record).

A record is identified by (topic, partition, offset); replayed records are
exact copies and are dropped by that key, however late they arrive. A value
that is not a JSON object decodes to NULL fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from marketlens.constants import QUOTE_FIELDS, TICK_EVENT, TICK_TOPIC, TRANSACTION_EVENT, TRANSACTION_TOPIC
from marketlens.functions import sql_text as q
from marketlens.functions.parsing import epoch_text, iso_utc_timestamp, quote_double
from marketlens.sources.schemas import TICK_SCHEMA, TRANSACTION_SCHEMA

RECORD_KEY = ("topic", "partition", "offset")

DECODED_TICK_COLUMNS = (
    "partition", "offset", "type", "sequence", "product_id", *QUOTE_FIELDS, "side", "time",
    "trade_id", "timestamp", "event",
)
DECODED_TRANSACTION_COLUMNS = ("partition", "offset", "op", "time", "hash", "relayed_by", "event", "timestamp")


def value_text() -> Column:
    return F.col("value").cast("string")


def object_text() -> Column:
    """The record's text if it is one JSON object, else NULL."""
    return F.when(is_json_object(value_text()), value_text())


def is_json_object(text: Column) -> Column:
    """True when the text is valid UTF-8 and holds one JSON object and nothing after it."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(MapType(StringType(), StringType())))
    single = (F.size(values) == 1) & F.get(values, F.lit(0)).isNotNull()
    return F.coalesce(F.is_valid_utf8(text) & single, F.lit(False))


def distinct_records(records: DataFrame) -> DataFrame:
    """Drop replayed records (same topic, partition and offset).

    No watermark: topic partitions are read at different paces, so a record
    far behind the newest one is still new. On a stream the keys seen stay in
    the state store.
    """
    return records.dropDuplicates(list(RECORD_KEY))


def decode_ticks(records: DataFrame) -> DataFrame:
    """Exchange-ticker records as typed ticks, keeping partition and offset."""
    parsed = F.from_json(object_text(), TICK_SCHEMA)
    body = records.where(F.col("topic") == TICK_TOPIC).select("partition", "offset", parsed.alias("m"))
    return body.select(
        "partition",
        "offset",
        F.col("m.type").alias("type"),
        F.col("m.sequence").alias("sequence"),
        F.col("m.product_id").alias("product_id"),
        *[quote_double(F.col(f"m.{name}")).alias(name) for name in QUOTE_FIELDS],
        F.col("m.side").alias("side"),
        F.col("m.time").alias("time"),
        F.col("m.trade_id").alias("trade_id"),
        iso_utc_timestamp(F.col("m.time")).alias("timestamp"),
        F.lit(TICK_EVENT).alias("event"),
    )


def decode_transactions(records: DataFrame) -> DataFrame:
    """Blockchain records as flat transactions, keeping partition and offset."""
    parsed = F.from_json(object_text(), TRANSACTION_SCHEMA)
    body = records.where(F.col("topic") == TRANSACTION_TOPIC).select("partition", "offset", parsed.alias("m"))
    t = F.col("m.x.time")
    return body.select(
        "partition",
        "offset",
        F.col("m.op").alias("op"),
        epoch_text(t).alias("time"),
        F.col("m.x.hash").alias("hash"),
        F.col("m.x.relayed_by").alias("relayed_by"),
        F.lit(TRANSACTION_EVENT).alias("event"),
        F.timestamp_seconds(t).alias("timestamp"),
    )


def event_time(records: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the message's ``event_time`` (NULL when missing or unparsable)."""
    text = value_text()
    tick_time = iso_utc_timestamp(F.get_json_object(text, "$.time"))
    tx_time = F.timestamp_seconds(F.from_json(text, TRANSACTION_SCHEMA)["x"]["time"])
    return records.select(
        "*",
        is_json_object(text).alias("well_formed"),
        F.when(F.col("topic") == TICK_TOPIC, tick_time)
        .when(F.col("topic") == TRANSACTION_TOPIC, tx_time)
        .alias("event_time"),
    )


# DuckDB statements of the decoded feed over a view named like the table.

RECORDS_SQL = """
SELECT DISTINCT topic, partition, "offset", timestamp, decode(value) AS text FROM feed_messages
"""

_OBJECT = "coalesce(try(json_type(text)) = 'OBJECT', false)"


def json_text(path: str) -> str:
    return f"CASE WHEN {_OBJECT} THEN try(json_extract_string(text, '{path}')) END"


def json_long(path: str) -> str:
    return f"CASE WHEN {_OBJECT} THEN TRY_CAST(try(json_extract(text, '{path}')) AS BIGINT) END"


_TICK_FIELDS = ", ".join(
    [
        f"{json_text('$.type')} AS type",
        f"{json_long('$.sequence')} AS sequence",
        f"{json_text('$.product_id')} AS product_id",
        *[f"{q.quote_double(json_text('$.' + c))} AS {c}" for c in QUOTE_FIELDS],
        f"{json_text('$.side')} AS side",
        f"{json_text('$.time')} AS time",
        f"{json_long('$.trade_id')} AS trade_id",
        f"{q.iso_utc(json_text('$.time'))} AS timestamp",
        "'ticker' AS event",
    ]
)

DECODE_FEED_TICKS_SQL = f"""
SELECT partition, "offset", {_TICK_FIELDS}
FROM ({RECORDS_SQL}) WHERE topic = 'exchange-ticker'
"""

_TX_TIME = json_long("$.x.time")

DECODE_FEED_TRANSACTIONS_SQL = f"""
SELECT partition, "offset", {json_text('$.op')} AS op,
       strftime({q.seconds_to_ts(_TX_TIME)}, '%Y-%m-%d %H:%M:%S') AS time,
       {json_text('$.x.hash')} AS hash, {json_text('$.x.relayed_by')} AS relayed_by,
       'transaction' AS event, {q.seconds_to_ts(_TX_TIME)} AS timestamp
FROM ({RECORDS_SQL}) WHERE topic = 'blockchain'
"""

FEED_MESSAGE_VALIDATION_SQL = f"""
WITH d AS (
  SELECT topic, timestamp, {_OBJECT} AS ok,
         CASE WHEN topic = 'exchange-ticker' THEN {q.iso_utc(json_text('$.time'))}
              WHEN topic = 'blockchain' THEN {q.seconds_to_ts(_TX_TIME)} END AS event_time
  FROM ({RECORDS_SQL})
), s AS (
  SELECT topic, count(*) AS distinct_records, count(*) FILTER (WHERE NOT ok) AS malformed,
         count(*) FILTER (WHERE ok AND event_time IS NULL) AS no_event_time,
         count(*) FILTER (WHERE ok AND event_time IS NOT NULL
                          AND epoch_us(timestamp) - epoch_us(event_time) > 60000000) AS late,
         max((epoch_us(timestamp) - epoch_us(event_time)) / 1000000.0) FILTER (WHERE ok AND event_time IS NOT NULL)
           AS max_delay_seconds
  FROM d GROUP BY topic
)
SELECT t.topic, t.records, s.distinct_records, t.records - s.distinct_records AS replayed, s.malformed,
       s.no_event_time, s.late, s.max_delay_seconds
FROM (SELECT topic, count(*) AS records FROM feed_messages GROUP BY topic) t JOIN s USING (topic)
"""

LAND_FEED_BY_DATE_SQL = f"""
SELECT topic, partition, "offset", timestamp, {q.utc_date('timestamp')} AS date, text AS value
FROM ({RECORDS_SQL}) WHERE {_OBJECT}
"""

FEED_QUARANTINE_SQL = f"""
SELECT topic, partition, "offset", timestamp, {q.utc_date('timestamp')} AS date, text AS value
FROM ({RECORDS_SQL}) WHERE NOT {_OBJECT}
"""

STREAM_SERVED_TICKS_SQL = f"""
SELECT DISTINCT product_id, trade_id, type, price, open_24h, volume_24h, low_24h, high_24h, volume_30d,
       best_bid, best_bid_size, best_ask, best_ask_size, side, last_size, timestamp, event
FROM ({DECODE_FEED_TICKS_SQL}) WHERE product_id IS NOT NULL AND trade_id IS NOT NULL
"""

_LIVE_TICKS = f"SELECT * FROM ({DECODE_FEED_TICKS_SQL}) WHERE timestamp IS NOT NULL"


def _expanded(rows: str) -> str:
    return f"""
SELECT r.*, h.n AS horizon, {q.seconds_to_ts('w.w')} AS window_start
FROM ({rows}) r, (VALUES (15), (30), (60)) h(n),
     LATERAL (SELECT unnest(range({q.epoch_second('r.timestamp')} - h.n + 1, {q.epoch_second('r.timestamp')} + 1)) AS w) w
"""


SLIDING_AVG_PRICE_SQL = f"""
SELECT product_id, CAST(horizon AS INTEGER) AS horizon, window_start,
       window_start + to_seconds(horizon) AS window_end, count(*) AS ticks, avg(price) AS avg_price
FROM ({_expanded(_LIVE_TICKS)}) GROUP BY product_id, horizon, window_start
"""

_LIVE_MERGED = f"""
SELECT timestamp, 0 AS is_tx FROM ({_LIVE_TICKS})
UNION ALL
SELECT min(timestamp) AS timestamp, 1 AS is_tx FROM ({DECODE_FEED_TRANSACTIONS_SQL})
WHERE timestamp IS NOT NULL AND hash IS NOT NULL GROUP BY hash
"""

SLIDING_TRANSACTION_COUNT_SQL = f"""
SELECT CAST(horizon AS INTEGER) AS horizon, window_start, window_start + to_seconds(horizon) AS window_end,
       CAST(sum(is_tx) AS BIGINT) AS transactions
FROM ({_expanded(_LIVE_MERGED)}) GROUP BY horizon, window_start
"""
