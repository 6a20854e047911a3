"""Declared schemas of the landed history and the live feed.

Inputs are read with these schemas instead of inferring them, so a file
with an unexpected column type fails loudly and nested fields that a job
does not touch are pruned at the scan. Integers are 64-bit: sequence
numbers, trade ids and satoshi amounts exceed 2^31.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketlens.constants import QUOTE_FIELDS

_S = StringType()
_L = LongType()

TICK_SCHEMA = StructType(
    [
        StructField("type", _S),
        StructField("sequence", _L),
        StructField("product_id", _S),
        *[StructField(name, _S) for name in QUOTE_FIELDS[:10]],
        StructField("side", _S),
        StructField("time", _S),
        StructField("trade_id", _L),
        StructField("last_size", _S),
    ]
)

OUTPUT_SCHEMA = StructType(
    [
        StructField("spent", BooleanType()),
        StructField("tx_index", _L),
        StructField("type", _L),
        StructField("addr", _S),
        StructField("value", _L),
        StructField("n", _L),
        StructField("script", _S),
    ]
)

INPUT_SCHEMA = StructType(
    [
        StructField("sequence", _L),
        StructField("prev_out", OUTPUT_SCHEMA),
        StructField("script", _S),
    ]
)

TRANSACTION_BODY_SCHEMA = StructType(
    [
        StructField("lock_time", _L),
        StructField("ver", _L),
        StructField("size", _L),
        StructField("inputs", ArrayType(INPUT_SCHEMA)),
        StructField("time", _L),
        StructField("tx_index", _L),
        StructField("vin_sz", _L),
        StructField("hash", _S),
        StructField("vout_sz", _L),
        StructField("relayed_by", _S),
        StructField("out", ArrayType(OUTPUT_SCHEMA)),
    ]
)

TRANSACTION_SCHEMA = StructType(
    [StructField("op", _S), StructField("x", TRANSACTION_BODY_SCHEMA)]
)

NEWS_SCHEMA = StructType(
    [
        StructField("summary", _S),
        StructField("headline", _S),
        StructField("version", _L),
        StructField("source", _S),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("topic", _S),
        StructField("partition", IntegerType()),
        StructField("offset", _L),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

_D = DoubleType()

PREDICTION_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("event", _S),
        StructField("product_id", _S),
        StructField("trade_id", _L),
        StructField("price", _D),
        StructField("best_bid", _D),
        StructField("best_ask", _D),
        StructField("coindesk_avg_sentiment", _D),
        StructField("cointelegraph_avg_sentiment", _D),
        StructField("cryptocurrency_news_avg_sentiment", _D),
        StructField("probability", _D),
        StructField("prediction", _D),
    ]
)

LEXICON_SCHEMA = StructType(
    [
        StructField("token", _S),
        StructField("valence", _D),
        StructField("kind", _S),
    ]
)
