"""Tick and prediction reports: counts, envelopes, extents and data quality.

Each report is one aggregation pass over its table (plus a dedupe where
the report counts distinct ticks). The DuckDB SQL beside each report
states its result over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.constants import QUOTE_FIELDS
from marketlens.functions import sql_text as q
from marketlens.functions.parsing import hour_start, utc_date
from marketlens.operators import normalize as norm
from marketlens.operators import quality
from marketlens.plans.backtest import distinct_predictions, latest_day


def dedupe_ticks_by_timestamp(ticks_raw: DataFrame) -> DataFrame:
    """One tick per (product_id, timestamp): the one with the smallest trade_id."""
    ticks = norm.normalize_ticks(ticks_raw).where(F.col("timestamp").isNotNull())
    first = F.min_by(F.struct("trade_id", "price"), F.col("trade_id"))
    return ticks.groupBy("product_id", "timestamp").agg(first.alias("t")).select(
        "product_id", "timestamp", F.col("t.trade_id").alias("trade_id"), F.col("t.price").alias("price")
    )


DEDUPE_TICKS_BY_TIMESTAMP_SQL = f"""
SELECT product_id, timestamp, min(trade_id) AS trade_id, arg_min_null(price, trade_id) AS price
FROM ({q.TYPED_TICKS}) WHERE timestamp IS NOT NULL
GROUP BY product_id, timestamp
"""


def daily_tick_counts(ticks_raw: DataFrame) -> DataFrame:
    """Ticks and priced ticks (price not NULL; NaN counts) per product and UTC day."""
    ticks = norm.timed_ticks(ticks_raw)
    return ticks.groupBy("product_id", utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("ticks"), F.count("price").alias("priced_ticks")
    )


DAILY_TICK_COUNTS_SQL = f"""
SELECT product_id, CAST(timestamp AS DATE) AS date, count(*) AS ticks, count(price) AS priced_ticks
FROM ({q.TIMED_TICKS}) GROUP BY ALL
"""


def price_envelope(ticks_raw: DataFrame) -> DataFrame:
    """Hourly 24-hour envelope per product: first open, lowest low and highest high."""
    ticks = norm.timed_ticks(ticks_raw)

    def finite(c):
        return F.when(~F.isnan(F.col(c)), F.col(c))

    return ticks.groupBy("product_id", hour_start("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min_by("open_24h", F.struct("timestamp", "trade_id")).alias("open_24h"),
        F.min(finite("low_24h")).alias("low_24h"),
        F.max(finite("high_24h")).alias("high_24h"),
    )


PRICE_ENVELOPE_SQL = f"""
SELECT product_id, date_trunc('hour', timestamp) AS hour, count(*) AS ticks,
       arg_min_null(open_24h, struct_pack(t := timestamp, i := trade_id)) AS open_24h,
       min(low_24h) FILTER (WHERE NOT isnan(low_24h)) AS low_24h,
       max(high_24h) FILTER (WHERE NOT isnan(high_24h)) AS high_24h
FROM ({q.TIMED_TICKS}) GROUP BY ALL
"""


def null_profile(ticks_raw: DataFrame) -> DataFrame:
    """Row and NULL counts of every raw tick column."""
    return quality.null_profile(ticks_raw)


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, count({c}) AS non_nulls "
    "FROM ticker_messages"
    for c in ("type", "sequence", "product_id", *QUOTE_FIELDS[:10], "side", "time", "trade_id", "last_size")
)


def describe_served_ticks(ticks_raw: DataFrame) -> DataFrame:
    """Summary statistics of every quote field of the distinct ticks."""
    served = norm.distinct_ticks(norm.normalize_ticks(ticks_raw))
    return quality.describe_columns(served, QUOTE_FIELDS)


DESCRIBE_SERVED_TICKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, max({c}) AS max
FROM (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c} FROM (SELECT DISTINCT * FROM ({q.TYPED_TICKS})))"""
    for c in QUOTE_FIELDS
)


def latest_date(ticks_raw: DataFrame, predictions: DataFrame) -> DataFrame:
    """Greatest UTC date in tick history and in the served predictions, in one row."""
    tick_dates = norm.normalize_ticks(ticks_raw).select(utc_date("timestamp").alias("d"), F.lit(True).alias("is_tick"))
    prediction_dates = predictions.select(utc_date("timestamp").alias("d"), F.lit(False).alias("is_tick"))
    return tick_dates.unionByName(prediction_dates).agg(
        F.max(F.when(F.col("is_tick"), F.col("d"))).alias("tick_date"),
        F.max(F.when(~F.col("is_tick"), F.col("d"))).alias("prediction_date"),
    )


LATEST_DATE_SQL = f"""
SELECT (SELECT max(CAST(timestamp AS DATE)) FROM ({q.TYPED_TICKS})) AS tick_date,
       (SELECT max({q.utc_date('timestamp')}) FROM served_predictions) AS prediction_date
"""


def column_extent(predictions: DataFrame) -> DataFrame:
    """Time range and model-output range of the served predictions (repeats counted)."""
    return predictions.agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        F.count(F.lit(1)).alias("rows"),
    )


COLUMN_EXTENT_SQL = """
SELECT min(timestamp) AS first_time, max(timestamp) AS last_time,
       min(probability) AS min_probability, max(probability) AS max_probability,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction, count(*) AS rows
FROM served_predictions
"""


def latest_day_predictions(predictions: DataFrame) -> DataFrame:
    """All served predictions of the last UTC date present, repeats kept."""
    return latest_day(predictions).select(*predictions.columns)


LATEST_DAY_PREDICTIONS_SQL = f"""
SELECT * FROM served_predictions
WHERE {q.utc_date('timestamp')} = (SELECT max({q.utc_date('timestamp')}) FROM served_predictions)
"""


def predictions_preview(predictions: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` distinct served predictions by time (a top-k report)."""
    return (
        distinct_predictions(predictions)
        .select("timestamp", "product_id", "trade_id", "price", "probability", "prediction")
        .orderBy("timestamp", "product_id", "trade_id")
        .limit(n)
    )


PREDICTIONS_PREVIEW_SQL = """
SELECT timestamp, product_id, trade_id, price, probability, prediction
FROM (SELECT DISTINCT * FROM served_predictions)
ORDER BY timestamp, product_id, trade_id LIMIT 1000
"""
