"""Dashboard panels as gap-filled hourly histograms.

Each panel is a date histogram over ``timestamp``: every bucket between
the first and the last is present and an empty bucket has NULL
aggregates, counts included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.constants import FEATURE_SOURCES
from marketlens.operators.histogram import latest_value, time_histogram
from marketlens.plans.backtest import ROI_BACKTEST_SQL
from marketlens.operators.normalize import transaction_seconds

HOUR = 3600
ORDER = ("timestamp", "trade_id")


def panel_price(predictions: DataFrame, interval: int = HOUR) -> DataFrame:
    return time_histogram(
        predictions, "timestamp", interval,
        [F.avg("price").alias("avg_price"), F.max("price").alias("max_price"), F.min("price").alias("min_price")],
    )


def panel_probability(predictions: DataFrame, interval: int = HOUR) -> DataFrame:
    return time_histogram(
        predictions, "timestamp", interval,
        [
            F.avg("probability").alias("avg_probability"),
            F.max("probability").alias("max_probability"),
            F.min("probability").alias("min_probability"),
        ],
    )


def panel_tick_count(predictions: DataFrame, interval: int = HOUR) -> DataFrame:
    return time_histogram(predictions, "timestamp", interval, [F.count(F.lit(1)).alias("ticks")])


def panel_sentiment(predictions: DataFrame, interval: int = HOUR) -> DataFrame:
    return time_histogram(
        predictions, "timestamp", interval,
        [F.avg(f"{source}_avg_sentiment").alias(source) for source in FEATURE_SOURCES],
    )


def panel_quotes(predictions: DataFrame, interval: int = HOUR) -> DataFrame:
    return time_histogram(
        predictions, "timestamp", interval,
        [F.max("best_bid").alias("max_best_bid"), F.min("best_ask").alias("min_best_ask")],
    )


def panel_transaction_count(transactions_raw: DataFrame, interval: int = HOUR) -> DataFrame:
    """Distinct transactions per bucket of their chain time."""
    timed = transaction_seconds(transactions_raw).select(F.timestamp_seconds("sec").alias("timestamp"))
    return time_histogram(timed, "timestamp", interval, [F.count(F.lit(1)).alias("transactions")])


def panel_price_change(roi: DataFrame, interval: int = HOUR) -> DataFrame:
    return time_histogram(
        roi, "timestamp", interval,
        [
            F.max("potential_price_change").alias("max_change"),
            F.min("potential_price_change").alias("min_change"),
            latest_value("potential_price_change", ORDER).alias("last_change"),
        ],
        keys=["product_id"],
    )


def panel_roi(roi: DataFrame, interval: int = HOUR) -> DataFrame:
    return time_histogram(
        roi, "timestamp", interval, [latest_value("roi", ORDER).alias("last_roi")], keys=["product_id"]
    )


# DuckDB statements of the panels over views named like the tables.

def _histogram_sql(rows: str, aggs: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    join_keys = f"{keys}, k" if keys else "k"
    group = f"GROUP BY {keys}" if keys else ""
    return f"""
WITH b AS (SELECT *, CAST(floor(epoch_us(timestamp) / 3600000000) AS BIGINT) AS k FROM ({rows})),
agg AS (SELECT {k}k, {aggs} FROM b GROUP BY {k}k),
spine AS (SELECT {k}unnest(range(min(k), max(k) + 1)) AS k FROM agg {group})
SELECT {k}make_timestamp(spine.k * 3600 * 1000000) AS bucket_start, agg.* EXCLUDE ({join_keys})
FROM spine LEFT JOIN agg USING ({join_keys})
"""


_PREDICTIONS = "SELECT DISTINCT * FROM served_predictions"

PANEL_PRICE_SQL = _histogram_sql(
    _PREDICTIONS, "avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price"
)
PANEL_PROBABILITY_SQL = _histogram_sql(
    _PREDICTIONS,
    "avg(probability) AS avg_probability, max(probability) AS max_probability, min(probability) AS min_probability",
)
PANEL_TICK_COUNT_SQL = _histogram_sql(_PREDICTIONS, "count(*) AS ticks")
PANEL_SENTIMENT_SQL = _histogram_sql(
    _PREDICTIONS, ", ".join(f"avg({s}_avg_sentiment) AS {s}" for s in FEATURE_SOURCES)
)
PANEL_QUOTES_SQL = _histogram_sql(_PREDICTIONS, "max(best_bid) AS max_best_bid, min(best_ask) AS min_best_ask")
PANEL_TRANSACTION_COUNT_SQL = _histogram_sql(
    "SELECT make_timestamp(x.time * 1000000) AS timestamp, x.hash FROM chain_transactions "
    "WHERE x IS NOT NULL AND x.hash IS NOT NULL AND x.time IS NOT NULL",
    "CAST(count(DISTINCT hash) AS BIGINT) AS transactions",
)


_LAST = "struct_pack(t := timestamp, i := trade_id)"

PANEL_PRICE_CHANGE_SQL = _histogram_sql(
    ROI_BACKTEST_SQL,
    "max(potential_price_change) AS max_change, min(potential_price_change) AS min_change, "
    f"arg_max(potential_price_change, {_LAST}) AS last_change",
    keys="product_id",
)
PANEL_ROI_SQL = _histogram_sql(ROI_BACKTEST_SQL, f"arg_max(roi, {_LAST}) AS last_roi", keys="product_id")
