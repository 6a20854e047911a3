"""Keyed serving tables fed from landed history.

Served ticks are keyed by (product_id, trade_id) and served transactions
by hash; both are partitioned by UTC date of the event so that an export
rewrites only the dates it touches. Reruns replace rather than duplicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import sql_text as q
from marketlens.functions.parsing import utc_date
from marketlens.operators.timeline import time_range
from marketlens.sources.sinks import upsert_by_key

TICK_KEY = ("product_id", "trade_id")
TRANSACTION_KEY = ("hash",)


def export_ticks(rows: DataFrame, path: str) -> None:
    upsert_by_key(rows.withColumn("date", utc_date("timestamp")), path, TICK_KEY, ["date"])


def export_transactions(rows: DataFrame, path: str) -> None:
    upsert_by_key(rows.withColumn("date", utc_date("timestamp")), path, TRANSACTION_KEY, ["date"])


def read_served(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def reconcile(served: DataFrame, history: DataFrame, kind: str) -> DataFrame:
    """Served row count and time extent against history rows inside that extent.

    The extent is one aggregate row read back as two scalars; history rows
    (repeats included) are then counted with a pushed-down range filter.
    """
    extent = served.where(F.col("timestamp").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    ).first()
    lo, hi = extent["lo"], extent["hi"]
    if lo is None:
        inside = history.where(F.lit(False))
    else:
        inside = history.where(time_range("timestamp", lo, hi, inclusive=True))
    counted = inside.agg(F.count(F.lit(1)).alias("history_rows"))
    return counted.select(
        F.lit(kind).alias("kind"),
        F.lit(extent["n"]).cast("long").alias("served_rows"),
        F.lit(lo).cast("timestamp").alias("first_time"),
        F.lit(hi).cast("timestamp").alias("last_time"),
        "history_rows",
        (F.col("history_rows") - F.lit(extent["n"]).cast("long")).alias("difference"),
    )


# DuckDB statements of the serving results over views named like the tables.

_FLAT_TRANSACTIONS = f"""
SELECT op, strftime({q.seconds_to_ts('x.time')}, '%Y-%m-%d %H:%M:%S') AS time, x.hash AS hash,
       x.relayed_by AS relayed_by, 'transaction' AS event, {q.seconds_to_ts('x.time')} AS timestamp
FROM chain_transactions
"""

FLATTEN_TRANSACTIONS_SQL = _FLAT_TRANSACTIONS

EXPORT_TRANSACTIONS_SQL = f"""
SELECT DISTINCT * FROM ({_FLAT_TRANSACTIONS}) WHERE hash IS NOT NULL
"""

NORMALIZE_TICKS_SQL = q.TYPED_TICKS

_SERVED_TICK_LIST = (
    "type, product_id, price, open_24h, volume_24h, low_24h, high_24h, volume_30d, best_bid, "
    "best_bid_size, best_ask, best_ask_size, side, trade_id, last_size, timestamp, event"
)

EXPORT_HISTORY_SQL = f"""
SELECT DISTINCT {_SERVED_TICK_LIST} FROM ({q.TYPED_TICKS})
"""


def _reconcile_sql(kind: str, served: str, history: str) -> str:
    return f"""
SELECT '{kind}' AS kind, e.n AS served_rows, e.lo AS first_time, e.hi AS last_time,
       (SELECT count(*) FROM ({history}) h WHERE h.timestamp BETWEEN e.lo AND e.hi) AS history_rows,
       (SELECT count(*) FROM ({history}) h WHERE h.timestamp BETWEEN e.lo AND e.hi) - e.n AS difference
FROM (SELECT count(*) AS n, min(timestamp) AS lo, max(timestamp) AS hi FROM ({served}) WHERE timestamp IS NOT NULL) e
"""


SERVING_RECONCILIATION_SQL = (
    _reconcile_sql("ticks", EXPORT_HISTORY_SQL, q.TYPED_TICKS)
    + "\nUNION ALL\n"
    + _reconcile_sql(
        "transactions", EXPORT_TRANSACTIONS_SQL,
        f"SELECT {q.seconds_to_ts('x.time')} AS timestamp FROM chain_transactions",
    )
)
