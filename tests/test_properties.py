"""Point-in-time and watermark properties."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import features
from tests.builders import iso, tick_row, ticks
from tests.conftest import data_root


def test_later_ticks_never_change_earlier_features(spark):
    base = [tick_row("A-USD", i, i * 3.5, str(100 + i % 7)) for i in range(40)]
    later = [tick_row("A-USD", 100 + i, 140 + i * 2.0, str(50 + i)) for i in range(20)]
    before = {r["trade_id"]: tuple(r)[3:] for r in features.trailing_avg_price(ticks(spark, base)).collect()}
    after = {r["trade_id"]: tuple(r)[3:] for r in features.trailing_avg_price(ticks(spark, base + later)).collect()}
    cut = 140 + 0.0
    for trade_id, values in before.items():
        if trade_id * 3.5 < cut:
            assert after[trade_id] == values, trade_id


def test_features_of_history_prefix_equal_full_history(spark):
    root = data_root("sf0.01")
    full = jobs.trailing_transaction_count(spark, root)
    cut = full.agg(F.expr("percentile_approx(unix_seconds(timestamp), 0.5)")).first()[0]
    tick_raw = spark.read.parquet(os.path.join(root, "ticker_messages.parquet"))
    tx_raw = spark.read.parquet(os.path.join(root, "chain_transactions.parquet"))
    early_tx = tx_raw.where(F.col("x.time") < cut)
    prefix = features.trailing_transaction_count(tick_raw, early_tx)
    a = {(r[0], r[1]): tuple(r[3:]) for r in prefix.where(F.unix_seconds("timestamp") < cut).collect()}
    b = {(r[0], r[1]): tuple(r[3:]) for r in full.where(F.unix_seconds("timestamp") < cut).collect()}
    assert a == b and len(a) > 0


def _feed_file(path, rows):
    # Feed records made up for the test: (offset, record time, event seconds from the origin).
    origin = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    table = pa.table({
        "topic": ["exchange-ticker"] * len(rows),
        "partition": pa.array([0] * len(rows), pa.int32()),
        "offset": pa.array([r[0] for r in rows], pa.int64()),
        "timestamp": pa.array([origin + dt.timedelta(seconds=r[1]) for r in rows], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(rows), pa.int32()),
        "key": pa.array([None] * len(rows), pa.binary()),
        "value": pa.array([json.dumps({"type": "ticker", "product_id": "A-USD", "price": "1.0",
                                       "trade_id": r[0], "time": iso_at(origin, r[2])}).encode() for r in rows],
                          pa.binary()),
    })
    pq.write_table(table, path)


def iso_at(origin, seconds):
    return (origin + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
