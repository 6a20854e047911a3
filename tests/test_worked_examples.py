"""Worked examples of the trailing features, labels, as-of sentiment and returns."""

import math
import re

import pytest
from pyspark.sql import functions as F

from marketlens.operators.asof import asof_backward
from marketlens.operators.normalize import normalize_ticks, transaction_seconds
from marketlens.operators.sentiment import pivot_stats, sentiment_stats
from marketlens.plans import backtest, features, training
from tests.builders import ORIGIN_SEC, predictions, tick_row, ticks, transaction_row, transactions

# Ticks of one market (seconds from a whole minute, price) and transactions at 0, 5, 10, 10 and 40 s.
TICKS = [(0.0, "100"), (10.2, "102"), (10.8, "101"), (15.9, "101"), (16.0, "104"), (70.0, "103")]
TX = [("a", 0), ("b", 5), ("c", 10), ("d", 10), ("e", 40)]

# (mean 15, mean 30, mean 60, count 15, count 30, count 60, target) after zero fill.
EXPECTED = [
    (0, 0, 0, 0, 0, 0, 1),
    (100, 100, 100, 2, 2, 2, 0),
    (100, 100, 100, 2, 2, 2, 0),
    (101, 101, 101, 4, 4, 4, 1),
    (101 + 1 / 3, 101, 101, 3, 4, 4, 0),
    (0, 0, 102, 0, 1, 3, None),
]


def _raw(spark):
    tick_rows = [tick_row("ABC-USD", 10 + i, s, p) for i, (s, p) in enumerate(TICKS)]
    tick_rows.append(tick_row("ABC-USD", 10, TICKS[0][0], TICKS[0][1]))  # repeated copy
    tick_rows.append(tick_row("ABC-USD", 99, None, "500"))  # no event time: dropped
    tick_rows.append(tick_row("XYZ-USD", 1, 12.0, "9999"))  # another market never mixes in
    tx_rows = [transaction_row(h, s) for h, s in TX] + [transaction_row("c", 10), transaction_row(None, None)]
    return ticks(spark, tick_rows), transactions(spark, tx_rows)


@pytest.mark.parametrize("bucket", [1, 7, 600])
def test_trailing_features_and_label(spark, bucket):
    tick_df, tx_df = _raw(spark)
    pivot = spark.createDataFrame([], "timestamp timestamp, " + ", ".join(
        f"{c} double" for c in features.SENTIMENT_COLUMNS))
    from marketlens.operators.normalize import timed_ticks, transaction_seconds

    feats = features.features_from_typed(timed_ticks(tick_df), transaction_seconds(tx_df), pivot, bucket)
    labelled = training.label_next_rise(feats, bucket_seconds=bucket)
    rows = {r["trade_id"]: r for r in feats.where(F.col("product_id") == "ABC-USD").collect()}
    labels = {r["trade_id"]: r["target"] for r in labelled.where(F.col("product_id") == "ABC-USD").collect()}
    assert sorted(rows) == list(range(10, 16))
    for i, want in enumerate(EXPECTED):
        r = rows[10 + i]
        got = (r["avg_price_last_15s"], r["avg_price_last_30s"], r["avg_price_last_60s"],
               r["transaction_count_last_15s"], r["transaction_count_last_30s"], r["transaction_count_last_60s"])
        for g, w in zip(got, want[:6]):
            assert math.isclose(g, w, rel_tol=1e-12, abs_tol=1e-12), (i, got, want)
        assert labels.get(10 + i) == want[6]


def test_trailing_mean_is_null_without_priced_ticks_and_nan_propagates(spark):
    rows = [tick_row("A-USD", 1, 0.0, "n/a"), tick_row("A-USD", 2, 1.0, "5"),
            tick_row("A-USD", 3, 2.0, "NaN"), tick_row("A-USD", 4, 3.0, "7")]
    out = {r["trade_id"]: r for r in features.trailing_avg_price(ticks(spark, rows), bucket_seconds=1).collect()}
    assert out[1]["avg_price_last_15s"] is None
    assert out[2]["avg_price_last_15s"] is None  # only a non-numeric price before it
    assert out[3]["avg_price_last_15s"] == 5.0
    assert math.isnan(out[4]["avg_price_last_15s"])


def test_asof_takes_strictly_earlier_second(spark):
    points = spark.createDataFrame([(ORIGIN_SEC + s,) for s in (0, 10, 15, 16, 70)], "sec long")
    snaps = spark.createDataFrame([(ORIGIN_SEC,), (ORIGIN_SEC + 15,)], "snap long")
    for width in (1, 5, 86400):
        got = {r["sec"] - ORIGIN_SEC: r["m"] for r in
               asof_backward(points, snaps, "sec", "snap", out="m", bucket_seconds=width).collect()}
        assert got == {0: None, 10: ORIGIN_SEC, 15: ORIGIN_SEC, 16: ORIGIN_SEC + 15, 70: ORIGIN_SEC + 15}


def test_sentiment_statistics_and_pivot(spark):
    scored = spark.createDataFrame(
        [(0, "coindesk", -0.1), (0, "coindesk", -0.9), (0, "coindesk", 0.4), (0, "cointelegraph", 0.5),
         (15, "cointelegraph", 0.2), (15, "other_wire", 0.9)],
        "t long, source string, score double",
    )
    stats = {(r["t"], r["source"]): r for r in sentiment_stats(scored, ["t", "source"]).collect()}
    cd = stats[(0, "coindesk")]
    assert math.isclose(cd["avg_sentiment"], -0.2)
    assert math.isclose(cd["std_sentiment"], 0.655743852430200, rel_tol=1e-9)
    assert (cd["max_sentiment"], cd["min_sentiment"]) == (0.4, -0.9)
    assert stats[(0, "cointelegraph")]["std_sentiment"] is None
    pivoted = {r["t"]: r for r in pivot_stats(sentiment_stats(scored, ["t", "source"]), ["t"]).collect()}
    assert pivoted[0]["cointelegraph_std_sentiment"] == 0.0
    assert pivoted[15]["coindesk_avg_sentiment"] == 0.0
    assert pivoted[15]["cointelegraph_avg_sentiment"] == 0.2
    one = pivot_stats(scored.where(F.lit(False)).select("source", F.lit(1.0).alias("avg_sentiment"),
                                                         F.lit(1.0).alias("std_sentiment"),
                                                         F.lit(1.0).alias("max_sentiment"),
                                                         F.lit(1.0).alias("min_sentiment")), [])
    assert one.count() == 1 and all(v == 0.0 for v in one.first())


@pytest.mark.parametrize("bucket", [1, 600])
def test_returns_example(spark, bucket):
    rows = [("ABC-USD", i, i * 10, p, q) for i, (p, q) in
            enumerate([(100, 0.5), (110, 0.9), (121, 0.6), (108.9, 0.1), (100, 0.4)])]
    rows.append(("ABC-USD", 1, 10, 110, 0.9))  # repeated copy
    out = backtest.roi_latest_day(predictions(spark, rows), bucket_seconds=bucket)
    got = sorted(out.collect(), key=lambda r: r["trade_id"])
    assert [r["decision"] for r in got] == ["NOTHING", "BUY", "NOTHING", "SELL", "NOTHING"]
    assert [r["state"] for r in got] == ["MONEY", "CRYPTO", "CRYPTO", "MONEY", "MONEY"]
    want_change = [1.1, 1.1, 0.9, 100 / 108.9, None]
    for r, w in zip(got, want_change):
        assert (r["potential_price_change"] is None) if w is None else math.isclose(r["potential_price_change"], w)
    for r, w in zip(got, [0.0, 0.1, -0.01, -0.01, -0.01]):
        assert math.isclose(r["roi"], w, abs_tol=1e-12)


def test_zero_price_gives_null_ratio_and_is_skipped(spark):
    rows = [("Z-USD", 0, 0, 10.0, 0.95), ("Z-USD", 1, 10, 0.0, 0.5), ("Z-USD", 2, 20, 5.0, 0.5),
            ("Z-USD", 3, 30, 6.0, 0.05)]
    got = sorted(backtest.roi_latest_day(predictions(spark, rows)).collect(), key=lambda r: r["trade_id"])
    assert got[0]["potential_price_change"] == 0.0  # next price 0
    assert got[1]["potential_price_change"] is None  # this price 0
    assert all(math.isfinite(r["roi"]) for r in got)
    assert got[1]["roi"] == 0.0


def test_constant_probability_buys_every_row_and_ends_in_crypto(spark):
    rows = [("C-USD", i, i * 5, p, 0.7) for i, p in enumerate([10.0, 11.0, 12.1, 6.05])]
    got = sorted(backtest.roi_each_day(predictions(spark, rows)).collect(), key=lambda r: r["trade_id"])
    assert {r["decision"] for r in got} == {"BUY"}
    assert {r["state"] for r in got} == {"CRYPTO"}
    assert [round(r["roi"], 12) for r in got] == [0.1, 0.21, -0.395, -0.395]
    summary = backtest.daily_summary(backtest.roi_each_day(predictions(spark, rows))).first()
    assert (summary["buys"], summary["sells"], summary["final_state"]) == (4, 0, "CRYPTO")
    assert abs(summary["final_roi"] + 0.395) < 1e-12


def test_single_day_of_history_trains_nothing(spark):
    import os
    import tempfile

    from marketlens import jobs
    from tests.conftest import data_root

    source = data_root("sf0.01")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(os.path.join(source, "ticker_messages.parquet"))
    raw.where(F.col("time").startswith("2026-02-03")).write.parquet(os.path.join(root, "ticker_messages.parquet"))
    for name in ("chain_transactions", "news_headlines", "sentiment_lexicon"):
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    metrics = jobs.model_training(spark, root).first()
    assert metrics["train_rows"] == 0 and metrics["test_rows"] > 0
    assert metrics["train_auc"] is None and metrics["test_auc"] is None
    splits = {r["split"] for r in jobs.split_last_day(spark, root).collect()}
    assert splits == {"test"}
