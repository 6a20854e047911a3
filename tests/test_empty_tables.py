"""Jobs over empty tables return empty results (or their one summary row) instead of failing."""

import os
import tempfile

import pytest

from marketlens import jobs
from marketlens.sources import tables


@pytest.fixture(scope="module")
def empty_root(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in tables._SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


EMPTY = ["trailing_avg_price", "trailing_transaction_count", "batch_features", "labelled_features",
         "score_headlines", "pivot_sentiment", "asof_sentiment", "roi_full_history", "roi_by_day",
         "trade_decision", "panel_price", "panel_roi", "panel_transaction_count", "price_envelope",
         "daily_tick_counts", "prediction_auc_by_day", "refresh_sentiment_stats", "predictions_preview",
         "dedupe_ticks_by_timestamp", "export_ticks_rows"]


@pytest.mark.parametrize("name", EMPTY)
def test_empty_input_gives_empty_output(spark, empty_root, name):
    assert getattr(jobs, name)(spark, empty_root).count() == 0


def test_summaries_of_empty_tables(spark, empty_root):
    current = jobs.pivot_current_sentiment(spark, empty_root).collect()
    assert len(current) == 1 and all(v == 0.0 for v in current[0])
    profile = {r["column_name"]: (r["rows"], r["nulls"]) for r in jobs.null_profile(spark, empty_root).collect()}
    assert set(profile.values()) == {(0, 0)}
    described = jobs.describe_served_ticks(spark, empty_root).collect()
    assert len(described) == 11 and all(r["count"] == 0 and r["mean"] is None for r in described)
    extent = jobs.column_extent(spark, empty_root).first()
    assert extent["rows"] == 0 and extent["first_time"] is None
    assert jobs.latest_date(spark, empty_root).first()["tick_date"] is None
    metrics = jobs.model_training(spark, empty_root).first()
    assert (metrics["train_rows"], metrics["test_rows"], metrics["train_auc"]) == (0, 0, None)
