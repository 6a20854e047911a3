"""Backtests, dashboard panels, AUC and serving tables against their DuckDB statements."""

import pytest

from marketlens import jobs
from marketlens.plans import backtest, dashboard, evaluation, serving
from tests.compare import assert_same
from tests.conftest import data_root, duck

KEY = ["product_id", "trade_id"]

CASES = [
    ("trade_decision", backtest.TRADE_DECISION_SQL, KEY),
    ("position_state", backtest.POSITION_STATE_SQL, KEY),
    ("roi_backtest", backtest.ROI_BACKTEST_SQL, KEY),
    ("roi_full_history", backtest.ROI_FULL_HISTORY_SQL, KEY),
    ("roi_by_day", backtest.ROI_BY_DAY_SQL, ["product_id", "date"]),
    ("forward_price_ratio", backtest.FORWARD_PRICE_RATIO_SQL, KEY),
    ("probability_bounds", backtest.PROBABILITY_BOUNDS_SQL, ["product_id"]),
    ("panel_price", dashboard.PANEL_PRICE_SQL, ["bucket_start"]),
    ("panel_probability", dashboard.PANEL_PROBABILITY_SQL, ["bucket_start"]),
    ("panel_tick_count", dashboard.PANEL_TICK_COUNT_SQL, ["bucket_start"]),
    ("panel_sentiment", dashboard.PANEL_SENTIMENT_SQL, ["bucket_start"]),
    ("panel_quotes", dashboard.PANEL_QUOTES_SQL, ["bucket_start"]),
    ("panel_transaction_count", dashboard.PANEL_TRANSACTION_COUNT_SQL, ["bucket_start"]),
    ("panel_price_change", dashboard.PANEL_PRICE_CHANGE_SQL, ["product_id", "bucket_start"]),
    ("panel_roi", dashboard.PANEL_ROI_SQL, ["product_id", "bucket_start"]),
    ("prediction_auc_by_day", evaluation.PREDICTION_AUC_BY_DAY_SQL, ["product_id", "date"]),
    ("flatten_transactions", serving.FLATTEN_TRANSACTIONS_SQL, None),
    ("normalize_ticks", serving.NORMALIZE_TICKS_SQL, None),
    ("export_transactions", serving.EXPORT_TRANSACTIONS_SQL, ["hash"]),
    ("export_history", serving.EXPORT_HISTORY_SQL, KEY),
    ("serving_reconciliation", serving.SERVING_RECONCILIATION_SQL, ["kind"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, sql, key):
    root = data_root(scale)
    assert_same(getattr(jobs, name)(spark, root), duck(root), sql, key)
