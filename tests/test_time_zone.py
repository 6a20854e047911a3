"""Results do not depend on the session time zone."""

import pytest

from marketlens import jobs
from marketlens.plans import backtest, dashboard, reports, training
from tests.compare import assert_same
from tests.conftest import data_root, duck

CASES = [
    ("daily_tick_counts", reports.DAILY_TICK_COUNTS_SQL, ["product_id", "date"]),
    ("price_envelope", reports.PRICE_ENVELOPE_SQL, ["product_id", "hour"]),
    ("latest_date", reports.LATEST_DATE_SQL, None),
    ("roi_by_day", backtest.ROI_BY_DAY_SQL, ["product_id", "date"]),
    ("panel_price", dashboard.PANEL_PRICE_SQL, ["bucket_start"]),
    ("momentum_indicator", training.MOMENTUM_INDICATOR_SQL, ["product_id", "trade_id"]),
    ("flatten_transactions", jobs.serving.FLATTEN_TRANSACTIONS_SQL, None),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_same_result_in_another_session_zone(spark, name, sql, key):
    root = data_root("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(getattr(jobs, name)(spark, root), duck(root), sql, key)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
