"""Tick and prediction reports against their DuckDB statements."""

import pytest

from marketlens import jobs
from marketlens.plans import reports
from tests.compare import assert_same
from tests.conftest import data_root, duck

CASES = [
    ("dedupe_ticks_by_timestamp", reports.DEDUPE_TICKS_BY_TIMESTAMP_SQL, ["product_id", "timestamp"]),
    ("daily_tick_counts", reports.DAILY_TICK_COUNTS_SQL, ["product_id", "date"]),
    ("price_envelope", reports.PRICE_ENVELOPE_SQL, ["product_id", "hour"]),
    ("null_profile", reports.NULL_PROFILE_SQL, ["column_name"]),
    ("describe_served_ticks", reports.DESCRIBE_SERVED_TICKS_SQL, ["column_name"]),
    ("latest_date", reports.LATEST_DATE_SQL, None),
    ("column_extent", reports.COLUMN_EXTENT_SQL, None),
    ("latest_day_predictions", reports.LATEST_DAY_PREDICTIONS_SQL, None),
    ("predictions_preview", reports.PREDICTIONS_PREVIEW_SQL, ["product_id", "trade_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, sql, key):
    root = data_root(scale)
    assert_same(getattr(jobs, name)(spark, root), duck(root), sql, key)
