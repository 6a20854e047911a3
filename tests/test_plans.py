"""Physical plans stay on the JVM, avoid cross joins and read only needed columns."""

import re

import pytest

from marketlens import jobs
from tests.conftest import data_root

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = ["batch_features", "labelled_features", "roi_full_history", "roi_by_day", "prediction_auc_by_day",
        "describe_served_ticks", "panel_roi", "sentiment_history", "asof_sentiment", "trade_decision",
        "feed_message_validation", "price_envelope"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation_or_cross_join(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_root("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_tick_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.trailing_avg_price(spark, data_root("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    for schema in schemas:
        fields = {f.split(":")[0] for f in schema.split(",")}
        assert fields <= {"product_id", "price", "time", "trade_id"}, fields


def test_transaction_scan_prunes_nested_fields(spark):
    plan = _plan(jobs.trailing_transaction_count(spark, data_root("sf0.001")))
    tx = [s for s in re.findall(r"ReadSchema: struct<(.*?)>\s", plan) if s.startswith("x:")]
    assert tx and all("inputs" not in s and "out:" not in s for s in tx), tx


def test_labels_do_not_compute_the_features_twice(spark):
    """Labels add one join, that of each minute's first price."""
    def joins(df):
        return _plan(df).count("Join ")

    root = data_root("sf0.001")
    assert joins(jobs.labelled_features(spark, root)) == joins(jobs.batch_features(spark, root)) + 1
