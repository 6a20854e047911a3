"""The whole system over shared stores, and upserts that a stop interrupts."""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline

from marketlens import system
from marketlens.sources import sinks, tables
from marketlens.streaming import feed
from tests.conftest import data_root


def _rows(df):
    """Rows by key; sums can differ in their last digits from run to run."""
    return {(row.product_id, row.trade_id): tuple(round(value, 6) if isinstance(value, float) else value for value in row)
            for row in df.collect()}


def test_a_second_run_reads_the_stores_and_replaces_them(spark, monkeypatch):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = system.full_system_run(spark, data_root("sf0.001"), store)
    rows = first.collect()
    assert rows and {row.timestamp.date() for row in rows} == {max(row.timestamp for row in rows).date()}
    for row in rows:
        assert row.prediction == float(row.probability > 0.5) and row.roi > -1
    again = system.full_system_run(spark, data_root("sf0.001"), store)
    assert _rows(again) == _rows(first)
    assert _rows(sinks.read_replaced(spark, f"{store}/returns")) == _rows(again)

    def fit(*_):
        raise AssertionError("scoring must not train")

    monkeypatch.setattr(Pipeline, "fit", fit)
    _check_growing_source(spark, store)


def _check_growing_source(spark, store):
    """Scoring takes a source that grows, and goes on where it stopped."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = pq.read_table(os.path.join(data_root("sf0.001"), "feed_messages.parquet"))
    copy = system.newest_model(spark, store) + 1
    os.symlink(f"{store}/model-1", f"{store}/model-{copy}")
    stream = spark.readStream.schema(tables.feed(spark, data_root("sf0.001")).schema).parquet(landing)
    for part in range(2):
        query = system.start_scoring(stream, store, copy, processingTime="1 second")
        half = records.slice(part * (len(records) // 2), len(records) // 2 + 1)
        pq.write_table(half, os.path.join(landing, f"_{part}"))
        os.rename(os.path.join(landing, f"_{part}"), os.path.join(landing, f"{part}.parquet"))
        query.processAllAvailable()
        query.stop()
    scored = {key: row[-2:] for key, row in _rows(system.live_scores(spark, store, copy)).items()}
    assert scored == {key: row[-2:] for key, row in _rows(system.live_scores(spark, store, 1)).items()}


@pytest.mark.parametrize("stopped", ["before the swap", "within the swap"])
def test_an_upsert_that_stops_loses_nothing(spark, monkeypatch, stopped):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"

    def upsert(*rows):
        sinks.upsert_by_key(spark.createDataFrame(list(rows), "key long, value string, day int"), path, ["key"], ["day"])

    upsert((1, "a", 1), (2, "a", 1), (3, "a", 2), (4, "a", None))
    swap = sinks._swap_in

    def stop(rows, path, partition_cols):
        if stopped == "within the swap":  # one partition is emptied, as by a job that had only deleted its files
            swap(rows.where("day = 1").limit(1), path, partition_cols)
        raise KeyboardInterrupt

    monkeypatch.setattr(sinks, "_swap_in", stop)
    with pytest.raises(KeyboardInterrupt):
        upsert((2, "b", 1), (5, "b", 2))
    monkeypatch.setattr(sinks, "_swap_in", swap)
    upsert((6, "c", 3))
    upsert((6, "d", 3))
    found = {(row.key, row.value) for row in spark.read.parquet(path).collect()}
    assert found == {(1, "a"), (2, "b"), (3, "a"), (4, "a"), (5, "b"), (6, "d")}


def _record(topic, offset, value):
    return topic, 0, offset, 1_770_000_000_000_000, 0, None, json.dumps(value).encode() if isinstance(value, dict) else value
