"""Keyed upserts, the snapshot store and gap-filled histograms."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators.histogram import time_histogram
from marketlens.plans import snapshots
from marketlens.sources.sinks import upsert_by_key
from tests.compare import spark_rows
from tests.conftest import data_root


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k long, v string, date date")


def test_upsert_replaces_keys_and_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    d1, d2 = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
    first = _rows(spark, [(1, "a", d1), (2, "b", d1), (3, "c", d2), (3, "c", d2)])
    upsert_by_key(first, path, ["k"], ["date"])
    upsert_by_key(first, path, ["k"], ["date"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v").collect()) == [
        (1, "a"), (2, "b"), (3, "c")
    ]
    upsert_by_key(_rows(spark, [(2, "B", d1), (4, "d", d1)]), path, ["k"], ["date"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v").collect()) == [
        (1, "a"), (2, "B"), (3, "c"), (4, "d")
    ]
    upsert_by_key(_rows(spark, []), path, ["k"], ["date"])
    assert spark.read.parquet(path).count() == 4


def test_export_history_rerun_changes_nothing(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = data_root("odd")
    once = sorted(spark_rows(jobs.export_history(spark, root, store=store)), key=str)
    twice = sorted(spark_rows(jobs.export_history(spark, root, store=store)), key=str)
    assert once == twice
    keys = [(r[1], r[13]) for r in once]
    assert len(keys) == len(set(keys))
    tx = jobs.export_transactions(spark, root, store=store)
    assert tx.count() == tx.select("hash").distinct().count()


def test_news_store_round_trip_and_reload(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = data_root("odd")
    news = spark.read.parquet(os.path.join(root, "news_headlines.parquet"))

    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.select("summary", "headline", "version", "source").collect())

    loaded = rows(jobs.append_news_snapshot(spark, root, store=store))
    again = rows(jobs.append_news_snapshot(spark, root, store=store))
    assert loaded == rows(news) == again
    path = f"{store}/news"
    version = news.agg(F.max("version")).first()[0]
    reload = news.where(F.col("version") == version).limit(1)
    snapshots.replace_version(reload, path, version)
    after = snapshots.read_snapshots(spark, path)
    assert after.where(F.col("version") == version).count() == 1
    assert after.where(F.col("version") != version).count() == news.where(F.col("version") != version).count()


def test_histogram_fills_empty_buckets_with_null(spark):
    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(base + dt.timedelta(minutes=5), 1.0), (base + dt.timedelta(hours=3, minutes=1), 3.0), (None, 9.0)],
        "timestamp timestamp, v double",
    )
    out = time_histogram(df, "timestamp", 3600, [F.count(F.lit(1)).alias("n"), F.max("v").alias("m")])
    got = sorted((r["bucket_start"], r["n"], r["m"]) for r in out.collect())
    assert [g[1:] for g in got] == [(1, 1.0), (None, None), (None, None), (1, 3.0)]


def test_reload_drops_sources_that_the_version_no_longer_has(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reloaded-snapshots")
    schema = "summary string, headline string, version bigint, source string"
    first = [("s", "a1", 1, "A"), ("s", "b1", 1, "B"), ("s", "b2", 2, "B")]
    snapshots.append_snapshots(spark.createDataFrame(first, schema), path)
    snapshots.append_snapshots(spark.createDataFrame([("s", "a9", 1, "A")], schema), path)
    stored = {tuple(r)[1:] for r in snapshots.read_snapshots(spark, path).collect()}
    assert stored == {("a9", 1, "A"), ("b2", 2, "B")}


def test_loads_spread_over_many_tasks_are_stored_in_few_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "gathered-snapshots")
    rows = [("s", f"h{i}", i % 3, "AB"[i % 2]) for i in range(240)]
    loads = spark.createDataFrame(rows, "summary string, headline string, version bigint, source string").repartition(12)
    snapshots.append_snapshots(loads, path)
    assert sorted(tuple(r) for r in snapshots.read_snapshots(spark, path).collect()) == sorted(rows)
    files = [name for _, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    assert len(files) <= 6 + int(spark.conf.get("spark.sql.shuffle.partitions"))
