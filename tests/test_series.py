"""Bucketed series operators equal plain global windows for any bucket width."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.series import carry_forward, next_in_series, running_sum, time_bucket, trailing_means

ORDER = ["t", "i"]


def _data(spark):
    rng = random.Random(7)
    rows = []
    for key in ("hot", "cold"):
        n = 300 if key == "hot" else 20
        for i in range(n):
            t = rng.randint(0, 2000)
            v = rng.choice([None, rng.uniform(-5, 5)])
            action = rng.choice([None, None, "BUY", "SELL"])
            rows.append((key, t, i, v, action))
    return spark.createDataFrame(rows, "k string, t long, i long, v double, a string")


@pytest.mark.parametrize("width", [1, 13, 250, 100000])
def test_bucketed_equals_global(spark, width):
    df = _data(spark).withColumn("b", time_bucket("t", width))
    w = Window.partitionBy("k").orderBy(*ORDER)
    want = df.select(
        "k", "i",
        F.lead("v").over(w).alias("nv"),
        F.lead(F.lit(1)).over(w).isNotNull().alias("hn"),
        F.last("a", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("la"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0)).alias("rs"),
    )
    got = next_in_series(df, ["k"], ORDER, "b", ["v"], prefix="n_")
    got = carry_forward(got, ["k"], ORDER, "b", "a", "la")
    got = running_sum(got, ["k"], ORDER, "b", "v", "rs")
    got = got.select("k", "i", F.col("n_v").alias("nv"), F.col("has_next").alias("hn"), "la", "rs")
    a = {(r["k"], r["i"]): r for r in got.collect()}
    b = {(r["k"], r["i"]): r for r in want.collect()}
    assert a.keys() == b.keys()
    for key in a:
        x, y = a[key], b[key]
        assert (x["nv"], x["hn"], x["la"]) == (y["nv"], y["hn"], y["la"]), key
        assert abs(x["rs"] - y["rs"]) < 1e-9, key


@pytest.mark.parametrize("width", [1, 250])
def test_fused_next_and_carry_equals_separate(spark, width):
    from marketlens.operators.series import next_and_carry

    df = _data(spark).withColumn("b", time_bucket("t", width))
    fused = next_and_carry(df, ["k"], ORDER, "b", ["v"], "a", "la", prefix="n_")
    separate = carry_forward(next_in_series(df, ["k"], ORDER, "b", ["v"], prefix="n_"), ["k"], ORDER, "b", "a", "la")
    cols = ["k", "i", "n_v", "has_next", "la"]
    assert sorted(map(tuple, fused.select(*cols).collect()), key=str) == sorted(
        map(tuple, separate.select(*cols).collect()), key=str
    )


def test_trailing_means_see_the_seconds_before_across_buckets(spark):
    rows = [("A", s, v) for s, v in [(0, 1.0), (59, 3.0), (59, None), (60, 5.0), (119, 7.0), (180, 9.0)]] + [("B", 60, 2.0)]
    df = spark.createDataFrame(rows, "k string, sec long, v double")
    for width in (1, 60, 900):
        out = trailing_means(df, ["k"], ["v"], "sec", "v", {"m1": 1, "m60": 60}, "bucket", width)
        got = {(r.k, r.sec): (r.m1, r.m60) for r in out.collect()}
        assert out.count() == len(rows)
        assert got == {("A", 0): (None, None), ("A", 59): (None, 1.0), ("A", 60): (3.0, 2.0), ("A", 119): (None, 4.0),
                       ("A", 180): (None, None), ("B", 60): (None, None)}, width
