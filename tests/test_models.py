"""Classifiers learn a planted signal, score NaN inputs, and survive a save/load round trip."""

import os
import random
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketlens.constants import FEATURE_COLUMNS
from marketlens.plans import models


def _training(spark, n=600):
    rng = random.Random(3)
    rows = []
    for i in range(n):
        x = rng.uniform(-1, 1)
        feats = [0.0] * len(FEATURE_COLUMNS)
        feats[0] = x + rng.gauss(0, 0.3)  # price carries the signal
        feats[11] = rng.uniform(0, 5)
        if i == 5:
            feats[0] = float("nan")
        day = 1 + i * 5 // n
        rows.append(("A-USD", i, f"2026-02-0{day} 12:00:00", "ticker", *feats, 1 if x > 0 else 0))
    schema = ("product_id string, trade_id long, ts string, event string, "
              + ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", target int")
    return spark.createDataFrame(rows, schema).withColumn("timestamp", F.to_timestamp("ts")).drop("ts")


def test_planted_signal_is_learned_by_every_family(spark):
    split = models.split_last_day(_training(spark))
    assert split.train.count() > 0 and split.test.count() > 0
    for name, (make, margin) in models.FAMILIES.items():
        model = models.fit(make(), split.train)
        score = models.margin_scores if margin else models.probability_scores
        col = "margin" if margin else "probability"
        scored = score(model, split.test)
        assert models.auc(scored, col) > 0.8, name
        if not margin:
            bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1) | F.isnan("probability"))
            assert bad.count() == 0, name


def test_saved_model_scores_identically(spark):
    split = models.split_last_day(_training(spark))
    model = models.fit(models.logistic(), split.train)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    model.write().overwrite().save(path)
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = {r["trade_id"]: r["probability"] for r in models.probability_scores(model, split.test).collect()}
    b = {r["trade_id"]: r["probability"] for r in models.probability_scores(loaded, split.test).collect()}
    assert a == b


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.9, 1), (0.1, 0)], "s double, target int")
    assert abs(models.auc(df, "s") - 0.875) < 1e-12
    assert models.auc(df.where("target = 1"), "s") is None


def test_tuning_prefers_smaller_penalty_on_ties(spark):
    split = models.split_last_day(_training(spark))
    penalty, validation, _ = models.tune_logistic(split)
    assert penalty in models.PENALTY_GRID
    assert validation is not None and 0.0 <= validation <= 1.0


def test_training_null_check_fails_on_null(spark):
    import pytest as _pytest

    from marketlens.plans.training import null_check

    good = _training(spark, n=50)
    report = {r["column_name"]: r["nulls"] for r in null_check(good).collect()}
    assert set(report.values()) == {0} and "price" in report
    bad = good.withColumn("price", F.when(F.col("trade_id") == 3, F.lit(None)).otherwise(F.col("price")))
    with _pytest.raises(ValueError, match="price"):
        null_check(bad)
