"""Trading week by week on models that have seen only the past."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import utc_date
from marketlens.operators.series import carry_forward, running_sum
from marketlens.plans import backtest, models, training

NEXT_PRICE = "next_price"
COLUMNS = ("product_id", "trade_id", "timestamp", "week", "train_rows", "probability", "lower", "upper", "decision", "price_change", "roi")
_SCORES = ("product_id string, trade_id bigint, timestamp timestamp, week date, price double, next_price double, "
           "train_rows bigint, probability double, lower double, upper double")


def labelled_weeks(features: DataFrame) -> DataFrame:
    """Training rows with the price that follows and the Monday of their week (UTC)."""
    rows = training.label_next_rise(features, next_price=NEXT_PRICE)
    return rows.select(*training.TRAINING_COLUMNS, NEXT_PRICE, F.trunc(utc_date("timestamp"), "week").alias("week"))


def score_weeks(rows: DataFrame, path: str) -> DataFrame:
    """Score every week but the first with a model fitted on all weeks before it.

    ``rows`` come from ``labelled_weeks`` and should be stored, as each week
    reads them again. Every week's scores are written to ``path`` when they
    are ready. The signal bounds are those of the model on its own training
    rows, all products together.
    """
    spark = rows.sparkSession
    weeks = sorted(row.week for row in rows.where("week is not null").select("week").distinct().collect())
    for week in weeks[1:]:
        past = rows.where(F.col("week") < F.lit(week))
        model = models.fit(models.logistic(), past)
        seen = models.probability_scores(model, past, keep=("week",)).select(F.lit(1).alias("all"), "probability")
        bounds = backtest.probability_thresholds(seen, ["all"]).first()
        scored = models.probability_scores(model, rows.where(F.col("week") == F.lit(week)),
                                           keep=(*backtest.ORDER, "product_id", "week", "price", NEXT_PRICE))
        scored.withColumns({"train_rows": F.lit(past.count()).cast("long"), "lower": F.lit(bounds["lower"]),
                            "upper": F.lit(bounds["upper"])}).write.parquet(f"{path}/{week}")
    if not weeks[1:]:
        return spark.createDataFrame([], _SCORES)
    return spark.read.schema(_SCORES).parquet(*[f"{path}/{week}" for week in weeks[1:]])


def running_returns(scores: DataFrame) -> DataFrame:
    """Per scored row, the decision and the return so far of its product; positions carry over from week to week."""
    price, following = F.col("price"), F.col(NEXT_PRICE)
    known = (price != 0) & ~F.isnan(price) & ~F.isnan(following)
    rows = training.with_bucket(scores).withColumns({
        "decision": backtest.decide(F.col("probability"), F.col("lower"), F.col("upper")),
        "price_change": F.when(known, F.try_divide(following, price)),
    })
    rows = rows.withColumn("action", F.when(F.col("decision") != "NOTHING", F.col("decision")))
    series = (["product_id"], list(backtest.ORDER), "_bucket")
    rows = carry_forward(rows, *series, "action", "last_action")
    gain = F.when((F.col("last_action") == "BUY") & (F.col("price_change") > 0), F.log("price_change"))
    rows = running_sum(rows.withColumn("gain", gain), *series, "gain", "gains")
    return rows.withColumn("roi", F.exp("gains") - F.lit(1.0)).select(*COLUMNS)
