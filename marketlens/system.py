"""The whole system run once, each job reading what the one before stored.

All jobs share one store folder:

* ``sentiment``: current sentiment statistics per news source, replaced by each refresh;
* ``training``: the labelled training table, replaced by each build;
* ``model-<n>``: the model trained from the stored table, one folder per training;
* ``scores-<n>``: live ticks scored with that model, and the progress of the scoring stream;
* ``returns``: the returns of trading on the scores, replaced by each calculation.

By default the store belongs to the data folder, so a later session finds
what an earlier one stored.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens import jobs
from marketlens.constants import SENTIMENT_COLUMNS
from marketlens.operators import sentiment
from marketlens.plans import backtest, models, training
from marketlens.sources import storage, tables
from marketlens.sources.sinks import path_exists, read_replaced, replace_table
from marketlens.streaming import live, runner

RETURN_COLUMNS = ("product_id", "trade_id", "timestamp", "price", "probability", "prediction", "decision",
                  "potential_price_change", "roi")


def publish_sentiment(spark: SparkSession, root: str, store: str) -> None:
    """Replace the published sentiment with that of the newest news snapshot."""
    jobs.refresh_sentiment(spark, root, store)


def published_sentiment(spark: SparkSession, store: str) -> dict[str, float]:
    """The twelve sentiment features as published last; all 0.0 before that."""
    stats = read_replaced(spark, f"{store}/sentiment")
    if stats is None:
        return dict.fromkeys(SENTIMENT_COLUMNS, 0.0)
    return sentiment.pivot_stats(stats, []).first().asDict()


def store_training_table(spark: SparkSession, root: str, store: str) -> None:
    """Replace the stored training table with the labelled features of all history."""
    replace_table(jobs.labelled_features(spark, root), f"{store}/training")


def train_from_store(spark: SparkSession, store: str) -> int | None:
    """Fit the classifier on all days of the stored training table but the last, and save it; returns the model's number.

    With a single day in the table there is nothing to fit, and no model.
    """
    table = read_replaced(spark, f"{store}/training")
    train = models.split_last_day(table).train if table is not None else None
    if train is None or train.isEmpty():
        return None
    number = (newest_model(spark, store) or 0) + 1
    models.fit(models.logistic(), train).write().save(f"{store}/model-{number}")
    return number


def newest_model(spark: SparkSession, store: str) -> int | None:
    """The number of the model saved last."""
    number = 0
    while path_exists(spark, f"{store}/model-{number + 1}/metadata/_SUCCESS"):
        number += 1
    return number or None


def start_scoring(feed: DataFrame, store: str, model: int, **trigger: object) -> StreamingQuery:
    """Score the live ticks of a stream of feed records with a saved model, keyed by (product_id, trade_id).

    ``feed`` may come from files or from a message topic, and ``trigger``
    says how long to run: ``processingTime="5 seconds"`` until the query is
    stopped, ``availableNow=True`` to the end of what is there. Started
    again, it goes on where it stopped. Every micro-batch takes the
    published sentiment as it is then; no news is scored and nothing is
    fitted.
    """
    spark = feed.sparkSession
    classifier = PipelineModel.load(f"{store}/model-{model}")
    stores = live.LiveStores(f"{store}/scores-{model}")
    no_news = spark.createDataFrame([], ", ".join(["timestamp timestamp", *(f"{name} double" for name in SENTIMENT_COLUMNS)]))

    def scored(features: DataFrame) -> DataFrame:
        current = published_sentiment(spark, store)
        features = features.withColumns({name: F.lit(float(value)) for name, value in current.items()})
        return models.probability_scores(classifier, features, keep=features.columns)

    process = live.feature_batches(spark, stores, lambda: no_news, scored)
    return runner.start(feed.writeStream.foreachBatch(process), f"{stores.base}/checkpoint", **trigger)


def live_scores(spark: SparkSession, store: str, model: int) -> DataFrame | None:
    """The live ticks that a model has scored so far."""
    path = live.LiveStores(f"{store}/scores-{model}").predictions
    return spark.read.parquet(path).drop(*live.PARTITIONS) if path_exists(spark, path) else None


def returns_of_scores(scores: DataFrame) -> DataFrame:
    """The running return per product of trading on the scores of the latest day.

    A price that isn't a number gives no price change.
    """
    rows = backtest.latest_day(scores.withColumn("quoted", F.col("price")))
    rows = rows.withColumn("price", F.when(~F.isnan("price"), F.col("price")))
    decided = backtest.trade_decisions(rows, ["product_id", "date"])
    return backtest.run_backtest(decided, ["product_id"]).withColumn("price", F.col("quoted")).select(*RETURN_COLUMNS)


def full_system_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish sentiment, build the training table, train, score the live feed and return what trading on it earned."""
    store = store or storage.shared_store(spark, root)
    publish_sentiment(spark, root, store)
    store_training_table(spark, root, store)
    model = train_from_store(spark, store)
    if model is not None:
        start_scoring(tables.stream_table(spark, root, tables.FEED), store, model, availableNow=True).awaitTermination()
    scores = live_scores(spark, store, model) if model is not None else None
    if scores is None:
        kinds = "string, bigint, timestamp, double, double, double, string, double, double".split(", ")
        nothing = spark.createDataFrame([], ", ".join(map(" ".join, zip(RETURN_COLUMNS, kinds))))
        return replace_table(nothing, f"{store}/returns")
    return replace_table(returns_of_scores(scores), f"{store}/returns")
