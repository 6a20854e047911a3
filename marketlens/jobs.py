"""Jobs over a data folder of landed tables.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that keep a store return the stored result read back. What later jobs
read (sentiment, training table, model, returns, extended history) is found
through the shared store of the data folder, also by later sessions; other
stores lie in a fresh folder for each run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.constants import DEFAULT_BUCKET_SECONDS, FEATURE_SOURCES, QUOTE_FIELDS
from marketlens.functions.parsing import epoch_second
from marketlens.functions.text import standardize_source
from marketlens.operators import normalize as norm
from marketlens.operators import sentiment as senti
from marketlens.operators.series import next_in_series, time_bucket
from marketlens.plans import backtest as bt
from marketlens.plans import dashboard, evaluation, history, reports, serving, snapshots, walk_forward, wallets
from marketlens.plans import features as feat
from marketlens.plans import models, training
from marketlens.sources import sinks, storage, tables
from marketlens.streaming import feed as live_feed


# ---------------------------------------------------------------- ingestion

def normalize_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Tick history typed: quote numbers, event time and event tag; every row kept."""
    return norm.normalize_ticks(tables.ticks(spark, root)).select(
        "type", "sequence", "product_id", *QUOTE_FIELDS, "side", "time", "trade_id", "timestamp", "event"
    )


def flatten_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction history with its flat fields; every row kept."""
    return norm.flatten_transactions(tables.transactions(spark, root))


def stamp_news(spark: SparkSession, root: str) -> DataFrame:
    """Every headline with the load time of its snapshot."""
    return norm.stamp_news(tables.news(spark, root))


# ---------------------------------------------------------------- features

def trailing_avg_price(spark: SparkSession, root: str) -> DataFrame:
    """Per tick, the market's mean price over the previous 15, 30 and 60 whole seconds."""
    return feat.trailing_avg_price(tables.ticks(spark, root))


def trailing_transaction_count(spark: SparkSession, root: str) -> DataFrame:
    """Per tick, chain transactions over the previous 15, 30 and 60 whole seconds."""
    return feat.trailing_transaction_count(tables.ticks(spark, root), tables.transactions(spark, root))


def asof_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per tick, the newest news sentiment loaded in a strictly earlier second."""
    return feat.asof_sentiment(
        tables.ticks(spark, root), tables.news(spark, root), tables.lexicon(spark, root)
    )


def batch_features(spark: SparkSession, root: str, label: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The 28 model features per historical tick, and what ``label`` adds to the ticks."""
    return feat.batch_features(
        tables.ticks(spark, root),
        tables.transactions(spark, root),
        tables.news(spark, root),
        tables.lexicon(spark, root),
        label=label,
    )


# ---------------------------------------------------------------- sentiment

def score_headlines(spark: SparkSession, root: str) -> DataFrame:
    """A lexicon sentiment score in [-1, 1] per distinct headline."""
    return senti.score_headlines(tables.news(spark, root), tables.lexicon(spark, root)).select(
        "version", "source", "headline", "score"
    )


def sentiment_history(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment statistics per snapshot and standardized source."""
    return senti.sentiment_history(tables.news(spark, root), tables.lexicon(spark, root)).select(
        "timestamp", "source", *senti.STAT_COLUMNS
    )


def pivot_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """One row per snapshot with the twelve sentiment feature columns."""
    return senti.pivot_sentiment(tables.news(spark, root), tables.lexicon(spark, root))


def latest_news_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the greatest load version overall."""
    return norm.stamp_news(senti.latest_snapshot(tables.news(spark, root)))


def refresh_sentiment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment statistics per standardized source of the newest snapshot (not stored)."""
    return senti.current_sentiment(tables.news(spark, root), tables.lexicon(spark, root)).select(
        "source", *senti.STAT_COLUMNS
    )


def refresh_sentiment(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish the newest snapshot's statistics per source, replacing the published table."""
    store = store or storage.shared_store(spark, root)
    return sinks.replace_table(refresh_sentiment_stats(spark, root), f"{store}/sentiment")


def pivot_current_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The current sentiment as one row of twelve feature columns."""
    return senti.pivot_stats(refresh_sentiment_stats(spark, root), [])


def news_source_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Each raw source spelling, its standardized name, whether features use it, and its volume."""
    news = tables.news(spark, root)
    standardized = standardize_source("source")
    return news.groupBy("source").agg(
        F.first(standardized).alias("standardized"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("version").alias("versions"),
    ).select(
        "source",
        "standardized",
        F.col("standardized").isin(*FEATURE_SOURCES).alias("used"),
        "rows",
        "versions",
    )


def sentiment_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and feature source: mean sentiment with a one-deviation band."""
    return senti.sentiment_bands(pivot_sentiment(spark, root))


def append_news_snapshot(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load every news version into a snapshot store partitioned by version and source."""
    store = store or storage.new_run_folder(spark, "news_snapshots")
    path = f"{store}/news"
    snapshots.append_snapshots(tables.news(spark, root), path)
    return snapshots.read_snapshots(spark, path)


# ---------------------------------------------------------------- ticks, quality

def dedupe_ticks_by_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """One tick per (product_id, timestamp): the one with the smallest trade_id."""
    return reports.dedupe_ticks_by_timestamp(tables.ticks(spark, root))


def daily_tick_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ticks and priced ticks per product and UTC day."""
    return reports.daily_tick_counts(tables.ticks(spark, root))


def price_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Hourly 24-hour envelope per product: first open, lowest low and highest high."""
    return reports.price_envelope(tables.ticks(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and NULL counts of every column of the raw tick history."""
    return reports.null_profile(tables.ticks(spark, root))


def describe_served_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of every quote field of the served ticks."""
    return reports.describe_served_ticks(tables.ticks(spark, root))


def latest_date(spark: SparkSession, root: str) -> DataFrame:
    """Greatest UTC date in tick history and in the served predictions, in one row."""
    return reports.latest_date(tables.ticks(spark, root), tables.predictions(spark, root))


# ---------------------------------------------------------------- serving

def export_transactions_rows(spark: SparkSession, root: str) -> DataFrame:
    """The served transaction rows: one per hash."""
    return norm.distinct_transactions(tables.transactions(spark, root)).select(*norm.TRANSACTION_COLUMNS)


def export_ticks_rows(spark: SparkSession, root: str) -> DataFrame:
    """The served tick rows: one per (product_id, trade_id), without sequence and time."""
    return norm.distinct_ticks(norm.normalize_ticks(tables.ticks(spark, root))).select(*norm.SERVED_TICK_COLUMNS)


def export_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert tick and transaction history into keyed serving tables; return the served ticks."""
    store = store or storage.new_run_folder(spark, "serving")
    serving.export_ticks(export_ticks_rows(spark, root), f"{store}/ticks")
    serving.export_transactions(export_transactions_rows(spark, root), f"{store}/transactions")
    return serving.read_served(spark, f"{store}/ticks", norm.SERVED_TICK_COLUMNS)


def export_transactions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert transaction history into the served transaction table keyed by hash."""
    store = store or storage.new_run_folder(spark, "serving")
    serving.export_transactions(export_transactions_rows(spark, root), f"{store}/transactions")
    return serving.read_served(spark, f"{store}/transactions", norm.TRANSACTION_COLUMNS)


def serving_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Served tick and transaction counts against history within the served time extent."""
    served_ticks = export_ticks_rows(spark, root)
    served_tx = export_transactions_rows(spark, root)
    history_ticks = norm.normalize_ticks(tables.ticks(spark, root)).select("timestamp")
    history_tx = tables.transactions(spark, root).select(F.timestamp_seconds("x.time").alias("timestamp"))
    return serving.reconcile(served_ticks, history_ticks, "ticks").unionByName(
        serving.reconcile(served_tx, history_tx, "transactions")
    )


# ---------------------------------------------------------------- predictions, backtests

def _predictions(spark: SparkSession, root: str) -> DataFrame:
    return bt.distinct_predictions(tables.predictions(spark, root))


def latest_day_predictions(spark: SparkSession, root: str) -> DataFrame:
    """All served predictions of the last UTC date present, repeats kept."""
    return reports.latest_day_predictions(tables.predictions(spark, root))


def column_extent(spark: SparkSession, root: str) -> DataFrame:
    """Time range and model-output range of the served predictions."""
    return reports.column_extent(tables.predictions(spark, root))


def predictions_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first thousand distinct served predictions by time (a top-k report)."""
    return reports.predictions_preview(tables.predictions(spark, root))


def probability_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th and 90th probability percentiles per product on the latest day."""
    rows = bt.distinct_predictions(bt.latest_day(tables.predictions(spark, root)))
    bounds = bt.approximate_bounds(rows, ["product_id", "date"])
    return bounds.select("product_id", "date", "rows", "lower", "upper")


def trade_decision(spark: SparkSession, root: str) -> DataFrame:
    """BUY, SELL or NOTHING per served prediction from its product-day percentiles."""
    rows = bt.with_date(_predictions(spark, root))
    return bt.trade_decisions(rows, ["product_id", "date"]).select(
        "product_id", "trade_id", "timestamp", "probability", "lower", "upper", "decision"
    )


def forward_price_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Next price of the same product over this price, per served prediction."""
    rows = _predictions(spark, root).select("product_id", "trade_id", "timestamp", "price")
    rows = rows.withColumn("_bucket", time_bucket(epoch_second("timestamp"), DEFAULT_BUCKET_SECONDS))
    nxt = next_in_series(rows, ["product_id"], list(bt.ORDER), "_bucket", ["price"], prefix="next_")
    return nxt.select(
        "product_id",
        "trade_id",
        "timestamp",
        "price",
        F.when(F.col("price") != 0, F.try_divide("next_price", "price")).alias("potential_price_change"),
    )


def position_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest BUY/SELL carried forward on the latest day, and the resulting book state."""
    return bt.roi_latest_day(tables.predictions(spark, root)).select(
        "product_id", "trade_id", "timestamp", "decision", "last_action", "state"
    )


def roi_backtest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Running return per product over the latest day (not stored)."""
    return bt.roi_latest_day(tables.predictions(spark, root)).select(
        "product_id", "trade_id", "timestamp", "roi", "decision", "potential_price_change"
    )


def roi_backtest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Backtest the latest day and replace the stored ROI table with the result."""
    store = store or storage.shared_store(spark, root)
    return sinks.replace_table(roi_backtest_rows(spark, root), f"{store}/roi")


def position_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every position the signals would have taken, bought at the ask and sold at the bid."""
    return bt.position_ledger(bt.roi_history(tables.predictions(spark, root)))


def roi_by_day(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day return and trade counts per product and day, each day evaluated alone."""
    return bt.daily_summary(bt.roi_each_day(tables.predictions(spark, root))).select(
        "product_id", "date", "rows", "buys", "sells", "final_roi", "final_state"
    )


def roi_full_history(spark: SparkSession, root: str) -> DataFrame:
    """Running return per product over all days, positions carried across days."""
    return bt.roi_history(tables.predictions(spark, root)).select(
        "product_id", "trade_id", "timestamp", "decision", "state", "potential_price_change", "roi"
    )


def prediction_auc_by_day(spark: SparkSession, root: str) -> DataFrame:
    """AUC of served probabilities against the realized next-tick direction per product and day."""
    return evaluation.auc_by_day(_predictions(spark, root))


# ---------------------------------------------------------------- dashboard

def panel_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean, highest and lowest served price per hour."""
    return dashboard.panel_price(_predictions(spark, root))


def panel_probability(spark: SparkSession, root: str) -> DataFrame:
    """Mean, highest and lowest model probability per hour."""
    return dashboard.panel_probability(_predictions(spark, root))


def panel_tick_count(spark: SparkSession, root: str) -> DataFrame:
    """Scored ticks per hour (NULL for an empty hour)."""
    return dashboard.panel_tick_count(_predictions(spark, root))


def panel_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Tick-weighted mean of each feature source's average sentiment per hour."""
    return dashboard.panel_sentiment(_predictions(spark, root))


def panel_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Highest best bid and lowest best ask per hour."""
    return dashboard.panel_quotes(_predictions(spark, root))


def panel_transaction_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct chain transactions per hour (NULL for an empty hour)."""
    return dashboard.panel_transaction_count(tables.transactions(spark, root))


def panel_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Per product and hour of the ROI table: highest, lowest and last potential price change."""
    return dashboard.panel_price_change(roi_backtest_rows(spark, root))


def panel_roi(spark: SparkSession, root: str) -> DataFrame:
    """Per product and hour of the ROI table: the last return on investment."""
    return dashboard.panel_roi(roi_backtest_rows(spark, root))


# ---------------------------------------------------------------- training and models

# Time range the momentum report is cut to (open bounds).
MOMENTUM_FROM = "2026-02-10T00:00:00Z"
MOMENTUM_TO = "2026-02-12T00:00:00Z"


def next_tick_label(spark: SparkSession, root: str) -> DataFrame:
    """Per tick, 1 if the same product's next tick has a strictly higher price; last ticks dropped."""
    ticks = norm.timed_ticks(tables.ticks(spark, root)).select(
        "product_id", "trade_id", "timestamp", F.coalesce("price", F.lit(0.0)).alias("price")
    )
    return training.label_next_rise(ticks)


def training_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Build the labelled training rows, store them as a catalog table and read them back."""
    store = store or storage.new_run_folder(spark, "training")
    path = f"{store}/warehouse"
    stored = training.write_training_table(spark, labelled_features(spark, root), path)
    _note(spark, root, "training", training.table_folder(path))
    return stored


def _inputs_digest(spark: SparkSession, root: str) -> str:
    """Changes with the path, size or modification time of any file of the training inputs."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in (tables.TICKS, tables.TRANSACTIONS, tables.NEWS, tables.LEXICON):
        path = jvm.org.apache.hadoop.fs.Path(tables.table_path(root, name))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            parts.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(parts)).encode()).hexdigest()[:16]


def _note(spark: SparkSession, root: str, kind: str, path: str) -> None:
    """Note in the shared store where the newest table or model built from the present inputs lies."""
    notes = f"{storage.shared_store(spark, root)}/{kind}-{_inputs_digest(spark, root)}"
    sinks.replace_table(spark.createDataFrame([(path,)], "path string"), notes)


def _noted(spark: SparkSession, root: str, kind: str) -> str | None:
    notes = sinks.read_replaced(spark, f"{storage.shared_store(spark, root)}/{kind}-{_inputs_digest(spark, root)}")
    path = notes.first()["path"] if notes is not None else None
    return path if path and sinks.path_exists(spark, path) else None


def stored_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The training table as stored last, in this or an earlier session; built now if the inputs have changed since."""
    path = _noted(spark, root, "training")
    return training.read_training_table(spark, path) if path else training_table(spark, root)


def training_data(spark: SparkSession, root: str) -> DataFrame:
    """The stored labelled training table: 28 features per tick plus the next-price label."""
    return training_table(spark, root)


def training_table_check(spark: SparkSession, root: str) -> DataFrame:
    """Row and NULL counts of every stored training column; fails when any NULL is found."""
    return training.null_check(stored_training_rows(spark, root))


def split_last_day(spark: SparkSession, root: str) -> DataFrame:
    """Each training row tagged train (earlier days) or test (the latest day)."""
    return training.split_dates(stored_training_rows(spark, root)).select(
        "product_id", "trade_id", "timestamp", "split"
    )


def rolling_label_mean(spark: SparkSession, root: str) -> DataFrame:
    """Share of up-moves over the last 10 and 1000 ticks of each product."""
    return training.rolling_label_mean(stored_training_rows(spark, root))


def momentum_indicator(spark: SparkSession, root: str) -> DataFrame:
    """2 x (10-tick up share) - 1 per tick, computed on whole series, then cut to a time range."""
    return training.momentum_indicator(stored_training_rows(spark, root), MOMENTUM_FROM, MOMENTUM_TO)


def _split(spark: SparkSession, root: str) -> models.Split:
    return models.split_last_day(stored_training_rows(spark, root))


def _metrics_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([values], schema=schema)


def model_training(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fit the logistic model on earlier days, score the latest day, save the model."""
    store = store or storage.new_run_folder(spark, "model")
    split = _split(spark, root)
    train_rows, test_rows = split.train.count(), split.test.count()
    train_auc = test_auc = None
    if train_rows:
        model = models.fit(models.logistic(), split.train)
        model.write().overwrite().save(f"{store}/model")
        _note(spark, root, "model", f"{store}/model")
        train_auc = models.auc(models.probability_scores(model, split.train), "probability")
        test_auc = models.auc(models.probability_scores(model, split.test), "probability")
    return _metrics_row(
        spark,
        {"train_rows": train_rows, "test_rows": test_rows, "train_auc": train_auc, "test_auc": test_auc},
        "train_rows bigint, test_rows bigint, train_auc double, test_auc double",
    )


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    """The shipped logistic regression fitted on earlier days, scoring the latest day."""
    return models.fit_and_score(models.logistic(), _split(spark, root))


def fit_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """A decision tree fitted on earlier days, scoring the latest day."""
    return models.fit_and_score(models.decision_tree(), _split(spark, root))


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees fitted on earlier days, scoring the latest day."""
    return models.fit_and_score(models.boosted_trees(), _split(spark, root))


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """A seeded random forest fitted on earlier days, scoring the latest day."""
    return models.fit_and_score(models.random_forest(), _split(spark, root))


def fit_svc(spark: SparkSession, root: str) -> DataFrame:
    """A linear support vector classifier fitted on earlier days; margins on the latest day."""
    return models.fit_and_score(models.linear_svc(), _split(spark, root), margin=True)


def saved_model(spark: SparkSession, root: str) -> str:
    """Where the model that ``model_training`` saved last lies; trains one if there is none for the present inputs."""
    path = _noted(spark, root, "model")
    if path is None:
        model_training(spark, root)
        path = _noted(spark, root, "model")
    if path is None:
        raise ValueError("no model: the training table has no day before its last")
    return path


def predict_batch(spark: SparkSession, root: str) -> DataFrame:
    """Score every training row with the saved logistic model."""
    return models.probability_scores(PipelineModel.load(saved_model(spark, root)), stored_training_rows(spark, root))


def model_roundtrip(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Save the fitted model, load it back and score the test rows with both."""
    store = store or storage.new_run_folder(spark, "model")
    split = _split(spark, root)
    fitted = models.fit(models.logistic(), split.train)
    fitted.write().overwrite().save(f"{store}/model")
    loaded = PipelineModel.load(f"{store}/model")
    keep = models.KEY
    before = models.probability_scores(fitted, split.test, keep).select(
        *keep, F.col("probability").alias("probability_before")
    )
    after = models.probability_scores(loaded, split.test, keep).select(
        *keep, F.col("probability").alias("probability_after")
    )
    return before.join(after, on=list(keep), how="inner")


def tune_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Penalty chosen on the last training day; validation and test AUC of the refit model."""
    split = _split(spark, root)
    penalty, validation, model = models.tune_logistic(split)
    test_auc = models.auc(models.probability_scores(model, split.test), "probability")
    return _metrics_row(
        spark,
        {"chosen_penalty": float(penalty), "validation_auc": validation, "test_auc": test_auc},
        "chosen_penalty double, validation_auc double, test_auc double",
    )


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Train and test AUC of every classifier family on the same last-day split."""
    split = _split(spark, root)
    rows = []
    for name, (make, margin) in models.FAMILIES.items():
        model = models.fit(make(), split.train)
        score = models.margin_scores if margin else models.probability_scores
        col = "margin" if margin else "probability"
        rows.append((name, models.auc(score(model, split.train), col), models.auc(score(model, split.test), col)))
        if name == "logistic":
            _, _, tuned = models.tune_logistic(split)
            rows.append((
                "tuned_logistic",
                models.auc(models.probability_scores(tuned, split.train), "probability"),
                models.auc(models.probability_scores(tuned, split.test), "probability"),
            ))
    return spark.createDataFrame(rows, "model string, train_auc double, test_auc double")


def walk_forward_backtest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The running return of trading every week on a model trained on the weeks before it."""
    store = store or storage.new_run_folder(spark, "walk_forward")
    rows = sinks.replace_table(walk_forward.labelled_weeks(batch_features(spark, root)), f"{store}/rows", ["week"])
    return walk_forward.running_returns(walk_forward.score_weeks(rows, f"{store}/scores"))


# ---------------------------------------------------------------- chain addresses

def wallet_flows(spark: SparkSession, root: str) -> DataFrame:
    """What each wallet, a group of addresses that spend together, spent and received."""
    return wallets.wallet_flows(tables.transactions(spark, root))


# ---------------------------------------------------------------- history and feed

def extend_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add the live feed to the stored tick and transaction histories; returns the ticks."""
    store = store or storage.shared_store(spark, root)
    records = tables.feed(spark, root)
    history.store_transactions(
        history.extended_transactions(tables.transactions(spark, root), records), f"{store}/{tables.TRANSACTIONS}")
    return history.store_ticks(history.extended_ticks(tables.ticks(spark, root), records), f"{store}/{tables.TICKS}")


# ---------------------------------------------------------------- feed checks

def feed_message_validation(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per topic: replays, malformed messages, missing event times and late deliveries.

    Malformed distinct records are written to a quarantine table with their
    topic, partition and offset.
    """
    store = store or storage.new_run_folder(spark, "feed_validation")
    raw = tables.feed(spark, root)
    totals = raw.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
    checked = live_feed.event_time(raw.dropDuplicates(list(live_feed.RECORD_KEY)))
    known = F.col("well_formed") & F.col("event_time").isNotNull()
    delay = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    checked.where(~F.col("well_formed")).select(
        "topic", "partition", "offset", "timestamp", live_feed.value_text().alias("value")
    ).write.mode("overwrite").parquet(f"{store}/quarantine")
    stats = checked.groupBy("topic").agg(
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(~F.col("well_formed")).alias("malformed"),
        F.count_if(F.col("well_formed") & F.col("event_time").isNull()).alias("no_event_time"),
        F.count_if(known & (delay > 60)).alias("late"),
        F.max(F.when(known, delay)).alias("max_delay_seconds"),
    )
    return totals.join(stats, on="topic", how="left").select(
        "topic",
        "records",
        "distinct_records",
        (F.col("records") - F.col("distinct_records")).alias("replayed"),
        "malformed",
        "no_event_time",
        "late",
        "max_delay_seconds",
    )


def labelled_features(spark: SparkSession, root: str) -> DataFrame:
    """The 28 features of every historical tick with its next-price label (not stored)."""
    return batch_features(spark, root, training.label_next_rise).select(*training.TRAINING_COLUMNS)
