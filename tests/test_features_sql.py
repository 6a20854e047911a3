"""Features, sentiment and labels against their DuckDB statements."""

import pytest

from marketlens import jobs
from marketlens.operators import sentiment
from marketlens.plans import features, training
from tests.compare import assert_same
from tests.conftest import data_root, duck

TICK_KEY = ["product_id", "trade_id"]

CASES = [
    ("score_headlines", sentiment.SCORE_HEADLINES_SQL, ["version", "source", "headline"]),
    ("sentiment_history", sentiment.SENTIMENT_HISTORY_SQL, ["timestamp", "source"]),
    ("pivot_sentiment", sentiment.PIVOT_SENTIMENT_SQL, ["timestamp"]),
    ("latest_news_snapshot", sentiment.LATEST_NEWS_SNAPSHOT_SQL, None),
    ("stamp_news", sentiment.STAMP_NEWS_SQL, None),
    ("refresh_sentiment_stats", sentiment.REFRESH_SENTIMENT_SQL, ["source"]),
    ("pivot_current_sentiment", sentiment.PIVOT_CURRENT_SENTIMENT_SQL, None),
    ("sentiment_bands", sentiment.SENTIMENT_BANDS_SQL, ["timestamp", "source"]),
    ("news_source_spellings", sentiment.NEWS_SOURCE_SPELLINGS_SQL, ["source"]),
    ("trailing_avg_price", features.TRAILING_AVG_PRICE_SQL, TICK_KEY),
    ("trailing_transaction_count", features.TRAILING_TRANSACTION_COUNT_SQL, TICK_KEY),
    ("asof_sentiment", features.ASOF_SENTIMENT_SQL, TICK_KEY),
    ("batch_features", features.BATCH_FEATURES_SQL, TICK_KEY),
    ("next_tick_label", training.NEXT_TICK_LABEL_SQL, TICK_KEY),
    ("labelled_features", training.TRAINING_DATA_SQL, TICK_KEY),
    ("split_last_day", training.SPLIT_LAST_DAY_SQL, TICK_KEY),
    ("rolling_label_mean", training.ROLLING_LABEL_MEAN_SQL, TICK_KEY + ["n"]),
    ("momentum_indicator", training.MOMENTUM_INDICATOR_SQL, TICK_KEY),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, sql, key):
    root = data_root(scale)
    assert_same(getattr(jobs, name)(spark, root), duck(root), sql, key)
