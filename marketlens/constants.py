"""Names and parameters shared by the jobs.

The feature order is the model's vector order and must not change once a
model has been saved.
"""

# Quote fields of a ticker message that arrive as decimal text.
QUOTE_FIELDS = (
    "price", "open_24h", "volume_24h", "low_24h", "high_24h", "volume_30d",
    "best_bid", "best_bid_size", "best_ask", "best_ask_size", "last_size",
)

# The ten quote fields that are model features (all but last_size).
FEATURE_QUOTES = QUOTE_FIELDS[:10]

# Trailing horizons in seconds for price means and transaction counts.
HORIZONS = (15, 30, 60)

# News sources the features use, as standardized names, and the statistics kept per source.
FEATURE_SOURCES = ("coindesk", "cointelegraph", "cryptocurrency_news")
SENTIMENT_STATS = ("avg", "std", "max", "min")

SENTIMENT_COLUMNS = tuple(
    f"{source}_{stat}_sentiment" for source in FEATURE_SOURCES for stat in SENTIMENT_STATS
)
AVG_PRICE_COLUMNS = tuple(f"avg_price_last_{n}s" for n in HORIZONS)
TX_COUNT_COLUMNS = tuple(f"transaction_count_last_{n}s" for n in HORIZONS)

# The 28 model features in vector order.
FEATURE_COLUMNS = FEATURE_QUOTES + AVG_PRICE_COLUMNS + TX_COUNT_COLUMNS + SENTIMENT_COLUMNS

# Event tags of the merged timeline.
TICK_EVENT = "ticker"
TRANSACTION_EVENT = "transaction"

# Feed topics.
TICK_TOPIC = "exchange-ticker"
TRANSACTION_TOPIC = "blockchain"

# Sentiment normalisation constant and negation factor of the lexicon scorer
# (Hutto and Gilbert, ICWSM 2014).
SENTIMENT_ALPHA = 15.0
NEGATION_SCALAR = -0.74

# Width of the time buckets that ordered series work is split into, in seconds.
# A window partition then holds at most one minute of one market, however hot
# the market; the per-bucket summaries hold one row per market and minute.
DEFAULT_BUCKET_SECONDS = 60

# Width of the buckets that trailing features are computed in, in seconds. A bucket
# also needs the last minute before it, so short ones would hold most ticks twice.
FEATURE_BUCKET_SECONDS = 900
