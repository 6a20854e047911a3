"""DuckDB SQL fragments that state the typing rules of the landed tables.

The DuckDB statements kept beside the jobs are written over
views named like the tables; these fragments spell out the shared typing
(quote text to double, ISO time to instant, distinct ticks) once.
"""

from marketlens.constants import FEATURE_SOURCES, QUOTE_FIELDS, SENTIMENT_STATS

NUMBER_TEXT = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def quote_double(col: str) -> str:
    return (
        f"CASE WHEN {col} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match({col}, '{NUMBER_TEXT}') THEN TRY_CAST({col} AS DOUBLE) END"
    )


def iso_utc(col: str) -> str:
    return f"try_strptime({col}, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])"


def utc_date(col: str) -> str:
    """UTC date of an instant column (TIMESTAMP or TIMESTAMPTZ)."""
    return f"CAST(make_timestamp(CAST(epoch_us({col}) AS BIGINT)) AS DATE)"


def epoch_second(col: str) -> str:
    return f"CAST(floor(epoch_us({col}) / 1000000) AS BIGINT)"


def seconds_to_ts(col: str) -> str:
    return f"make_timestamp(CAST({col} AS BIGINT) * 1000000)"


QUOTE_SELECT = ", ".join(f"{quote_double(c)} AS {c}" for c in QUOTE_FIELDS)

# Every tick row typed (repeats kept).
TYPED_TICKS = f"""
SELECT type, sequence, product_id, {QUOTE_SELECT}, side, time, trade_id,
       {iso_utc('time')} AS timestamp, 'ticker' AS event
FROM ticker_messages
"""

# One typed row per (product_id, trade_id) with an event time, plus its epoch second s.
TIMED_TICKS = f"""
SELECT *, {epoch_second('timestamp')} AS s
FROM (SELECT DISTINCT * FROM ({TYPED_TICKS}))
WHERE timestamp IS NOT NULL
"""

# Distinct transactions with an event second.
TX_SECONDS = """
SELECT DISTINCT x.hash AS hash, x.time AS s
FROM chain_transactions
WHERE x IS NOT NULL AND x.hash IS NOT NULL AND x.time IS NOT NULL
"""

_SCORED_HEADLINES = r"""
WITH h AS (
  SELECT DISTINCT version, source, headline FROM news_headlines
  WHERE headline IS NOT NULL AND NOT regexp_full_match(headline, '[\s\p{Z}\x0B]*') AND (NEWS_FILTER)
), tok AS (
  SELECT version, source, headline, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS pos
  FROM (SELECT *, regexp_extract_all(lower(headline), '[\p{L}\p{N}'']+') AS toks FROM h)
), lx AS (
  SELECT tok.*, l.valence, l.kind FROM tok LEFT JOIN sentiment_lexicon l ON l.token = tok.token
), ctx AS (
  SELECT *, lag(kind, 1) OVER w AS k1, lag(kind, 2) OVER w AS k2, lag(kind, 3) OVER w AS k3,
         lag(valence, 1) OVER w AS v1
  FROM lx WINDOW w AS (PARTITION BY version, source, headline ORDER BY pos)
), c AS (
  SELECT version, source, headline,
    CASE WHEN kind = 'word' THEN
      (valence + CASE WHEN k1 = 'booster' THEN v1 * sign(valence) ELSE 0 END)
      * CASE WHEN k1 = 'negation' OR k2 = 'negation' OR k3 = 'negation' THEN -0.74 ELSE 1 END
    END AS contrib
  FROM ctx
), x AS (
  SELECT version, source, headline, coalesce(sum(contrib), 0) AS x FROM c GROUP BY ALL
)
SELECT h.version, h.source, h.headline, coalesce(x.x, 0) / sqrt(coalesce(x.x, 0) * coalesce(x.x, 0) + 15) AS score
FROM h LEFT JOIN x USING (version, source, headline)
"""


def scored_headlines(news_filter: str = "TRUE") -> str:
    """One row per (version, source, headline) with a sentiment score, over filtered news rows."""
    return _SCORED_HEADLINES.replace("NEWS_FILTER", news_filter)


SCORED_HEADLINES = scored_headlines()

STANDARD_SOURCE = r"lower(regexp_replace(source, '\s+', '_', 'g'))"

# Statistics per (snapshot time, standardized source).
SENTIMENT_HISTORY = f"""
SELECT {seconds_to_ts('version')} AS timestamp, {STANDARD_SOURCE} AS source,
       avg(score) AS avg_sentiment, stddev_samp(score) AS std_sentiment,
       max(score) AS max_sentiment, min(score) AS min_sentiment
FROM ({SCORED_HEADLINES})
GROUP BY ALL
"""


def pivot_columns(stats_alias: str = "") -> str:
    cols = []
    for source in FEATURE_SOURCES:
        for stat in SENTIMENT_STATS:
            cols.append(
                f"coalesce(max({stat}_sentiment) FILTER (WHERE source = '{source}'), 0.0) "
                f"AS {source}_{stat}_sentiment"
            )
    return ", ".join(cols)


# One row per snapshot time with the twelve feature columns.
PIVOT_SENTIMENT = f"""
SELECT timestamp, {pivot_columns()} FROM ({SENTIMENT_HISTORY}) GROUP BY timestamp
"""

SENTIMENT_COLUMN_LIST = ", ".join(f"{s}_{t}_sentiment" for s in FEATURE_SOURCES for t in SENTIMENT_STATS)
