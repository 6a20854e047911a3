"""Lexicon sentiment scoring and per-source statistics as Spark jobs.

A headline's score follows the rules of Hutto and Gilbert's lexicon
scorer (ICWSM 2014) that the shipped word list supports: each word token
contributes its valence; a booster just before it adds its own valence in
the word's direction; a negation among the three tokens before it flips
and damps the contribution. The sum ``x`` is normalised to
``x / sqrt(x^2 + alpha)``.

The work is distributed: headlines are tokenised with built-in regular
expressions, tokens are exploded with their positions, looked up in the
lexicon by a size-checked broadcast join, and the context of each token is
read with ``lag`` over a window partitioned by headline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.constants import (
    FEATURE_SOURCES,
    NEGATION_SCALAR,
    SENTIMENT_ALPHA,
    SENTIMENT_COLUMNS,
    SENTIMENT_STATS,
)
from marketlens.functions import sql_text as q
from marketlens.functions.text import blank_text, standardize_source, tokens
from marketlens.operators.joins import lookup_join

STAT_COLUMNS = tuple(f"{stat}_sentiment" for stat in SENTIMENT_STATS)


def score_texts(
    texts: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str],
    text_col: str,
    out: str = "score",
    alpha: float = SENTIMENT_ALPHA,
    negation_scalar: float = NEGATION_SCALAR,
) -> DataFrame:
    """Score each row of ``texts`` (unique on ``keys``) into ``out`` in [-1, 1].

    Rows whose text has no word token score 0.
    """
    keys = list(keys)
    exploded = texts.select(
        *keys, F.posexplode_outer(tokens(text_col)).alias("_pos", "_token")
    )
    entries = lexicon.select(
        F.col("token").alias("_token"),
        F.col("valence").alias("_valence"),
        F.col("kind").alias("_kind"),
    )
    looked_up = lookup_join(exploded, entries, "_token")
    w = Window.partitionBy(*keys).orderBy("_pos")
    kind = F.col("_kind")
    valence = F.col("_valence")
    before = [F.lag("_kind", k).over(w) for k in (1, 2, 3)]
    boosted = valence + F.when(
        F.lag("_kind", 1).over(w) == "booster",
        F.lag("_valence", 1).over(w) * F.signum(valence),
    ).otherwise(F.lit(0.0))
    negated = F.greatest(*[F.coalesce(b == "negation", F.lit(False)) for b in before])
    contribution = F.when(kind == "word", F.when(negated, boosted * F.lit(negation_scalar)).otherwise(boosted))
    x = F.coalesce(F.sum("_c"), F.lit(0.0))
    return (
        looked_up.select(*keys, contribution.alias("_c"))
        .groupBy(*keys)
        .agg((x / F.sqrt(x * x + F.lit(alpha))).alias(out))
    )


def score_headlines(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One score per distinct (version, source, headline) with a non-blank headline."""
    keyed = (
        news.where(~blank_text("headline"))
        .select("version", "source", "headline")
        .distinct()
    )
    return score_texts(keyed, lexicon, ["version", "source", "headline"], "headline")


def sentiment_stats(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean, sample deviation (NULL for one value), maximum and minimum score per group."""
    return scored.groupBy(*keys).agg(
        F.avg("score").alias("avg_sentiment"),
        F.stddev_samp("score").alias("std_sentiment"),
        F.max("score").alias("max_sentiment"),
        F.min("score").alias("min_sentiment"),
    )


def sentiment_history(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Statistics per snapshot and standardized source (all sources)."""
    scored = score_headlines(news, lexicon).select(
        F.timestamp_seconds("version").alias("timestamp"),
        standardize_source("source").alias("source"),
        "score",
    )
    return sentiment_stats(scored, ["timestamp", "source"])


def pivot_stats(stats: DataFrame, keys: Sequence[str], sources: Sequence[str] = FEATURE_SOURCES) -> DataFrame:
    """One row per key with ``<source>_<stat>_sentiment`` columns.

    Sources not listed are ignored; a missing source or NULL statistic is
    0.0. With no keys the result is exactly one row, even for empty input.
    """
    cols = []
    for source in sources:
        for stat in SENTIMENT_STATS:
            picked = F.max(F.when(F.col("source") == source, F.col(f"{stat}_sentiment")))
            cols.append(F.coalesce(picked, F.lit(0.0)).alias(f"{source}_{stat}_sentiment"))
    grouped = stats.groupBy(*keys) if keys else stats.groupBy()
    out = grouped.agg(*cols)
    return out.select(*keys, *SENTIMENT_COLUMNS)


def pivot_sentiment(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per snapshot time with the twelve feature columns."""
    return pivot_stats(sentiment_history(news, lexicon), ["timestamp"])


def latest_snapshot(news: DataFrame) -> DataFrame:
    """Every row of the greatest version overall (not per source)."""
    newest = news.agg(F.max("version").alias("version"))
    return news.join(F.broadcast(newest), on="version", how="left_semi")


def current_sentiment(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Statistics per standardized source over the newest snapshot."""
    newest = latest_snapshot(news).distinct()
    scored = score_headlines(newest, lexicon).select(
        standardize_source("source").alias("source"), "score"
    )
    return sentiment_stats(scored, ["source"])


def sentiment_bands(pivoted: DataFrame, sources: Sequence[str] = FEATURE_SOURCES) -> DataFrame:
    """Per snapshot and feature source: mean and a one-deviation band."""
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(source).alias("source"),
                    F.col(f"{source}_avg_sentiment").alias("mean"),
                    F.col(f"{source}_std_sentiment").alias("std"),
                )
                for source in sources
            ]
        )
    )
    return pivoted.select("timestamp", rows.alias("r")).select(
        "timestamp",
        F.col("r.source").alias("source"),
        F.col("r.mean").alias("mean"),
        (F.col("r.mean") - F.col("r.std")).alias("lower"),
        (F.col("r.mean") + F.col("r.std")).alias("upper"),
    )


# DuckDB statements of the sentiment results over views named like the tables.

SCORE_HEADLINES_SQL = q.SCORED_HEADLINES

SENTIMENT_HISTORY_SQL = q.SENTIMENT_HISTORY

PIVOT_SENTIMENT_SQL = q.PIVOT_SENTIMENT

LATEST_NEWS_SNAPSHOT_SQL = f"""
SELECT summary, headline, version, source, {q.seconds_to_ts('version')} AS timestamp
FROM news_headlines WHERE version = (SELECT max(version) FROM news_headlines)
"""

STAMP_NEWS_SQL = f"""
SELECT summary, headline, version, source, {q.seconds_to_ts('version')} AS timestamp FROM news_headlines
"""

_NEWEST_SCORED = q.scored_headlines("version = (SELECT max(version) FROM news_headlines)")

REFRESH_SENTIMENT_SQL = f"""
SELECT {q.STANDARD_SOURCE} AS source, avg(score) AS avg_sentiment, stddev_samp(score) AS std_sentiment,
       max(score) AS max_sentiment, min(score) AS min_sentiment
FROM ({_NEWEST_SCORED}) GROUP BY ALL
"""

PIVOT_CURRENT_SENTIMENT_SQL = f"""
SELECT {q.pivot_columns()} FROM ({REFRESH_SENTIMENT_SQL})
"""

SENTIMENT_BANDS_SQL = "\nUNION ALL\n".join(
    f"SELECT timestamp, '{s}' AS source, {s}_avg_sentiment AS mean, "
    f"{s}_avg_sentiment - {s}_std_sentiment AS lower, {s}_avg_sentiment + {s}_std_sentiment AS upper "
    f"FROM ({q.PIVOT_SENTIMENT})"
    for s in FEATURE_SOURCES
)

NEWS_SOURCE_SPELLINGS_SQL = f"""
SELECT source, {q.STANDARD_SOURCE} AS standardized,
       {q.STANDARD_SOURCE} IN ('coindesk', 'cointelegraph', 'cryptocurrency_news') AS used,
       count(*) AS rows, count(DISTINCT version) AS versions
FROM news_headlines GROUP BY source
"""
