"""How well served probabilities ranked the realized price direction.

AUC per (product, day) is the Mann-Whitney statistic: rows are reduced to
counts per distinct probability, and the negatives below each probability
come from a running sum bucketed on the probability, so no group is sorted
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.constants import DEFAULT_BUCKET_SECONDS
from marketlens.functions import sql_text as q
from marketlens.functions.parsing import epoch_second, utc_date
from marketlens.operators.series import next_in_series, running_sum, time_bucket

ORDER = ("timestamp", "trade_id")

# Probability buckets used to spread the ranking work of one group.
SCORE_BUCKETS = 1024


def realized_direction(predictions: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``realized`` = 1 if the product's next price is strictly higher; last rows dropped."""
    rows = predictions.withColumn("_bucket", time_bucket(epoch_second("timestamp"), bucket_seconds))
    nxt = next_in_series(rows, ["product_id"], list(ORDER), "_bucket", ["price"], prefix="_next_")
    return nxt.where(F.col("has_next")).select(
        *predictions.columns,
        F.when(F.col("_next_price") > F.col("price"), F.lit(1)).otherwise(F.lit(0)).alias("realized"),
    )


def grouped_auc(scored: DataFrame, keys, score: str, label: str) -> DataFrame:
    """Per group: rows, positives and AUC of ``score`` against a 0/1 ``label`` (ties count half)."""
    keys = list(keys)
    counts = scored.groupBy(*keys, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"),
    ).withColumn("_sb", F.floor(F.col(score) * F.lit(SCORE_BUCKETS)))
    ranked = running_sum(counts, keys, [score], "_sb", "_neg", "_neg_upto")
    below = F.col("_neg_upto") - F.col("_neg")
    agg = ranked.groupBy(*keys).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("rows"),
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("_negatives"),
        F.sum(F.col("_pos") * (below + F.col("_neg") * F.lit(0.5))).alias("_wins"),
    )
    return agg.select(
        *keys,
        "rows",
        "positives",
        F.when(
            (F.col("positives") > 0) & (F.col("_negatives") > 0),
            F.col("_wins") / (F.col("positives") * F.col("_negatives")),
        ).alias("auc"),
    )


def auc_by_day(predictions: DataFrame) -> DataFrame:
    realized = realized_direction(predictions).withColumn("date", utc_date("timestamp"))
    return grouped_auc(realized, ["product_id", "date"], "probability", "realized")


# DuckDB statement of the per-day AUC over views named like the tables.

PREDICTION_AUC_BY_DAY_SQL = f"""
WITH r AS (
  SELECT product_id, probability, {q.utc_date('timestamp')} AS date,
         CASE WHEN lead(price) OVER w > price THEN 1 ELSE 0 END AS realized, lead(1) OVER w AS has_next
  FROM (SELECT DISTINCT * FROM served_predictions)
  WINDOW w AS (PARTITION BY product_id ORDER BY timestamp, trade_id)
), c AS (
  SELECT product_id, date, probability,
         count(*) FILTER (WHERE realized = 1) AS pos, count(*) FILTER (WHERE realized = 0) AS neg
  FROM r WHERE has_next IS NOT NULL GROUP BY ALL
), w AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY product_id, date ORDER BY probability
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM c
)
SELECT product_id, date, CAST(sum(pos + neg) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM w GROUP BY product_id, date
"""
