"""Labelled training table: features plus whether the market's next price rises.

Within each market, ticks are ordered by (timestamp, trade_id); the label
compares the next tick's price with this one (Spark's ordering puts NaN
above every number and equal to NaN). The next tick is found per time
bucket with a bucket-edge summary, so a busy market is spread over many
tasks. Each market's last tick has no label and is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.constants import DEFAULT_BUCKET_SECONDS, FEATURE_COLUMNS
from marketlens.functions import sql_text as q
from marketlens.functions.parsing import epoch_second, iso_utc_timestamp, utc_date
from marketlens.operators.quality import null_profile
from marketlens.operators.series import next_in_series, running_sum, row_positions, time_bucket
from marketlens.operators.timeline import time_range
from marketlens.plans.features import BATCH_FEATURES_SQL

ORDER = ("timestamp", "trade_id")
TRAINING_COLUMNS = ("product_id", "trade_id", "timestamp", "event", *FEATURE_COLUMNS, "target")
DEFAULT_TRAINING_TABLE = "training_data.full_training_dataset"


def with_bucket(df: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return df.withColumn("_bucket", time_bucket(epoch_second("timestamp"), bucket_seconds))


def label_next_rise(df: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, next_price: str | None = None) -> DataFrame:
    """Add ``target`` (1 if the market's next price is strictly higher) and drop last ticks.

    ``df`` carries ``product_id``, ``trade_id``, ``timestamp`` and a
    non-NULL ``price``; a time bucket ``_bucket`` that it has already is
    used. The next price itself is kept under the name ``next_price``, if
    given.
    """
    bucketed = df if "_bucket" in df.columns else with_bucket(df, bucket_seconds)
    nxt = next_in_series(bucketed, ["product_id"], list(ORDER), "_bucket", ["price"], prefix="_next_")
    target = F.when(F.col("_next_price") > F.col("price"), F.lit(1)).otherwise(F.lit(0))
    kept = [F.col("_next_price").alias(next_price)] if next_price else []
    return nxt.where(F.col("has_next")).select(*df.columns, target.cast("int").alias("target"), *kept)


def write_training_table(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    table: str = DEFAULT_TRAINING_TABLE,
) -> DataFrame:
    """Create the schema if absent, replace the table at ``path`` and read it back."""
    schema = table.split(".")[0] if "." in table else None
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{path.rstrip('/')}/{schema}.db'")
    rows.write.mode("overwrite").option("path", table_folder(path, table)).saveAsTable(table)
    return spark.read.table(table)


def table_folder(path: str, table: str = DEFAULT_TRAINING_TABLE) -> str:
    return f"{path.rstrip('/')}/{table.replace('.', '/')}"


def null_check(stored: DataFrame) -> DataFrame:
    """Row and NULL counts of every training column; raises when any column has a NULL.

    NaN is not NULL. The report is one aggregate row, unpivoted.
    """
    report = null_profile(stored, [c for c in TRAINING_COLUMNS if c in stored.columns])
    failed = [r["column_name"] for r in report.where(F.col("nulls") > 0).select("column_name").collect()]
    if failed:
        raise ValueError(f"training table has NULL values in: {', '.join(failed)}")
    return report


def read_training_table(spark: SparkSession, name: str = DEFAULT_TRAINING_TABLE) -> DataFrame:
    """Read a stored training table by catalog name, or by path when ``name`` contains a '/'."""
    if "/" in name:
        return spark.read.parquet(name)
    return spark.read.table(name)


def split_dates(training: DataFrame) -> DataFrame:
    """Tag each row ``train`` (earlier days) or ``test`` (the latest UTC date)."""
    dated = training.withColumn("_date", utc_date("timestamp"))
    last = dated.agg(F.max("_date").alias("_date")).withColumn("_is_last", F.lit(True))
    return (
        dated.join(F.broadcast(last), on="_date", how="left")
        .withColumn("split", F.when(F.col("_is_last"), F.lit("test")).otherwise(F.lit("train")))
        .drop("_is_last", "_date")
    )


def rolling_label_mean(training: DataFrame, windows=(10, 1000), bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Mean target over each row and the n-1 rows before it, per market.

    Rows at positions 1..n are dropped. Positions and running label counts
    come from bucketed prefix sums; the count n rows back is fetched by an
    equi-join on (market, position - n), so every value is exact.
    """
    base = with_bucket(training.select("product_id", "trade_id", "timestamp", "target"), bucket_seconds)
    numbered = row_positions(base, ["product_id"], list(ORDER), "_bucket", "position")
    counted = running_sum(
        numbered.withColumn("_t", F.col("target").cast("long")), ["product_id"], list(ORDER), "_bucket", "_t", "ups"
    ).select("product_id", "trade_id", "timestamp", "position", "ups")
    out = None
    for n in windows:
        earlier = counted.select(
            "product_id",
            (F.col("position") + F.lit(n)).alias("position"),
            F.col("ups").alias("_ups_before"),
        )
        part = counted.where(F.col("position") > n).join(earlier, on=["product_id", "position"], how="inner").select(
            "product_id",
            "trade_id",
            F.lit(n).cast("int").alias("n"),
            "timestamp",
            ((F.col("ups") - F.col("_ups_before")) / F.lit(float(n))).alias("label_mean"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def momentum_indicator(training: DataFrame, lo: str, hi: str, n: int = 10, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """2 x (n-tick up share) - 1, computed over whole series, then cut to lo < timestamp < hi."""
    means = rolling_label_mean(training, windows=(n,), bucket_seconds=bucket_seconds)
    lo_ts = iso_utc_timestamp(F.lit(lo))
    hi_ts = iso_utc_timestamp(F.lit(hi))
    return means.where(time_range("timestamp", lo_ts, hi_ts, inclusive=False)).select(
        "product_id", "trade_id", "timestamp", (F.col("label_mean") * 2 - 1).alias("momentum")
    )


# DuckDB statements of the labelled results over views named like the tables.

_ORDER = "PARTITION BY product_id ORDER BY timestamp, trade_id"

NEXT_TICK_LABEL_SQL = f"""
SELECT product_id, trade_id, timestamp, price, target FROM (
  SELECT product_id, trade_id, timestamp, coalesce(price, 0.0) AS price,
         CASE WHEN lead(coalesce(price, 0.0)) OVER w > coalesce(price, 0.0) THEN 1 ELSE 0 END AS target,
         lead(1) OVER w AS has_next
  FROM ({q.TIMED_TICKS}) WINDOW w AS ({_ORDER})
) WHERE has_next IS NOT NULL
"""

TRAINING_DATA_SQL = f"""
SELECT {", ".join(TRAINING_COLUMNS)} FROM (
  SELECT *, CAST(CASE WHEN lead(price) OVER w > price THEN 1 ELSE 0 END AS INTEGER) AS target,
         lead(1) OVER w AS has_next
  FROM ({BATCH_FEATURES_SQL}) WINDOW w AS ({_ORDER})
) WHERE has_next IS NOT NULL
"""

SPLIT_LAST_DAY_SQL = f"""
SELECT product_id, trade_id, timestamp,
       CASE WHEN CAST(timestamp AS DATE) = max(CAST(timestamp AS DATE)) OVER () THEN 'test' ELSE 'train' END AS split
FROM ({TRAINING_DATA_SQL})
"""

ROLLING_LABEL_MEAN_SQL = f"""
WITH r AS (SELECT *, row_number() OVER ({_ORDER}) AS rn FROM ({TRAINING_DATA_SQL}))
SELECT product_id, trade_id, 10 AS n, timestamp, m AS label_mean FROM (
  SELECT *, avg(target) OVER (PARTITION BY product_id ORDER BY rn ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS m FROM r
) WHERE rn > 10
UNION ALL
SELECT product_id, trade_id, 1000 AS n, timestamp, m AS label_mean FROM (
  SELECT *, avg(target) OVER (PARTITION BY product_id ORDER BY rn ROWS BETWEEN 999 PRECEDING AND CURRENT ROW) AS m FROM r
) WHERE rn > 1000
"""

MOMENTUM_INDICATOR_SQL = f"""
SELECT product_id, trade_id, timestamp, 2 * label_mean - 1 AS momentum
FROM ({ROLLING_LABEL_MEAN_SQL})
WHERE n = 10 AND timestamp > TIMESTAMP '2026-02-10 00:00:00' AND timestamp < TIMESTAMP '2026-02-12 00:00:00'
"""

TRAINING_TABLE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, count({c}) AS non_nulls "
    f"FROM ({TRAINING_DATA_SQL})"
    for c in TRAINING_COLUMNS
)
