"""Gap-filled time histograms for dashboard panels.

Rows are grouped into ``[k*interval, (k+1)*interval)`` epoch-second
buckets; a spine from each series' first to last bucket is generated with
``sequence`` and left-joined to the aggregates, so empty buckets are
present with NULL aggregates (counts included). The spine comes from the
aggregated table, whose size is bounded by the time span over the interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_histogram(
    df: DataFrame,
    ts_col: str,
    interval_seconds: int,
    aggs: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate per bucket with empty buckets filled; adds ``bucket_start``."""
    keys = list(keys)
    k = F.floor(F.unix_seconds(F.col(ts_col)) / F.lit(interval_seconds))
    bucketed = df.where(F.col(ts_col).isNotNull()).withColumn("_k", k)
    agg = bucketed.groupBy(*keys, "_k").agg(*aggs)
    extent = agg.groupBy(*keys).agg(F.min("_k").alias("_lo"), F.max("_k").alias("_hi"))
    spine = extent.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("_k"))
    value_cols = [c for c in agg.columns if c not in (*keys, "_k")]
    return spine.join(agg, on=[*keys, "_k"], how="left").select(
        *keys,
        F.timestamp_seconds(F.col("_k") * F.lit(interval_seconds)).alias("bucket_start"),
        *value_cols,
    )


def latest_value(value: str, order: Sequence[str]) -> Column:
    """Aggregate: ``value`` on the latest row by ``order`` among rows where it is not NULL."""
    v = F.col(value)
    return F.max_by(v, F.when(v.isNotNull(), F.struct(*order)))
