"""Sliding event-time windows with a one-second slide.

A row at instant ``t`` belongs to the windows ``[w, w + N)`` with ``w``
a whole second in ``(t - N, t]``. Rows are expanded into those windows
explicitly so that all horizons share one aggregation (and one state
store). Windows are never closed: a late row counts in its windows whenever
it arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.constants import HORIZONS


def expand_windows(df: DataFrame, ts_col: str = "timestamp", horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Add ``horizon`` and ``window_start``: one row per window containing the row's instant."""
    s = F.unix_seconds(F.col(ts_col))

    def tagged(n: int):
        return lambda w: F.struct(F.lit(n).alias("horizon"), w.alias("w"))

    per_horizon = [F.transform(F.sequence(s - F.lit(n - 1), s), tagged(n)) for n in horizons]
    return (
        df.select("*", F.explode(F.flatten(F.array(*per_horizon))).alias("_win"))
        .withColumn("horizon", F.col("_win.horizon"))
        .withColumn("window_start", F.timestamp_seconds(F.col("_win.w")))
        .drop("_win")
    )


def with_window_end(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "window_end", F.timestamp_seconds(F.unix_seconds("window_start") + F.col("horizon").cast("long"))
    )
