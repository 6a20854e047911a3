"""Backward as-of join on epoch seconds.

Points and snapshot times are merged into one timeline per time bucket;
each point takes the latest snapshot before it, falling back to earlier
buckets through a one-row-per-bucket summary (see ``series.carry_forward``).
No cross join and no range join: the work is one shuffle by bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.series import carry_forward, time_bucket


def asof_backward(
    points: DataFrame,
    snapshots: DataFrame,
    point_sec: str,
    snapshot_sec: str,
    out: str = "match_sec",
    keys: Sequence[str] = (),
    strict: bool = True,
    bucket_seconds: int = 86400,
) -> DataFrame:
    """For each distinct point, the greatest snapshot second before it.

    With ``strict`` a snapshot in the point's own second does not count.
    Returns ``keys + [point_sec, out]``; ``out`` is NULL when no snapshot
    qualifies. There is no age limit.
    """
    keys = list(keys)
    point_kind, snapshot_kind = (0, 1) if strict else (1, 0)
    asked = points.select(
        *keys,
        F.col(point_sec).cast("long").alias("_sec"),
        F.lit(point_kind).alias("_kind"),
        F.lit(None).cast("long").alias("_snap"),
    ).distinct()
    known = snapshots.select(
        *keys,
        F.col(snapshot_sec).cast("long").alias("_sec"),
        F.lit(snapshot_kind).alias("_kind"),
        F.col(snapshot_sec).cast("long").alias("_snap"),
    ).where(F.col("_sec").isNotNull())
    timeline = asked.unionByName(known).withColumn(
        "_bucket", time_bucket("_sec", bucket_seconds)
    )
    carried = carry_forward(timeline, keys, ["_sec", "_kind"], "_bucket", "_snap", out)
    return carried.where(F.col("_kind") == point_kind).select(
        *keys, F.col("_sec").alias(point_sec), out
    )
