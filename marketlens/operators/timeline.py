"""Event timelines: merging tagged event frames and cutting them to a time range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_events(*frames: DataFrame) -> DataFrame:
    """Union-all by column name; columns missing from a frame are NULL there.

    Works the same for batch and streaming frames.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def time_range(ts: Column | str, lo, hi, inclusive: bool) -> Column:
    """``lo < ts < hi`` (open) or ``lo <= ts <= hi`` (closed); bounds are instants or columns."""
    t = F.col(ts) if isinstance(ts, str) else ts
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return t.between(lo_c, hi_c) if inclusive else (t > lo_c) & (t < hi_c)
