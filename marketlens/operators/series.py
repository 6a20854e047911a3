"""Ordered work on long time series without a single-partition window.

A market's ticks form one ordered series, and one market may hold a large
share of all rows, so a window partitioned by market alone would put that
market in one task. Every operator here partitions by the series keys
*and* a time bucket instead, and repairs the bucket edges with a small
per-bucket summary:

* trailing sums - events are pre-aggregated per second and copied into
  the (at most two) buckets whose points can see them;
* trailing means - rows are copied into the next bucket if it can see them;
* next value - a bucket's last row takes the head of the next bucket;
* carry forward - a bucket falls back to the last value of earlier buckets;
* running sum - a bucket adds the total of earlier buckets.

Only the per-bucket summaries (one row per series and bucket) pass through
a window partitioned by series key alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding


def time_bucket(seconds: Column | str, width: int) -> Column:
    """Bucket number of an epoch second for buckets of ``width`` seconds."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.floor(s / F.lit(width))


def trailing_sums(
    points: DataFrame | None,
    events: DataFrame,
    keys: Sequence[str],
    sec: str,
    values: Sequence[str],
    horizons: Sequence[int],
    bucket_seconds: int,
) -> DataFrame:
    """Sum event values over the seconds ``[s - N, s - 1]`` before each point.

    ``events`` holds ``keys + [sec] + values`` pre-aggregated per second;
    ``points`` holds distinct ``keys + [sec]`` rows, or is None when the
    points are the event seconds themselves (then each event row serves as
    its own point, with no second pass over the events). The result has
    one row per point with a column ``<value>_<N>`` per value and horizon:
    the sum over the frame, NULL when no event falls in it. The point's own
    second is excluded.
    """
    keys = list(keys)
    longest = max(horizons)
    width = max(bucket_seconds, longest)
    s = F.col(sec).cast("long")
    if points is None:
        # Each row goes to its home bucket (as a point and as an event) and to the later
        # buckets whose points can still see it.
        timeline = events.select(
            *keys,
            s.alias(sec),
            *[F.col(v) for v in values],
            F.explode(F.sequence(time_bucket(s, width), time_bucket(s + F.lit(longest), width))).alias("_bucket"),
        ).withColumn("_point", F.col("_bucket") == time_bucket(sec, width))
    else:
        value_types = {f.name: f.dataType for f in events.schema.fields if f.name in values}
        copied = events.select(
            *keys,
            s.alias(sec),
            *[F.col(v) for v in values],
            F.explode(
                F.sequence(time_bucket(s + F.lit(1), width), time_bucket(s + F.lit(longest), width))
            ).alias("_bucket"),
            F.lit(False).alias("_point"),
        )
        asked = points.select(
            *keys,
            s.alias(sec),
            *[F.lit(None).cast(value_types[v]).alias(v) for v in values],
            time_bucket(s, width).alias("_bucket"),
            F.lit(True).alias("_point"),
        )
        timeline = copied.unionByName(asked)
    w = Window.partitionBy(*keys, "_bucket").orderBy(sec)
    sums = [
        F.sum(v).over(w.rangeBetween(-n, -1)).alias(f"{v}_{n}")
        for v in values
        for n in horizons
    ]
    return timeline.select(*keys, sec, "_point", *sums).where(F.col("_point")).drop("_point")


def trailing_means(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sec: str,
    value: str,
    horizons: dict[str, int],
    bucket: str,
    bucket_seconds: int,
) -> DataFrame:
    """Add to each row the mean ``value`` of its series over the seconds ``[s - N, s - 1]``.

    ``horizons`` maps each new column to its N; ``order`` orders the rows
    of one second. A mean is NULL when no non-NULL value falls in its frame. The row's time bucket is kept as
    ``bucket``: the result is already partitioned by ``keys`` and it, so
    further windows over them move no rows.
    """
    keys = list(keys)
    longest = max(horizons.values())
    width = max(bucket_seconds, longest)
    s = F.col(sec)
    seen = df.select(
        "*", F.explode(F.sequence(time_bucket(s, width), time_bucket(s + F.lit(longest), width))).alias(bucket)
    )
    # A second's values are added up first, in their order, and stand in its first row:
    # rows of one second have no order in a range of seconds, and sums would vary with it.
    second = Window.partitionBy(*keys, bucket, sec).orderBy(*order)
    whole = second.rowsBetween(_UNBOUNDED, Window.unboundedFollowing)
    first = F.row_number().over(second) == 1
    summed = seen.select(
        "*",
        F.when(first, F.sum(value).over(whole)).alias("_sum"),
        F.when(first, F.count(value).over(whole)).alias("_n"),
    )
    w = Window.partitionBy(*keys, bucket).orderBy(sec)
    means = [
        F.try_divide(F.sum("_sum").over(w.rangeBetween(-n, -1)), F.sum("_n").over(w.rangeBetween(-n, -1))).alias(name)
        for name, n in horizons.items()
    ]
    return summed.select(*seen.columns, *means).where(F.col(bucket) == time_bucket(s, width))


def next_in_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    values: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """Add the next row's values within each series.

    Adds ``<prefix><value>`` for each value and ``has_next``, which is
    false only on the last row of a series. ``order`` must order rows
    totally within a series; ``bucket`` must not decrease along it.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    marked = df.select(
        "*",
        *[F.lead(v).over(w).alias(f"_lead_{v}") for v in values],
        F.lead(F.lit(True)).over(w).isNull().alias("_tail"),
    )
    heads = (
        df.groupBy(*keys, bucket)
        .agg(F.min_by(F.struct(*values), F.struct(*order)).alias("_head"))
        .select(
            *keys,
            bucket,
            F.lead("_head").over(Window.partitionBy(*keys).orderBy(bucket)).alias("_next_head"),
        )
    )
    joined = marked.join(heads, on=[*keys, bucket], how="left")
    tail = F.col("_tail")
    return joined.select(
        *df.columns,
        *[
            F.when(tail, F.col("_next_head")[v]).otherwise(F.col(f"_lead_{v}")).alias(f"{prefix}{v}")
            for v in values
        ],
        F.when(tail, F.col("_next_head").isNotNull()).otherwise(F.lit(True)).alias("has_next"),
    )


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    value: str,
    out: str,
    include_current: bool = True,
) -> DataFrame:
    """Add ``out``: the latest non-NULL ``value`` of the series up to this row.

    With ``include_current`` false the row itself is not considered.
    """
    keys = list(keys)
    end = 0 if include_current else -1
    w = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(_UNBOUNDED, end)
    present = F.col(value).isNotNull()
    carry_in = (
        df.groupBy(*keys, bucket)
        .agg(F.max_by(F.col(value), F.when(present, F.struct(*order))).alias("_bucket_last"))
        .select(
            *keys,
            bucket,
            F.last("_bucket_last", ignorenulls=True)
            .over(Window.partitionBy(*keys).orderBy(bucket).rowsBetween(_UNBOUNDED, -1))
            .alias("_carry_in"),
        )
    )
    within = df.select("*", F.last(value, ignorenulls=True).over(w).alias("_within"))
    return within.join(carry_in, on=[*keys, bucket], how="left").select(
        *df.columns, F.coalesce("_within", "_carry_in").alias(out)
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` from the first row of the series through this row.

    NULL values add nothing.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(_UNBOUNDED, 0)
    zero = F.lit(0).cast(df.schema[value].dataType)
    offsets = (
        df.groupBy(*keys, bucket)
        .agg(F.coalesce(F.sum(value), zero).alias("_total"))
        .select(
            *keys,
            bucket,
            F.coalesce(
                F.sum("_total").over(
                    Window.partitionBy(*keys).orderBy(bucket).rowsBetween(_UNBOUNDED, -1)
                ),
                zero,
            ).alias("_offset"),
        )
    )
    running = df.select("*", F.coalesce(F.sum(value).over(w), zero).alias("_run"))
    return running.join(offsets, on=[*keys, bucket], how="left").select(
        *df.columns, (F.col("_run") + F.col("_offset")).alias(out)
    )


def row_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    out: str = "position",
) -> DataFrame:
    """Add the 1-based position of each row within its series."""
    return running_sum(
        df.withColumn("_one", F.lit(1).cast("long")), keys, order, bucket, "_one", out
    ).drop("_one")


def next_and_carry(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    values: Sequence[str],
    carry: str,
    carry_out: str,
    prefix: str = "next_",
) -> DataFrame:
    """``next_in_series`` and ``carry_forward`` (current row included) in one pass.

    Both use the same window partitioning and one per-bucket summary, so
    the rows are windowed and joined to the summary once.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    present = F.col(carry).isNotNull()
    marked = df.select(
        "*",
        *[F.lead(v).over(w).alias(f"_lead_{v}") for v in values],
        F.lead(F.lit(True)).over(w).isNull().alias("_tail"),
        F.last(carry, ignorenulls=True).over(w.rowsBetween(_UNBOUNDED, 0)).alias("_within"),
    )
    over_buckets = Window.partitionBy(*keys).orderBy(bucket)
    summary = (
        df.groupBy(*keys, bucket)
        .agg(
            F.min_by(F.struct(*values), F.struct(*order)).alias("_head"),
            F.max_by(F.col(carry), F.when(present, F.struct(*order))).alias("_bucket_last"),
        )
        .select(
            *keys,
            bucket,
            F.lead("_head").over(over_buckets).alias("_next_head"),
            F.last("_bucket_last", ignorenulls=True)
            .over(over_buckets.rowsBetween(_UNBOUNDED, -1))
            .alias("_carry_in"),
        )
    )
    joined = marked.join(summary, on=[*keys, bucket], how="left")
    tail = F.col("_tail")
    return joined.select(
        *df.columns,
        *[
            F.when(tail, F.col("_next_head")[v]).otherwise(F.col(f"_lead_{v}")).alias(f"{prefix}{v}")
            for v in values
        ],
        F.when(tail, F.col("_next_head").isNotNull()).otherwise(F.lit(True)).alias("has_next"),
        F.coalesce("_within", "_carry_in").alias(carry_out),
    )
