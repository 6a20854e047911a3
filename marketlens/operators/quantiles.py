"""Exact order statistics and quantiles without gathering a group in one task.

Values are first reduced to counts per distinct value (partial
aggregation before the shuffle) and tagged with an order-preserving value
bucket (binary exponent in 1/64 steps). Small per-bucket totals locate
the bucket that holds each wanted rank; only those buckets are ordered,
each in its own window partition. No task ever holds more than one value
bucket of one group, so a hot group is spread over many tasks, and the
answer is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Sub-buckets per power of two in the value bucketing.
_STEPS_PER_OCTAVE = 64
_OFFSET = 2100 * _STEPS_PER_OCTAVE


def value_bucket(v: Column) -> Column:
    """An order-preserving bucket number of a finite double."""
    mag = F.floor(F.log2(F.abs(v)) * F.lit(_STEPS_PER_OCTAVE))
    return (
        F.when(v > 0, mag + F.lit(_OFFSET))
        .when(v < 0, -(mag + F.lit(_OFFSET)))
        .otherwise(F.lit(0))
        .cast("long")
    )


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct values per group with their counts ``n`` and value bucket ``_vb``."""
    return (
        df.groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_vb", value_bucket(F.col(value)))
    )


def group_sizes(counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counted.groupBy(*keys).agg(F.sum("n").alias("_count"))


def order_statistics(counted: DataFrame, keys: Sequence[str], value: str, ranks: DataFrame) -> DataFrame:
    """The value at each wanted 0-based ``rank`` of its group.

    ``counted`` comes from ``value_counts``; ``ranks`` holds ``keys + [rank]``.
    Bucket totals (one row per group and value bucket) locate the bucket
    holding each rank; only those buckets are ordered, each in its own
    window partition. Returns ``keys + [rank, value]``.
    """
    keys = list(keys)
    totals = counted.groupBy(*keys, "_vb").agg(F.sum("n").alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_vb").rowsBetween(Window.unboundedPreceding, -1)
    ranges = totals.select(
        *keys, "_vb", "_total", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_lo")
    )
    located = ranks.join(ranges, on=keys, how="inner").where(
        (F.col("rank") >= F.col("_lo")) & (F.col("rank") < F.col("_lo") + F.col("_total"))
    ).select(*keys, "_vb", "_lo", "rank")
    wanted_buckets = located.select(*keys, "_vb", "_lo").distinct()
    within = Window.partitionBy(*keys, "_vb").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cumulative = counted.join(wanted_buckets, on=[*keys, "_vb"], how="inner").select(
        *keys, "_vb", value, "n", (F.col("_lo") + F.sum("n").over(within)).alias("cum")
    )
    return cumulative.join(located.drop("_lo"), on=[*keys, "_vb"], how="inner").where(
        (F.col("rank") >= F.col("cum") - F.col("n")) & (F.col("rank") < F.col("cum"))
    ).select(*keys, "rank", value)


def _ceil_times(p: float, n: Column) -> Column:
    """ceil(p * n) in exact integer arithmetic (p read as a decimal fraction)."""
    frac = Fraction(str(p)).limit_denominator(10**9)
    a = (n * F.lit(frac.numerator) + F.lit(frac.denominator - 1)).cast("long")
    return ((a - F.pmod(a, F.lit(frac.denominator))) / F.lit(frac.denominator)).cast("long")


def discrete_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group, the smallest value with at least ``p`` of the rows at or below it.

    Returns ``keys`` plus one column per name in ``names``.
    """
    keys = list(keys)
    counted = value_counts(df, keys, value)
    sizes = group_sizes(counted, keys)
    wanted = sizes.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_i"),
                        (_ceil_times(p, F.col("_count")) - F.lit(1)).alias("rank"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("_w"),
    ).select(*keys, "_w._i", "_w.rank")
    found = order_statistics(counted, keys, value, wanted.drop("_i"))
    picked = wanted.join(found, on=[*keys, "rank"], how="left")
    return picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col(value))).alias(name) for i, name in enumerate(names)]
    )


def interpolated_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group, quantiles interpolated linearly between order statistics at ``p * (count - 1)``."""
    keys = list(keys)
    counted = value_counts(df, keys, value)
    sizes = group_sizes(counted, keys)
    positions = sizes.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_i"), (F.lit(p) * (F.col("_count") - 1)).alias("_pos"))
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("_w"),
    ).select(*keys, "_w._i", "_w._pos")
    positions = positions.withColumn("_lo", F.floor("_pos").cast("long")).withColumn(
        "_hi", F.ceil("_pos").cast("long")
    )
    ranks = positions.select(*keys, F.col("_lo").alias("rank")).unionByName(
        positions.select(*keys, F.col("_hi").alias("rank"))
    ).distinct()
    found = order_statistics(counted, keys, value, ranks)
    lo = found.select(*keys, F.col("rank").alias("_lo"), F.col(value).alias("_lo_v"))
    hi = found.select(*keys, F.col("rank").alias("_hi"), F.col(value).alias("_hi_v"))
    joined = positions.join(lo, on=[*keys, "_lo"], how="left").join(hi, on=[*keys, "_hi"], how="left")
    q = F.when(
        F.col("_hi") == F.col("_lo"), F.col("_lo_v")
    ).otherwise(
        (F.col("_hi") - F.col("_pos")) * F.col("_lo_v") + (F.col("_pos") - F.col("_lo")) * F.col("_hi_v")
    )
    return joined.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, q)).alias(name) for i, name in enumerate(names)]
    )
