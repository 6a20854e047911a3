"""Data-quality reports computed in one pass each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.quantiles import interpolated_quantiles


def _unpivot_structs(one_row: DataFrame, structs) -> DataFrame:
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Row count and NULL count per column (NaN and empty text are not NULL)."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)
    ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"_null_{i}").alias("nulls"),
            (F.col("_rows") - F.col(f"_null_{i}")).alias("non_nulls"),
        )
        for i, c in enumerate(columns)
    ]
    return _unpivot_structs(one, structs)


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per column.

    NULL and NaN values are skipped. Quartiles interpolate linearly between
    order statistics at position ``p * (count - 1)`` and are exact; they are
    found with the distributed order statistics of ``operators.quantiles``.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("r")
    ).select("r.column_name", "r.v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quartiles = interpolated_quantiles(long, ["column_name"], "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(stats, on="column_name", how="left")
        .join(quartiles, on="column_name", how="left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "mean", "std", "min", "q25", "q50", "q75", "max",
        )
    )
