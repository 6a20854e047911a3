"""How far the distribution of each feature has moved between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.quantiles import value_bucket
from marketlens.operators.series import running_sum

DIGITS = 9


def feature_drift(train: DataFrame, live: DataFrame, features: Sequence[str]) -> DataFrame:
    """Row counts, means and the greatest distance between the running shares of two tables, per feature.

    The distance is the two-sample Kolmogorov-Smirnov statistic of the
    values rounded to nine decimals, NaN above every number. Values are
    counted before anything is ordered, and ordered within narrow ranges of
    values, so no task sorts a whole feature.
    """
    def values(rows: DataFrame, train_n: int) -> DataFrame:
        named = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]))
        return rows.select(named.alias("f")).select("f.*", F.lit(train_n).alias("train"), F.lit(1 - train_n).alias("live"))

    sides = ("train", "live")
    number = F.when(~F.isnan("value"), F.col("value"))
    # Adding 0.0 turns a negative zero into zero.
    value = (F.when(F.isnan("value"), F.col("value")).otherwise(F.round("value", DIGITS)) + F.lit(0.0)).alias("value")
    counted = values(train, 1).union(values(live, 0)).groupBy("feature", value).agg(
        *[F.sum(side).alias(side) for side in sides],
        *[F.sum(F.when(F.col(side) == 1, number)).alias(f"{side}_sum") for side in sides])
    top = F.lit(2**62)
    counted = counted.withColumn("range", F.when(F.isnan("value") | (F.abs("value") == float("inf")), F.when(
        F.col("value") < 0, -top).otherwise(top)).otherwise(value_bucket(F.col("value"))))
    totals = counted.groupBy("feature").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in sides],
        *[F.try_divide(F.sum(f"{side}_sum"), F.sum(F.when(~F.isnan("value"), F.col(side)))).alias(f"{side}_mean") for side in sides])
    running = counted.select("feature", "value", "range", *sides)
    for side in sides:
        running = running_sum(running, ["feature"], ["value"], "range", side, f"{side}_until")
    shares = [F.try_divide(F.col(f"{side}_until"), F.col(f"{side}_rows")) for side in sides]
    distances = running.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    named = train.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    count = [F.coalesce(f"{side}_rows", F.lit(0)).cast("long").alias(f"{side}_rows") for side in sides]
    return named.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature", *count, "train_mean", "live_mean", "distance")
