"""Trading signals and returns from served predictions.

Per product and calendar day, the 10th and 90th discrete percentiles of
the model probability are the SELL and BUY thresholds. The book starts in
money; a BUY moves it into crypto, a SELL back into money. While in
crypto a row earns the move to the next row's price. The return on
investment is the running product of those factors, minus one.

All ordered steps (next price, last action, running product) run per time
bucket with summaries at bucket edges (see ``operators.series``), so a
busy product never lands in one task. The running product is a running
sum of logarithms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.constants import DEFAULT_BUCKET_SECONDS
from marketlens.functions import sql_text as q
from marketlens.functions.parsing import epoch_second, utc_date
from marketlens.operators.quantiles import discrete_percentiles
from marketlens.operators.series import carry_forward, next_and_carry, next_in_series, running_sum, time_bucket

ORDER = ("timestamp", "trade_id")


SECONDS_PER_DAY = 86_400


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """One served row per (product_id, trade_id); rows sharing the key are copies."""
    return predictions.dropDuplicates(["product_id", "trade_id"])


def with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", utc_date("timestamp"))


def latest_day(df: DataFrame) -> DataFrame:
    """Rows of the greatest UTC date present (all products)."""
    last = df.agg(F.max(F.unix_seconds("timestamp"))).first()[0]
    if last is None:
        return with_date(df).where(F.lit(False))
    # A plain comparison with the start of the day, so that the scan skips earlier data.
    start = F.timestamp_seconds(F.lit(last // SECONDS_PER_DAY * SECONDS_PER_DAY))
    return with_date(df.where(F.col("timestamp") >= start))


def probability_thresholds(rows: DataFrame, keys: Sequence[str], lo: float = 0.1, hi: float = 0.9) -> DataFrame:
    """Exact discrete percentile thresholds of ``probability`` per group.

    The smallest probability with at least ``lo`` (``hi``) of the group's
    rows at or below it, found with distributed order statistics.
    """
    return discrete_percentiles(
        rows.select(*keys, "probability"), keys, "probability", [lo, hi], ["lower", "upper"]
    )


def approximate_bounds(rows: DataFrame, keys: Sequence[str], lo: float = 0.1, hi: float = 0.9, accuracy: int = 100_000) -> DataFrame:
    """Approximate percentile thresholds with a bounded-memory sketch per group."""
    q = F.percentile_approx("probability", [lo, hi], accuracy)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        *keys, "rows", F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper")
    )


def decide(probability: Column, lower: Column, upper: Column) -> Column:
    """BUY at or above the upper bound, else SELL at or below the lower, else NOTHING."""
    return (
        F.when(probability >= upper, F.lit("BUY"))
        .when(probability <= lower, F.lit("SELL"))
        .otherwise(F.lit("NOTHING"))
    )


def trade_decisions(rows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Attach per-group thresholds and the decision to each row."""
    bounds = probability_thresholds(rows, group_keys)
    return rows.join(bounds, on=list(group_keys), how="left").withColumn(
        "decision", decide(F.col("probability"), F.col("lower"), F.col("upper"))
    )


def run_backtest(
    decided: DataFrame,
    series_keys: Sequence[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Positions and running return for rows carrying ``price`` and ``decision``.

    Adds ``potential_price_change``, ``last_action``, ``state``, ``factor``
    and ``roi``; each series (``series_keys``) starts in money.
    """
    keys = list(series_keys)
    order = list(ORDER)
    base = decided.withColumn("_bucket", time_bucket(epoch_second("timestamp"), bucket_seconds)).withColumn(
        "_action", F.when(F.col("decision").isin("BUY", "SELL"), F.col("decision"))
    )
    base = next_and_carry(base, keys, order, "_bucket", ["price"], "_action", "last_action", prefix="_next_")
    base = base.withColumn(
        "potential_price_change",
        F.when(F.col("price") != 0, F.try_divide(F.col("_next_price"), F.col("price"))),
    )
    state = F.when(F.col("last_action") == "BUY", F.lit("CRYPTO")).otherwise(F.lit("MONEY"))
    factor = F.when(state == "MONEY", F.lit(1.0)).otherwise(F.col("potential_price_change"))
    base = base.withColumn("state", state).withColumn("factor", factor).withColumn(
        "_log", F.when(F.col("factor") > 0, F.log(F.col("factor"))).otherwise(F.lit(0.0))
    )
    base = running_sum(base, keys, order, "_bucket", "_log", "_log_sum")
    return base.withColumn("roi", F.exp("_log_sum") - F.lit(1.0)).drop(
        "_bucket", "_next_price", "has_next", "_action", "_log", "_log_sum"
    )


def roi_latest_day(predictions: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Backtest of the latest day, each product on its own."""
    rows = distinct_predictions(latest_day(predictions))
    decided = trade_decisions(rows, ["product_id", "date"])
    return run_backtest(decided, ["product_id"], bucket_seconds)


def roi_each_day(predictions: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Backtest of every (product, day) evaluated alone."""
    rows = with_date(distinct_predictions(predictions))
    decided = trade_decisions(rows, ["product_id", "date"])
    return run_backtest(decided, ["product_id", "date"], bucket_seconds)


def roi_history(predictions: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Backtest over all days; thresholds per day, positions carried across days."""
    rows = with_date(distinct_predictions(predictions))
    decided = trade_decisions(rows, ["product_id", "date"])
    return run_backtest(decided, ["product_id"], bucket_seconds)


def position_ledger(history: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every position of a backtest, bought at the ask and sold at the bid, with the running return per product.

    ``history`` comes from ``roi_history``. Only the rows where a product's
    state changes are paired up. A quote of 0 is missing, and a position
    without both prices doesn't count towards the return.
    """
    series = (["product_id"], list(ORDER), "_bucket")
    rows = history.select(*series[0], *ORDER, "state", *[F.nullif(c, F.lit(0.0)).alias(c) for c in ("best_ask", "best_bid")])
    rows = rows.withColumn("_bucket", time_bucket(epoch_second("timestamp"), bucket_seconds))
    rows = carry_forward(rows, *series, "state", "before", include_current=False)
    changes = rows.where(F.col("state") != F.coalesce("before", F.lit("MONEY")))
    sold = next_in_series(changes, *series, ["trade_id", "timestamp", "best_bid"], prefix="sell_")
    positions = sold.where("state = 'CRYPTO'").withColumn("position_return", F.col("sell_best_bid") / F.col("best_ask") - 1)
    positions = running_sum(positions.withColumn("gain", F.log1p("position_return")), *series, "gain", "gains")
    return positions.select(
        "product_id", F.col("trade_id").alias("buy_trade_id"), F.col("timestamp").alias("buy_time"), F.col("best_ask").alias("buy_price"),
        "sell_trade_id", F.col("sell_timestamp").alias("sell_time"), F.col("sell_best_bid").alias("sell_price"),
        "position_return", F.expm1("gains").alias("total_return"))


def daily_summary(each_day: DataFrame) -> DataFrame:
    """Per (product, day): rows, BUY and SELL counts, final return and state."""
    last = F.struct(*ORDER)
    return each_day.groupBy("product_id", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("decision") == "BUY").alias("buys"),
        F.count_if(F.col("decision") == "SELL").alias("sells"),
        F.max_by("roi", last).alias("final_roi"),
        F.max_by("state", last).alias("final_state"),
    )


# DuckDB statements of the backtest results over views named like the tables.

_ROWS = f"SELECT *, {q.utc_date('timestamp')} AS date FROM (SELECT DISTINCT * FROM served_predictions)"
_LATEST = f"SELECT * FROM ({_ROWS}) WHERE date = (SELECT max(date) FROM ({_ROWS}))"


def _decided(rows: str) -> str:
    """Rows with exact per (product, date) rank thresholds and the decision."""
    return f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, date ORDER BY probability) AS rn,
         count(*) OVER (PARTITION BY product_id, date) AS cnt
  FROM ({rows})
), b AS (
  SELECT product_id, date,
         min(probability) FILTER (WHERE rn >= (cnt + 9) // 10) AS lower,
         min(probability) FILTER (WHERE rn >= (9 * cnt + 9) // 10) AS upper
  FROM r GROUP BY product_id, date
)
SELECT r.* EXCLUDE (rn, cnt), b.lower, b.upper,
       CASE WHEN r.probability >= b.upper THEN 'BUY' WHEN r.probability <= b.lower THEN 'SELL' ELSE 'NOTHING' END
         AS decision
FROM r JOIN b USING (product_id, date)
"""


def _backtest(rows: str, series: str) -> str:
    order = f"PARTITION BY {series} ORDER BY timestamp, trade_id"
    return f"""
SELECT *, exp(sum(CASE WHEN factor > 0 THEN ln(factor) ELSE 0 END)
              OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS roi
FROM (
  SELECT *, CASE WHEN state = 'MONEY' THEN 1.0 ELSE potential_price_change END AS factor
  FROM (
    SELECT *, CASE WHEN last_action = 'BUY' THEN 'CRYPTO' ELSE 'MONEY' END AS state
    FROM (
      SELECT *,
        CASE WHEN price <> 0 THEN lead(price) OVER ({order}) / price END AS potential_price_change,
        last_value(CASE WHEN decision IN ('BUY', 'SELL') THEN decision END IGNORE NULLS)
          OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_action
      FROM ({_decided(rows)})
    )
  )
)
"""


TRADE_DECISION_SQL = f"""
SELECT product_id, trade_id, timestamp, probability, lower, upper, decision FROM ({_decided(_ROWS)})
"""

POSITION_STATE_SQL = f"""
SELECT product_id, trade_id, timestamp, decision, last_action, state FROM ({_backtest(_LATEST, "product_id")})
"""

ROI_BACKTEST_SQL = f"""
SELECT product_id, trade_id, timestamp, roi, decision, potential_price_change
FROM ({_backtest(_LATEST, "product_id")})
"""

ROI_FULL_HISTORY_SQL = f"""
SELECT product_id, trade_id, timestamp, decision, state, potential_price_change, roi
FROM ({_backtest(_ROWS, "product_id")})
"""

ROI_BY_DAY_SQL = f"""
SELECT product_id, date, count(*) AS rows, count(*) FILTER (WHERE decision = 'BUY') AS buys,
       count(*) FILTER (WHERE decision = 'SELL') AS sells,
       arg_max(roi, struct_pack(t := timestamp, i := trade_id)) AS final_roi,
       arg_max(state, struct_pack(t := timestamp, i := trade_id)) AS final_state
FROM ({_backtest(_ROWS, "product_id, date")})
GROUP BY product_id, date
"""

FORWARD_PRICE_RATIO_SQL = """
SELECT product_id, trade_id, timestamp, price,
       CASE WHEN price <> 0 THEN lead(price) OVER (PARTITION BY product_id ORDER BY timestamp, trade_id) / price END
         AS potential_price_change
FROM (SELECT DISTINCT * FROM served_predictions)
"""

PROBABILITY_BOUNDS_SQL = f"""
SELECT product_id, date, count(*) AS rows, min(lower) AS lower, min(upper) AS upper
FROM ({_decided(_LATEST)}) GROUP BY product_id, date
"""

POSITION_LEDGER_SQL = f"""
WITH changes AS (
  SELECT * FROM (
    SELECT product_id, trade_id, timestamp, state, nullif(best_ask, 0) AS ask, nullif(best_bid, 0) AS bid,
           lag(state, 1, 'MONEY') OVER (PARTITION BY product_id ORDER BY timestamp, trade_id) AS before
    FROM ({_backtest(_ROWS, "product_id")})
  ) WHERE state <> before
), positions AS (
  SELECT * FROM (
    SELECT product_id, trade_id AS buy_trade_id, timestamp AS buy_time, ask AS buy_price, state,
           lead(trade_id) OVER w AS sell_trade_id, lead(timestamp) OVER w AS sell_time, lead(bid) OVER w AS sell_price
    FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY timestamp, trade_id)
  ) WHERE state = 'CRYPTO'
)
SELECT * EXCLUDE (state), sell_price / buy_price - 1 AS position_return,
       exp(coalesce(sum(ln(sell_price / buy_price)) OVER (PARTITION BY product_id ORDER BY buy_time, buy_trade_id), 0)) - 1
         AS total_return
FROM positions
"""
