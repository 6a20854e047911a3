"""Small raw tables built by the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from marketlens.sources import schemas

# A whole minute used as time origin in the worked examples.
ORIGIN = dt.datetime(2026, 2, 1, 0, 1, 0, tzinfo=dt.timezone.utc)
ORIGIN_SEC = int(ORIGIN.timestamp())


def iso(seconds: float) -> str:
    t = ORIGIN + dt.timedelta(seconds=seconds)
    return t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def tick_row(product: str, trade_id: int, seconds: float | None, price: str | None, **quotes):
    fields = {name: None for name in ("open_24h", "volume_24h", "low_24h", "high_24h", "volume_30d",
                                       "best_bid", "best_bid_size", "best_ask", "best_ask_size")}
    fields.update(quotes)
    return (
        "ticker", trade_id, product, price, fields["open_24h"], fields["volume_24h"], fields["low_24h"],
        fields["high_24h"], fields["volume_30d"], fields["best_bid"], fields["best_bid_size"],
        fields["best_ask"], fields["best_ask_size"], "buy", None if seconds is None else iso(seconds),
        trade_id, "0.1",
    )


def ticks(spark, rows):
    return spark.createDataFrame(rows, schemas.TICK_SCHEMA)


def transaction_row(hash_: str, seconds: int | None):
    body = None if seconds is None and hash_ is None else (
        0, 1, 100, [], None if seconds is None else ORIGIN_SEC + seconds, 1, 1, hash_, 1, "0.0.0.0", []
    )
    return ("utx", body)


def transactions(spark, rows):
    return spark.createDataFrame(rows, schemas.TRANSACTION_SCHEMA)


def predictions(spark, rows):
    """rows: (product, trade_id, seconds, price, probability)."""
    out = []
    for product, trade_id, seconds, price, probability in rows:
        ts = ORIGIN + dt.timedelta(seconds=seconds)
        price = float(price)
        out.append((ts, "ticker", product, trade_id, price, price, price, 0.0, 0.0, 0.0, float(probability),
                    1.0 if probability > 0.5 else 0.0))
    return spark.createDataFrame(out, schemas.PREDICTION_SCHEMA)
