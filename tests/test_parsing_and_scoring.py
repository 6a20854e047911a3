"""Typing rules of wire fields and the headline scoring rules."""

import math

from pyspark.sql import functions as F

from marketlens.functions.parsing import epoch_text, iso_utc_timestamp, quote_double, utc_date
from marketlens.functions.text import standardize_source
from marketlens.operators.sentiment import score_headlines
from marketlens.streaming.feed import decode_ticks, decode_transactions, is_json_object


def test_quote_text_to_double(spark):
    texts = ["58.56", "7", "1.46e+10", "", "NaN", "n/a", "0.00", "-3.5", None, " 1", "Infinity", "1e5x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(quote_double("t")).collect()]
    assert got[:3] == [58.56, 7.0, 1.46e10]
    assert got[3] is None and math.isnan(got[4]) and got[5] is None
    assert got[6] == 0.0 and got[7] == -3.5
    assert got[8:] == [None, None, None, None]


def test_iso_time_and_derived_text(spark):
    df = spark.createDataFrame(
        [("2026-02-01T00:28:48.152427Z",), ("2026-02-01T23:59:59Z",), ("25/02/2026 16:28",), (None,)], "t string"
    )
    rows = df.select(iso_utc_timestamp("t").alias("ts")).select(
        "ts", utc_date("ts").alias("d"), F.unix_micros("ts").alias("us")
    ).collect()
    assert rows[0]["us"] == 1769905728152427
    assert str(rows[1]["d"]) == "2026-02-01"
    assert rows[2]["ts"] is None and rows[3]["ts"] is None
    secs = spark.createDataFrame([(1772323797,), (None,), (4102444800,)], "s long")
    assert [r[0] for r in secs.select(epoch_text("s")).collect()] == [
        "2026-03-01 00:09:57", None, "2100-01-01 00:00:00"
    ]


def test_standardized_source_names(spark):
    names = ["CoinDesk", "COINDESK", " Cointelegraph", "cointelegraph ", "cryptocurrency\tnews",
             "Cryptocurrency  News"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    assert [r[0] for r in df.select(standardize_source("s")).collect()] == [
        "coindesk", "coindesk", "_cointelegraph", "cointelegraph_", "cryptocurrency_news", "cryptocurrency_news"
    ]


def test_headline_scoring_rules(spark):
    # A small word list made up for the test.
    lexicon = spark.createDataFrame(
        [("good", 1.7, "word"), ("bad", -2.5, "word"), ("very", 0.3, "booster"),
         ("not", -0.74, "negation"), ("isn't", -0.74, "negation")],
        "token string, valence double, kind string",
    )
    headlines = ["good", "Very GOOD", "not very good", "good not", "isn't bad", "not a b c good",
                 "!!!", "   ", None, "no words here", "very bad"]
    news = spark.createDataFrame([(None, h, 1, "S") for h in headlines],
                                 "summary string, headline string, version long, source string")
    got = {r["headline"]: r["score"] for r in score_headlines(news, lexicon).collect()}

    def norm(x):
        return x / math.sqrt(x * x + 15)

    assert set(got) == set(headlines) - {"   ", None}
    assert math.isclose(got["good"], norm(1.7))
    assert math.isclose(got["Very GOOD"], norm(2.0))
    assert math.isclose(got["not very good"], norm(2.0 * -0.74))
    assert math.isclose(got["good not"], norm(1.7))
    assert math.isclose(got["isn't bad"], norm(-2.5 * -0.74))
    assert math.isclose(got["not a b c good"], norm(1.7))  # negation four tokens back does not count
    assert got["!!!"] == 0.0 and got["no words here"] == 0.0
    assert math.isclose(got["very bad"], norm(-2.8))


def test_feed_decoding_of_odd_values(spark):
    # Feed records made up for the test, including malformed values.
    values = [
        b'{"type":"ticker","sequence":9876543210,"product_id":"A-USD","price":"n/a","time":"2026-03-01T00:00:01.5Z","trade_id":3000000000}',
        b"{bad", b"", b"null", b'{"price":"1.5"', b"\x01\x02",
    ]
    records = spark.createDataFrame(
        [("exchange-ticker", 0, i, None, 0, None, v) for i, v in enumerate(values)],
        "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary",
    )
    rows = sorted(decode_ticks(records).collect(), key=lambda r: r["offset"])
    assert rows[0]["sequence"] == 9876543210 and rows[0]["trade_id"] == 3000000000
    assert rows[0]["price"] is None and rows[0]["timestamp"] is not None
    assert all(r["product_id"] is None and r["event"] == "ticker" for r in rows[1:])
    flags = [r[0] for r in records.select(is_json_object(F.col("value").cast("string"))).orderBy("offset").collect()]
    assert flags == [True, False, False, False, False, False]
    tx = spark.createDataFrame(
        [("blockchain", 0, 0, None, 0, None,
          b'{"op":"utx","x":{"time":1772323797,"hash":"h1","inputs":[{"sequence":4294967295,"prev_out":{"value":99999999999}}]}}')],
        records.schema,
    )
    row = decode_transactions(tx).first()
    assert (row["hash"], row["time"]) == ("h1", "2026-03-01 00:09:57")
