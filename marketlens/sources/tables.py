"""Readers for the landed tables.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``,
a file or a directory). Readers apply the declared schema; filters and
projections applied afterwards are pushed into the Parquet scan by
Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources import schemas

TICKS = "ticker_messages"
TRANSACTIONS = "chain_transactions"
FEED = "feed_messages"
NEWS = "news_headlines"
PREDICTIONS = "served_predictions"
LEXICON = "sentiment_lexicon"

_SCHEMAS = {
    TICKS: schemas.TICK_SCHEMA,
    TRANSACTIONS: schemas.TRANSACTION_SCHEMA,
    FEED: schemas.FEED_SCHEMA,
    NEWS: schemas.NEWS_SCHEMA,
    PREDICTIONS: schemas.PREDICTION_SCHEMA,
    LEXICON: schemas.LEXICON_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(root, name))


def ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TICKS)


def transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRANSACTIONS)


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED)


def news(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, NEWS)


def predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PREDICTIONS)


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LEXICON)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts.

    Streaming file sources need a directory or a glob; a single file is
    turned into a one-file glob by bracketing its last character.
    """
    path = path.rstrip("/")
    if _is_directory(spark, path) or "[" in path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a stream of its files."""
    reader = spark.readStream.schema(_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, table_path(root, name)))


def kafka_feed(spark: SparkSession, bootstrap_servers: str, topics=("exchange-ticker", "blockchain"),
               starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to the live topics; records have the same columns as the landed feed table.

    Lost offsets (retention) do not fail the query. Needs the Spark Kafka
    connector on the classpath.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
        .load()
        .select("topic", "partition", "offset", "timestamp", "timestampType", "key", "value")
    )
