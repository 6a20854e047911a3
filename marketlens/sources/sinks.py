"""Sinks: replaced tables and keyed upserts on plain Parquet.

A replaced table is a folder of numbered versions. Readers take the newest
complete one, so they see the old table until the new one is whole, and a
stop while writing changes nothing.

A keyed upsert rewrites only the partitions its new rows touch: the kept
rows of those partitions (anti-joined on the key) and the new rows are
written to a staging folder first, then swapped in with a dynamic
partition overwrite. If a job stops during the swap, the complete staging
folder is still there, and the next upsert swaps it in before its own rows.
So a retried job or a re-delivered micro-batch neither loses nor duplicates
rows. One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


VERSION = "version-"
#: Marks a staging folder, left by a stopped job, whose rows are in the table by now.
SWAPPED = "_SWAPPED"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same call."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def read_parquet_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The version numbers of a replaced table, and whether each is complete."""
    if not path_exists(spark, path):
        return {}
    folder, fs = _hadoop_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return {int(name[len(VERSION) :]): path_exists(spark, f"{path}/{name}/_SUCCESS") for name in names if name.startswith(VERSION)}


def replace_table(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back; earlier versions stay readable for who has them open.

    With ``partition_cols``, rows are brought together by them first, in
    files of even size.
    """
    version = f"{path}/{VERSION}{max(_versions(df.sparkSession, path), default=0) + 1:08d}"
    rows = df.hint("rebalance", *partition_cols) if partition_cols else df
    rows.write.partitionBy(*partition_cols).parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


def read_replaced(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a replaced table; None if there is none."""
    complete = [number for number, done in _versions(spark, path).items() if done]
    return spark.read.parquet(f"{path}/{VERSION}{max(complete):08d}") if complete else None


def _finish_swaps(spark: SparkSession, path: str, partition_cols: Sequence[str]) -> None:
    """Swap in what a stopped upsert had staged in full."""
    staged = f"{path.rstrip('/')}_staging"
    if not path_exists(spark, staged):
        return
    folder, fs = _hadoop_path(spark, staged)
    for name in sorted(status.getPath().getName() for status in fs.listStatus(folder)):
        if path_exists(spark, f"{staged}/{name}/_SUCCESS") and not path_exists(spark, f"{staged}/{name}/{SWAPPED}"):
            _swap_in(spark.read.parquet(f"{staged}/{name}"), path, partition_cols)
            fs.create(_hadoop_path(spark, f"{staged}/{name}/{SWAPPED}")[0]).close()


def _swap_in(rows: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace the partitions that ``rows`` has in the table at ``path``."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def upsert_by_key(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_cols: Sequence[str],
) -> None:
    """Insert new keys and replace existing ones in the table at ``path``.

    Rows sharing a key within ``df`` must be identical (any one is kept).
    Every key must map to one partition value, so a key's old row is
    always in a partition the new row touches.
    """
    spark = df.sparkSession
    keys, partition_cols = list(keys), list(partition_cols)
    incoming = df.dropDuplicates(keys)
    if incoming.isEmpty():
        return
    _finish_swaps(spark, path, partition_cols)
    existing = read_parquet_table(spark, path) if path_exists(spark, path) else None
    if existing is None:
        incoming.write.mode("append").partitionBy(*partition_cols).parquet(path)
        return
    touched = incoming.select(*partition_cols).distinct()
    # The values of the first partition column are listed in the filter, so other folders are never read.
    first = F.col(partition_cols[0])
    values = [row[0] for row in touched.select(partition_cols[0]).distinct().collect()]
    named = first.isin([value for value in values if value is not None])
    existing = existing.select(*incoming.columns).where(named | first.isNull() if None in values else named)
    same_partition = reduce(
        lambda a, b: a & b, [existing[c].eqNullSafe(touched[c]) for c in partition_cols]
    )
    kept = existing.join(touched, on=same_partition, how="left_semi").join(
        incoming.select(*keys), on=keys, how="left_anti"
    )
    staging = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    merged = kept.unionByName(incoming)
    merged.write.partitionBy(*partition_cols).parquet(staging)
    _swap_in(spark.read.schema(merged.schema).parquet(staging).select(*incoming.columns), path, partition_cols)
    _remove_own_folder(spark, staging)


def upsert_batch(path: str, keys: Sequence[str], partition_cols: Sequence[str]):
    """A ``foreachBatch`` function that upserts each micro-batch into ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, path, keys, partition_cols)

    return write
