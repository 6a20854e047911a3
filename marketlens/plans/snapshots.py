"""The news snapshot store, partitioned by load version and source.

A load is the set of headlines of one version. A version that is loaded
again replaces all it had, sources that it no longer carries included, and
no other version is touched; loading the same versions twice leaves the
same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import NEWS_SCHEMA
from marketlens.sources.sinks import path_exists

COLUMNS = ("summary", "headline", "version", "source")


def append_snapshots(loads: DataFrame, path: str) -> None:
    """Write one or many loads; each version carried replaces what the store has under it."""
    for version in _versions_with_dropped_sources(loads, path):
        replace_version(loads, path, version)
    tasks = int(loads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        # Neighbouring loads go to one task, so each has one file per source, and a large one is shared by several tasks.
        loads.select(*COLUMNS).repartitionByRange(tasks, "version", "source", "headline")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        # Files are staged until the whole load is written, so each task may move its own there.
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .partitionBy("version", "source")
        .parquet(path)
    )


def _versions_with_dropped_sources(loads: DataFrame, path: str) -> list[int]:
    """Stored versions that ``loads`` carries again, but without all their sources."""
    spark = loads.sparkSession
    if not path_exists(spark, path):
        return []
    carried = loads.select("version", "source").distinct()
    held = read_snapshots(spark, path).select("version", "source").distinct()
    dropped = held.join(carried, ["version", "source"], "left_anti").join(carried, "version", "left_semi")
    return [row["version"] for row in dropped.select("version").distinct().collect()]


def replace_version(load: DataFrame, path: str, version: int) -> None:
    """Replace everything stored under one version with ``load`` (all its sources)."""
    (
        load.where(load["version"] == version)
        .select("summary", "headline", "source")
        .write.mode("overwrite")
        .partitionBy("source")
        .parquet(f"{path.rstrip('/')}/version={version}")
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read the store back with typed partition columns."""
    return spark.read.schema(NEWS_SCHEMA).option("basePath", path).parquet(path).select(*COLUMNS)
