"""Where jobs keep their stores, models and streaming checkpoints.

Stores live under the shared folder the cluster names in
``marketlens.store.dir`` or ``spark.checkpoint.dir``. Only a local session
may fall back to its warehouse folder, which on a cluster can lie on one
machine's own disk.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_SETTING = "marketlens.store.dir"


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key)
    except Exception:
        return None


def store_root(spark: SparkSession) -> str:
    """The shared folder under which stores are kept."""
    explicit = _setting(spark, STORE_SETTING)
    if explicit:
        return explicit.rstrip("/")
    local = spark.sparkContext.master.startswith("local[") or spark.sparkContext.master == "local"
    for key in ("spark.checkpoint.dir", *(["spark.sql.warehouse.dir"] if local else [])):
        shared = _setting(spark, key)
        if shared:
            return f"{shared.rstrip('/')}/marketlens"
    raise RuntimeError("No shared folder configured: set marketlens.store.dir or spark.checkpoint.dir")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, so runs never share state."""
    return f"{store_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def shared_store(spark: SparkSession, root: str) -> str:
    """The store folder of a data folder, the same in every session."""
    return f"{store_root(spark)}/stores/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def kept(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back, so that nothing before it runs again."""
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
