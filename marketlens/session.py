"""A local session configured the way the jobs expect (for tests and tools)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(
    checkpoint_dir: str,
    master: str = "local[8]",
    shuffle_partitions: int = 8,
    app_name: str = "marketlens",
) -> SparkSession:
    """A UTC session with AQE on, the UI off and a shared checkpoint folder.

    On a cluster the deployment supplies the session and its
    ``spark.checkpoint.dir``; this helper is for local runs.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", checkpoint_dir)
        .config("spark.sql.warehouse.dir", f"{checkpoint_dir.rstrip('/')}/warehouse")
    )
    spark = builder.getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
