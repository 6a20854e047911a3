"""Run one job over a data folder and write its result.

    python -m marketlens JOB DATA_FOLDER OUTPUT [--format parquet|json|csv]

The session comes from ``spark-submit`` (or a local default); stores and
checkpoints go under its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from marketlens import jobs
from marketlens.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    found[name] = fn
    return found


def main(argv=None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_folder")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"marketlens-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = known[args.job](spark, args.data_folder)
    result.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
