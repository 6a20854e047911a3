"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.storage import new_run_folder
from marketlens.sources.tables import table_path

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = " \t\n\x0b\x0c\r"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later stages then start from files that outlive any executor instead of
    recomputing the plan.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def replaced(text: Column, characters: str, by: str) -> Column:
    """``text`` with each of ``characters`` replaced; much faster than ``translate`` on long texts."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def word_array(text: Column) -> Column:
    """The words of a text, split at white space; a null or blank text has none."""
    return F.array_remove(F.split(replaced(F.coalesce(text, F.lit("")), WORD_SPACE[1:], " "), " "), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    A plain column expression is repeated wherever it is referred to, inside
    lambdas once per element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
