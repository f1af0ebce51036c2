"""Small text reports: one space-separated file per report folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracksift.sources.tables import next_version


def write_report(df: DataFrame, path: str, header: bool = False, replace: bool = False) -> None:
    """Write ``df`` as one space-separated text file in the folder ``path``.

    With ``replace`` the folder's previous content is replaced; without it an
    existing folder is an error, so a report never removes data by accident.
    The report is funnelled into a single task (``coalesce(1)``), so this is for
    small, already aggregated results only.  Doubles are written with full
    round-trip precision; a sorted input keeps its order in the file.
    """
    (df.coalesce(1).write.mode("overwrite" if replace else "errorifexists")
     .option("sep", " ").option("header", header)
     .option("quoteAll", False).option("emptyValue", "")
     .csv(path))


def read_report(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Read a report written by :func:`write_report` back with its schema."""
    return spark.read.schema(schema).option("sep", " ").option("header", header).csv(path)


def refresh_report(df: DataFrame, path: str, header: bool = False) -> str:
    """Write ``df`` as the current report under ``path`` and return its folder, which
    holds one file.  Earlier reports there stay in their own version folders, so a
    reader never finds half a report and nothing is deleted."""
    target = next_version(df.sparkSession, path)
    write_report(df, target, header)
    return target
