"""Writing results: keyed tables as Parquet, printed lines as text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet.

    ``sort_by`` orders rows within each file so that Parquet min/max
    statistics let readers skip row groups when they look up keys. By default
    an existing ``path`` is an error: nothing already there is replaced.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode(mode).parquet(path)


def write_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row from a string column."""
    df.select(column).write.mode(mode).text(path)


def save_and_reload(spark: SparkSession, df: DataFrame, path: str,
                    sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written table.

    Reading the table back cuts the lineage: later actions start from the
    stored files instead of recomputing the plan, and a lost executor costs a
    re-read instead of a rerun.
    """
    write_table(df, path, sort_by)
    return spark.read.parquet(path)


def child(path: str, *parts: str) -> str:
    return os.path.join(path, *parts)
