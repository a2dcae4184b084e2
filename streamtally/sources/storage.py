"""Small questions and marks on the shared storage that Spark writes to.

Everything goes through Hadoop's file system interface, so it works on any
store that Spark itself can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _open(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    where, store = _open(spark, folder)
    return sorted(s.getPath().getName() for s in store.listStatus(where)) if store.exists(where) else []


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, which readers see at once or not at all."""
    where, store = _open(spark, path)
    store.create(where, True).close()


def stamp(spark: SparkSession, path: str, modified_ms: int) -> None:
    """Set the modification time of a file."""
    where, store = _open(spark, path)
    store.setTimes(where, modified_ms, -1)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename a file or folder that the caller made itself."""
    where, store = _open(spark, path)
    if not store.rename(where, _open(spark, to)[0]):
        raise OSError(f"cannot rename {path} to {to}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made itself."""
    where, store = _open(spark, path)
    store.delete(where, True)


def write_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table stored in ``folder``, made by ``make`` unless an earlier run finished it.

    Each attempt writes to a folder of its own, so one that was cut off is
    neither read nor in the way.
    """
    for attempt in names(spark, folder):
        if "_SUCCESS" in names(spark, f"{folder}/{attempt}"):
            return spark.read.parquet(f"{folder}/{attempt}")
    path = f"{folder}/{uuid.uuid4().hex}"
    make().write.parquet(path)
    return spark.read.parquet(path)
