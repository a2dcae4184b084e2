"""Redistributing rows without changing them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions of near-equal size.

    Spark sorts each input partition before a round-robin exchange, so a
    retried task sends every row to the same partition as before.
    """
    return df.repartition(n)


def partition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition into ``n`` partitions so each key's rows share one.

    Rows are not combined; a hot key makes its partition large, which is the
    point of the layout (all of a key's rows in one place).
    """
    return df.repartition(n, *keys)


def spread_for_python(df: DataFrame) -> DataFrame:
    """Deal rows round-robin over the session's shuffle partitions before Python runs on them.

    Python costs far more per row than the exchange, and the tasks come out even
    however the rows are stored: one large Parquet row group is one task otherwise.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
