"""Keyed lookup tables and request answering.

A lookup is a left equi-join against a table whose key is unique, so it never
multiplies rows. Requests are answered as a table: every request carries its
``request_id`` through every grouping, so two requests with equal arguments
stay separate, and a final left join restores requests without hits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_lists(df: DataFrame, key: str, value: str, out: str | None = None,
                size: str | None = None) -> DataFrame:
    """Read-only key -> sorted list table: one row per key, repeats kept.

    The list of one key is a single row, so a key with a huge number of
    values becomes a huge row; prefer the edge table itself for joins.
    """
    out = out or f"{value}s"
    agg = [F.sort_array(F.collect_list(value)).alias(out)]
    if size:
        agg.append(F.count(value).alias(size))
    return df.groupBy(key).agg(*agg)


def lookup_static(df: DataFrame, table: DataFrame, left_key: str, right_key: str | None = None,
                  keep: Iterable[str] | None = None) -> DataFrame:
    """Append the values stored under each row's key, null on a miss.

    ``table`` must have unique keys. The join strategy is left to Spark: AQE
    broadcasts ``table`` only when its measured size is under the threshold
    and shuffles both sides otherwise.
    """
    right_key = right_key or left_key
    if left_key == right_key:
        return df.join(table, left_key, "left")
    joined = df.join(table, df[left_key] == table[right_key], "left").drop(table[right_key])
    return joined.select(*(keep or joined.columns))


def select_requests(requests: DataFrame, method: str, columns: Iterable[str] = ("request_id", "args")) -> DataFrame:
    """Requests of one method (exact match), one row per ``request_id``.

    Rows that share a ``request_id`` are identical copies of one call (client
    retries), so a hash ``distinct`` keeps one.
    """
    return (requests.filter(F.col("method") == F.lit(method))
            .select(*columns).distinct())


def known_method(methods: Iterable[str]) -> Column:
    return F.col("method").isin(list(methods)) & F.col("method").isNotNull()


def answer_requests(requests: DataFrame, results: DataFrame, value: str,
                    default=0, key: str = "request_id") -> DataFrame:
    """Exactly one reply per request: ``results`` joined on ``key``, misses -> default."""
    return (requests.select(key).join(results.select(key, value), key, "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(default)).cast("bigint")))
