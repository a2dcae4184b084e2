"""Aggregations, running ordinals and top-n.

Every aggregate here is planned by Spark as partial then final aggregation,
so a hot key is pre-aggregated in each map task before the shuffle and sends
one row per task, not one per input row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_matches(df: DataFrame, predicate: Column, out: str = "matches") -> DataFrame:
    """One row: the number of rows for which ``predicate`` is true (0 when none).

    Written as filter-then-count so the predicate is pushed into the scan,
    where Parquet statistics and dictionaries can skip whole row groups.
    """
    return df.filter(predicate).agg(F.count(F.lit(1)).alias(out))


def count_by_key(df: DataFrame, keys: Iterable[str], out: str = "count") -> DataFrame:
    """Row count per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def distinct_by_key(df: DataFrame, keys: Iterable[str], out: str = "one") -> DataFrame:
    """One row per distinct key with a constant ``one = 1``."""
    keys = list(keys)
    return df.select(*keys).distinct().withColumn(out, F.lit(1))


def sum_per_key(df: DataFrame, keys: Iterable[str], value: str, out: str = "sum") -> DataFrame:
    """Sum of ``value`` per key, as BIGINT."""
    return df.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(out))


def count_distinct_by_key(df: DataFrame, keys: Iterable[str], value: str,
                          out: str = "count") -> DataFrame:
    """Exact number of distinct non-null ``value`` per key.

    Spark plans this as a distinct aggregation on ``(keys, value)`` followed
    by a count per key, so a key with a huge number of values is spread over
    many tasks by the first shuffle and sends one partial count per task to
    the second.
    """
    return df.groupBy(*keys).agg(F.count_distinct(value).alias(out))


def top_n(df: DataFrame, n: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with ranks 1..n.

    ``orderBy().limit()`` runs as a per-task top-n followed by one merge of at
    most ``n`` rows per task, so no task sees more than a bounded number of
    rows; the rank window then runs over those ``n`` rows only.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_ordinal(df: DataFrame, order: str, keys: Iterable[str] = (),
                    out: str = "ordinal", buckets: int | None = None) -> DataFrame:
    """Number the rows 1, 2, 3, ... in ``order`` (per ``keys`` when given).

    A window over all rows would run in one task. Instead the order column is
    cut into ``buckets`` ranges of about equal row counts at approximate
    quantiles, off by a tenth of a range at most; rows are numbered within (keys, range), and each range adds the
    number of rows in the ranges before it. The quantiles are one pass over
    ``df`` (an action); the table of per-range counts has at most
    ``buckets`` rows per key, so it is small whatever the input size. Equal
    order values always fall in one range, so ties are numbered consecutively.
    """
    keys = list(keys)
    spark = df.sparkSession
    n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    probes = [i / n for i in range(1, n)]
    cuts = df.approxQuantile(order, probes, 0.1 / n) if probes else []
    inner = sorted({float(c) for c in cuts})
    valued = df.withColumn("_order_value", F.col(order).cast("double"))
    if inner:
        bucketed = Bucketizer(splits=[float("-inf")] + inner + [float("inf")],
                              inputCol="_order_value", outputCol="_range",
                              handleInvalid="keep").transform(valued)
    else:
        bucketed = valued.withColumn("_range", F.lit(0.0))
    per_range = bucketed.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_range.withColumn(
        "_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    if not keys:
        offsets = F.broadcast(offsets)  # at most `n` rows
    within = Window.partitionBy(*keys, "_range").orderBy(order)
    numbered = bucketed.withColumn("_rn", F.row_number().over(within))
    # Null keys are a group of their own, so match them null-safely.
    offsets = offsets.select(*[F.col(k).alias(f"_off_{k}") for k in keys], "_range", "_offset")
    on = [numbered["_range"] == offsets["_range"]] + [
        numbered[k].eqNullSafe(offsets[f"_off_{k}"]) for k in keys]
    return (numbered.join(offsets, on)
            .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop(offsets["_range"])
            .drop("_order_value", "_range", "_rn", "_offset", *[f"_off_{k}" for k in keys]))
