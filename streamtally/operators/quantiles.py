"""Exact quantiles per key, without the values of a key in one place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float], width: int) -> DataFrame:
    """Per key, the smallest ``value`` that at least the given share of the values do not exceed.

    ``quantiles`` maps output columns to shares. Whole-numbered values are
    counted in steps of ``width``; the counts tell in which step a quantile
    lies, and only that step's values are looked at one by one. So a task
    holds at most ``width`` different values, or the steps of one key. Nulls do
    not count; keys without values are absent.
    """
    counts = (df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_step", F.floor(F.col(value) / width)))
    upto = lambda *by: Window.partitionBy(*keys, *by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, 0)
    steps = (counts.groupBy(*keys, "_step").agg(F.sum("_n").alias("_in_step"))
             .withColumn("_below", F.sum("_in_step").over(upto("_step")) - F.col("_in_step"))
             .withColumn("_all", F.sum("_in_step").over(Window.partitionBy(*keys))))
    need = {name: F.greatest(F.ceil(F.col("_all") * F.lit(share)), F.lit(1)) for name, share in quantiles.items()}
    holds = reduce(lambda a, b: a | b, [(n > F.col("_below")) & (n <= F.col("_below") + F.col("_in_step")) for n in need.values()])
    near = counts.join(steps.filter(holds), [*keys, "_step"]).withColumn(
        "_upto", F.col("_below") + F.sum("_n").over(upto("_step", value)))
    # Values below a quantile's step reach fewer rows than it needs, those above come later.
    return near.groupBy(*keys).agg(*[F.min(F.when(F.col("_upto") >= n, F.col(value))).alias(name) for name, n in need.items()])
