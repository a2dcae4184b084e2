"""Compact summaries: count-min sketch, distinct-count sketches, heavy hitters.

Each summary is built by a Spark aggregate with partial aggregation, so every
task folds its rows into a fixed-size summary before anything is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cms_shape(epsilon: float, delta: float) -> tuple[int, int]:
    """(depth, width) so that an estimate exceeds the count by more than
    ``epsilon * N`` with probability at most ``delta`` (Cormode-Muthukrishnan)."""
    width = 1 << math.ceil(math.log2(math.e / epsilon))
    depth = max(1, math.ceil(math.log(1 / delta)))
    return depth, width


def count_min_sketch(df: DataFrame, column: str, depth: int, width: int,
                     seed: int = 7) -> DataFrame:
    """The sketch as a table (row, cell, count) of at most depth * width rows."""
    rows = df.select(F.col(column).alias("_item"),
                     F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    cells = rows.select("row", F.pmod(F.xxhash64(F.lit(seed), "row", "_item"),
                                      F.lit(width)).alias("cell"))
    return cells.groupBy("row", "cell").agg(F.count(F.lit(1)).alias("count"))


def count_min_estimate(items: DataFrame, column: str, sketch: DataFrame,
                       depth: int, width: int, seed: int = 7, out: str = "count_est") -> DataFrame:
    """Estimated count of each distinct item: the least of its cells; never below the truth.

    The sketch has at most ``depth * width`` rows, a bound fixed by the
    parameters, so it is broadcast.
    """
    distinct = items.select(column).distinct()
    probes = distinct.select(column, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    probes = probes.withColumn("cell", F.pmod(F.xxhash64(F.lit(seed), "row", column), F.lit(width)))
    hits = probes.join(F.broadcast(sketch), ["row", "cell"], "left")
    return hits.groupBy(column).agg(
        F.coalesce(F.min("count"), F.lit(0)).cast("bigint").alias(out))


def distinct_sketch(df: DataFrame, keys: list[str], column: str, lg_k: int = 14,
                    out: str = "_sketch") -> DataFrame:
    """One HLL sketch of ``column`` per key (relative error about 1.04 / 2^(lg_k/2))."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(column, lg_k).alias(out))


def heavy_hitters(df: DataFrame, column: str, max_items: int, candidates: int) -> DataFrame:
    """(item, count_est, total) for the frequent items of ``column`` in one pass.

    ``approx_top_k`` keeps a frequent-items summary of at most ``max_items``
    counters per task and merges them; an estimate is off by at most about
    3.5 / max_items of the total. ``total`` is the exact number of items.
    """
    agg = df.agg(
        F.expr(f"approx_top_k({column}, {candidates}, {max_items})").alias("_top"),
        F.count(column).alias("total"))
    return agg.select(F.explode("_top").alias("_hit"), "total").select(
        F.col("_hit.item").alias("item"), F.col("_hit.count").cast("bigint").alias("count_est"),
        "total")
