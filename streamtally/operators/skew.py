"""Joins that stay balanced when one key produces a large share of the output.

A plain shuffle join sends every row of a key to one task, and that task
also produces all of the key's output rows. In a follower graph the output
of a key is (rows on the left) x (rows on the right): an account that is
followed by a tenth of all edges and posted in thousands of lists yields
most of the join's output from a handful of input rows, which neither input
size nor AQE's skew detection (both look at input bytes) notices.

``salted_join`` counts the rows of each key on both sides and lays the pairs of
a key whose output exceeds ``rows_per_task`` out as a grid: left rows are
dealt over its rows, right rows over its columns, and each cell is one
partition key. A side that is small keeps one strip, so it is copied to the
cells of the other side; where both are large, both are split. Other keys keep
salt 0 and are not copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.session import run_folder


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """``(key, _rows)``: the number of rows of each key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))


def split_plan(left_rows: DataFrame, right_rows: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Keys whose join output exceeds ``rows_per_task``, with the splits of each side.

    Takes two tables as ``rows_per_key`` gives them. With s the square root of
    ``rows_per_task``, a side of n rows that meets m rows is cut into
    n * min(m, s) / s^2 parts: cells hold up to s x s pairs, and a side of up to
    s rows is never cut. Columns: key, ``_left_parts``, ``_right_parts``.
    """
    both = left_rows.withColumnRenamed("_rows", "_l").join(right_rows.withColumnRenamed("_rows", "_r"), key)
    edge = F.lit(float(rows_per_task) ** 0.5)
    parts = lambda n, met: F.ceil(F.col(n) * F.least(F.col(met).cast("double"), edge) / F.lit(float(rows_per_task)))
    return (both.select(key, parts("_l", "_r").alias("_left_parts"), parts("_r", "_l").alias("_right_parts"))
            .filter("_left_parts > 1 or _right_parts > 1"))


def _salted(df: DataFrame, plan: DataFrame, key: str, salts: Column) -> DataFrame:
    """One copy of each row per salt; keys that are not in the plan have salt 0."""
    return (df.join(plan, key, "left")
            .withColumn("_salt", F.explode(F.when(F.col("_left_parts").isNull(), F.array(F.lit(0).cast("bigint")))
                                           .otherwise(salts)))
            .drop("_left_parts", "_right_parts"))


def salted_join(left: DataFrame, right: DataFrame, key: str, left_spread: str,
                right_spread: str, rows_per_task: int = 1_000_000, partitions: int | None = None,
                left_rows: DataFrame | None = None, right_rows: DataFrame | None = None) -> DataFrame:
    """Inner equi-join on ``key`` with output-heavy keys split over tasks.

    ``left_spread`` / ``right_spread`` are columns whose hash picks the part of
    a row on a side being split. ``left_rows`` / ``right_rows`` are the sides'
    ``rows_per_key`` where the caller knows them already or can count them
    without computing the side. The result has the same rows as
    ``left.join(right, key)``.
    """
    spark = left.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if left_rows is None:
        left_rows = rows_per_key(left, key)
    if right_rows is None:
        right_rows = rows_per_key(right, key)
    # As a stored table the plan has a size that Spark knows: it broadcasts the
    # plan below its threshold, and beyond it joins by shuffle and splits skew.
    folder = run_folder(spark, "split_plan")
    split_plan(left_rows, right_rows, key, rows_per_task).write.parquet(folder)
    plan = spark.read.parquet(folder)
    part = lambda column, parts: F.pmod(F.xxhash64(F.col(column)), F.col(parts))
    row, column = part(left_spread, "_left_parts"), part(right_spread, "_right_parts")
    width = F.col("_right_parts")
    lsalted = _salted(left, plan, key, F.sequence(row * width, row * width + width - 1))
    rsalted = _salted(right, plan, key, F.sequence(column, column + (F.col("_left_parts") - 1) * width, width))
    # A fixed partition count: the inputs may be tiny while the output is
    # not, so the partitions must not be coalesced by input size.
    lpart = lsalted.repartition(n, key, "_salt")
    rpart = rsalted.repartition(n, key, "_salt")
    return lpart.join(rpart, [key, "_salt"]).drop("_salt")
