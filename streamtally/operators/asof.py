"""As-of counts: how often a key had occurred by a given instant.

For query points (key, t) the answer is the number of events of that key at
or before t. A single window per key would put a hot key's whole history in
one task, so time is cut in two levels:

* coarse: events summed per (key, bucket of ``bucket_ms``), and a window per
  key over buckets gives the total of all buckets before the query's bucket;
  a key has at most one row per bucket, so this is bounded by the time span;
* fine: inside the query's bucket, a window per (key, bucket) adds the events
  at or before t. This is the only step that sees every event, and its number
  of partitions is the caller's to choose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RUNNING = (Window.unboundedPreceding, Window.currentRow)


def counts_as_of(events: DataFrame, queries: DataFrame, key: str, bucket_ms: int = 3_600_000,
                 out: str = "count", partitions: int | None = None) -> DataFrame:
    """(key, t, count) for each distinct query point.

    ``events`` has columns (key, t, n): n events of key at instant t (ms); an
    instant may have several rows. ``queries`` has columns (key, t). Events at
    exactly t are counted. ``partitions`` is the number of tasks that the events
    are dealt to; it should grow with them, so that no task needs more memory.
    """
    bucket = F.floor(F.col("t") / bucket_ms).alias("b")
    timed = events.select(key, bucket, "t", "n", F.lit(0).alias("kind"))
    points = queries.select(key, bucket, "t").distinct()

    coarse = timed.groupBy(key, "b").agg(F.sum("n").alias("n"))
    level1 = (coarse.select(key, "b", "n", F.lit(1).alias("kind"))
              .unionByName(points.select(key, "b").distinct()
                           .select(key, "b", F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("kind"))))
    w1 = Window.partitionBy(key).orderBy("b", "kind").rowsBetween(*_RUNNING)
    before = (level1.withColumn("before", F.sum("n").over(w1))
              .filter(F.col("kind") == 0).select(key, "b", "before"))

    level2 = timed.unionByName(points.select(key, "b", "t", F.lit(0).cast("bigint").alias("n"), F.lit(1).alias("kind")))
    if partitions:
        level2 = level2.repartition(partitions, key, "b")
    w2 = Window.partitionBy(key, "b").orderBy("t", "kind").rowsBetween(*_RUNNING)
    within = (level2.withColumn("within", F.sum("n").over(w2))
              .filter(F.col("kind") == 1).select(key, "b", "t", "within"))

    return (within.join(before, [key, "b"])
            .select(key, "t", (F.col("before") + F.col("within")).cast("bigint").alias(out)))
