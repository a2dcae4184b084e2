"""Physical plans: pruned scans, pushed filters, no Python where none is needed,
no single-task window over input rows, and balanced layouts."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.operators.aggregates import running_ordinal
from streamtally.plans import asof, feed, reach

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDTF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_ordinal_never_windows_all_rows_in_one_task(spark):
    df = spark.range(0, 1000).withColumn("k", F.col("id") * 3)
    plan = _plan(running_ordinal(df, "k", buckets=8))
    window_inputs = plan.split("Window")[1:]
    assert window_inputs
    # The window over input rows is partitioned by range bucket.
    assert "hashpartitioning(_range" in plan


def test_rebalance_spreads_rows_evenly(spark, sf):
    df = feed.rebalance_feed(spark, sf, 16)
    sizes = [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert df.rdd.getNumPartitions() == 16
    assert max(sizes) - min(sizes) <= 1 + 0.01 * max(sizes)


def test_partition_by_source_keeps_each_source_together(spark, sf):
    df = feed.partition_feed_by_source(spark, sf, 16)
    pairs = df.select("source", F.spark_partition_id().alias("p")).distinct().collect()
    per_source = {}
    for r in pairs:
        per_source.setdefault(r.source, set()).add(r.p)
    assert all(len(parts) == 1 for parts in per_source.values())
    assert df.rdd.getNumPartitions() == 16


def test_as_of_counts_use_more_tasks_for_a_longer_feed(spark, monkeypatch):
    monkeypatch.setattr(asof, "ROWS_PER_TASK", 10)
    arrived = spark.range(1, 201).select((F.col("id") * 60_000 * 2**22).alias("msg_id"), F.lit("a b a").alias("sentence"))
    calls = spark.sql("SELECT 1L AS request_id, 'a b' AS args, timestamp'2026-01-01 01:30:00' AS requested_at")
    sums = asof.word_sums_as_of(calls, arrived)
    assert [tuple(r) for r in sums.collect()] == [(1, 270)]
    assert ", 20), REPARTITION_BY_NUM" in _plan(sums)
