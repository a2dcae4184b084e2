"""Streaming match counters: number matching rows 1, 2, 3, ... across batches and restarts.

A counter that sees every row in one task would stop a large stream, so ids
are cut into ranges. Streaming state holds, per key and range, how many rows
have been numbered; it is part of the query's checkpoint, so a restart goes on
from it, and a lost one stops the job instead of starting at 1 again. A row's
number is its place in its range, plus the rows in lower ranges of its batch,
plus the sum of all counters after the batch before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamtally.plans.matches import TARGET, found_line
from streamtally.session import run_folder, ship_package
from streamtally.sources import storage
from streamtally.sources.keyed_table import KeyedTable
from streamtally.sources.sinks import child
from streamtally.sources.tables import stream_table
from streamtally.streaming.jobs import finish, state_snapshot

#: Ids that agree above this many low bits share a range: about 70 minutes of arrivals.
RANGE_BITS = 44


def _place_rows(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number a range's rows within this batch, in id order, and count them in the state."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values("msg_id", kind="stable")
    rows["_place"] = range(1, len(rows) + 1)
    state.update(((state.get[0] if state.exists else 0) + len(rows),))
    yield rows


def run_numbering(matches: DataFrame, out_dir: str, keys: list[str], line: Column | None = None,
                  range_bits: int = RANGE_BITS) -> KeyedTable:
    """Number streamed rows in msg_id order within each batch, per ``keys`` when given.

    Returns the stored rows: ``msg_id``, the keys, ``ordinal`` and, where
    ``line`` gives one, ``line``, which is also appended to text files.
    """
    spark = matches.sparkSession
    ship_package(spark)
    checkpoint = child(out_dir, "checkpoint")
    columns = ["msg_id", *keys]
    kinds = [f"{c} {matches.schema[c].dataType.simpleString()}" for c in columns]
    table = KeyedTable(spark, child(out_dir, "table"), None,
                       ", ".join(kinds + ["ordinal bigint"] + (["line string"] if line is not None else [])))
    ranged = matches.select(*columns, F.shiftright("msg_id", range_bits).alias("_range"))
    placed = ranged.groupBy(*keys, "_range").applyInPandasWithState(
        _place_rows, ", ".join(kinds + ["_range bigint", "_place bigint"]), "rows bigint", "append",
        GroupStateTimeout.NoTimeout)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # the state may only advance once
        counted = batch.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("rows"), F.lit(True).alias("_new"))
        if batch_id:
            earlier = state_snapshot(spark, checkpoint, batch_id - 1).groupBy(*keys).agg(
                F.sum("groupState.rows").alias("rows"))
            # Sorted before every range of the batch, the earlier total shifts them all.
            counted = counted.unionByName(earlier.withColumns({
                "_range": F.lit(None).cast("bigint"), "_new": F.lit(False)}))
        lower = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_range")).rowsBetween(Window.unboundedPreceding, -1)
        starts = counted.withColumn("_start", F.coalesce(F.sum("rows").over(lower), F.lit(0))).filter("_new").select(
            *[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_from"), "_start")
        same = F.col("_range") == F.col("_from")
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        numbered = batch.join(starts, same).withColumn("ordinal", F.col("_start") + F.col("_place"))
        if line is not None:
            numbered = numbered.withColumn("line", line)
            lines = child(out_dir, "lines", f"batch_id={batch_id}")
            if "_SUCCESS" not in storage.names(spark, lines):
                numbered.select("line").write.mode("overwrite").text(lines)
        table.change(numbered, batch_id)
        batch.unpersist()

    finish(placed.writeStream.outputMode("append").foreachBatch(store)
           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return table


def run_match_counter(feed: DataFrame, out_dir: str, target: str = TARGET) -> KeyedTable:
    """One running count over all rows equal to ``target``, with the printed line of each."""
    return run_numbering(feed.filter(F.col("sentence") == F.lit(target)), out_dir, [], found_line(target))


def match_counter_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The streaming match counter: one numbered line per match, surviving restarts."""
    out_dir = out_dir or run_folder(spark, "match_counter_stream")
    return run_match_counter(stream_table(spark, data_dir, "sentence_feed"), out_dir).read()


def run_match_ordinal_by_source(feed: DataFrame, out_dir: str, target: str = TARGET) -> KeyedTable:
    """One running count per source over its rows equal to ``target``."""
    return run_numbering(feed.filter(F.col("sentence") == F.lit(target)), out_dir, ["source"])


def stream_match_ordinal_by_source(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per source, number the target-sentence rows 1, 2, 3 across batches."""
    out_dir = out_dir or run_folder(spark, "stream_match_ordinal_by_source")
    return run_match_ordinal_by_source(stream_table(spark, data_dir, "sentence_feed"), out_dir).read()
