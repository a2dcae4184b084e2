"""Stored keyed tables: repeated batches, unfinished writes, removals and compaction."""

from __future__ import annotations

import os

import pytest

from streamtally.sources import storage

SCHEMA = "word string, count bigint"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _changes(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_write_once_skips_unfinished_attempts(spark, scratch):
    os.makedirs(f"{scratch}/t/cutoff")
    made = []
    make = lambda: made.append(1) or spark.range(3).toDF("id")
    assert storage.write_once(spark, f"{scratch}/t", make).count() == 3
    assert storage.write_once(spark, f"{scratch}/t", make).count() == 3
    assert len(made) == 1
