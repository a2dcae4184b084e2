"""Loading, cleaning and laying out the sentence feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.partitioning import partition_by_key, rebalance
from streamtally.operators.udfs import SplitWords, apply_table_function
from streamtally.session import run_folder
from streamtally.sources.sinks import child, save_and_reload, write_table
from streamtally.sources.tables import read_table

FEED_COLUMNS = ["msg_id", "source", "emitted_at", "sentence"]


def clean_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per msg_id with a sentence, and null-sentence rows.

    Copies of a msg_id are identical rows, so a hash ``distinct`` keeps one;
    the null filter is pushed into the Parquet scan before that shuffle.
    """
    clean = feed.filter(F.col("sentence").isNotNull()).distinct()
    quarantine = feed.filter(F.col("sentence").isNull()).select(
        "msg_id", "source", "emitted_at").distinct()
    return clean, quarantine


def load_sentence_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw feed (schema checked), drop redelivered copies, quarantine rows
    without a sentence, and write the clean feed; returns the written clean feed."""
    feed = read_table(spark, data_dir, "sentence_feed", strict=True)
    clean, quarantine = clean_feed(feed)
    out_dir = out_dir or run_folder(spark, "load_sentence_feed")
    write_table(quarantine, child(out_dir, "quarantine"))
    return save_and_reload(spark, clean.select(*FEED_COLUMNS), child(out_dir, "clean"),
                           sort_by=["msg_id"])


def rebalance_feed(spark: SparkSession, data_dir: str, n: int = 64) -> DataFrame:
    """The feed spread evenly over ``n`` partitions, rows unchanged."""
    return rebalance(read_table(spark, data_dir, "sentence_feed"), n)


def partition_feed_by_source(spark: SparkSession, data_dir: str, n: int = 64) -> DataFrame:
    """The feed in ``n`` partitions with each source's rows in exactly one."""
    return partition_by_key(read_table(spark, data_dir, "sentence_feed"), n, "source")


def user_split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's tokens from a user-written table function: (msg_id, word)."""
    feed = read_table(spark, data_dir, "sentence_feed")
    return apply_table_function(feed, SplitWords, ["sentence"], keep=["msg_id"])


LOAD_SENTENCE_FEED_SQL = """
SELECT DISTINCT msg_id, source, emitted_at, sentence FROM sentence_feed WHERE sentence IS NOT NULL
"""

FEED_ROWS_SQL = "SELECT msg_id, source, emitted_at, sentence FROM sentence_feed"

USER_SPLIT_WORDS_SQL = """
SELECT msg_id, unnest(CASE WHEN sentence = '' THEN [''] WHEN rtrim(sentence, ' ') = ''
       THEN []::VARCHAR[] ELSE string_split(rtrim(sentence, ' '), ' ') END) AS word
FROM sentence_feed
"""
