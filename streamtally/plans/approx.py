"""Estimates that trade exactness for bounded memory.

Exact reach must carry every (URL, follower) pair through a shuffle, and an
exact word count keeps every distinct word; the summaries here keep a fixed
amount of state per key or per task instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.graph import distinct_posters
from streamtally.operators.lookups import answer_requests, select_requests
from streamtally.operators.rows import split_words
from streamtally.operators.skew import salted_join
from streamtally.operators.sketches import (cms_shape, count_min_estimate, count_min_sketch,
                                            distinct_sketch, heavy_hitters)
from streamtally.plans.reach import requested_lists
from streamtally.sources.tables import read_table

# HLL size: 2^14 registers, relative standard error about 0.8%.
REACH_LG_K = 14
FOLLOWERS_LG_K = 14
WORDS_LG_K = 16


def approx_reach(spark: SparkSession, data_dir: str, lg_k: int = REACH_LG_K) -> DataFrame:
    """Estimated reach per 'reach' call from per-account follower sketches.

    Each followed account's followers become one fixed-size HLL sketch, so a
    hub is a few kilobytes instead of millions of rows; a URL's reach is the
    estimate of the union of its posters' sketches.
    """
    lists = read_table(spark, data_dir, "url_tweeters").select("url", "tweeters")
    edges = read_table(spark, data_dir, "follow_edges").select("tweeter", "follower")
    requests = select_requests(read_table(spark, data_dir, "rpc_requests"), "reach")
    posters = distinct_posters(requested_lists(requests, lists))
    sketches = distinct_sketch(edges, ["tweeter"], "follower", lg_k)
    # A hub appears in many lists: its (url, hub) rows are split over tasks
    # and its single sketch row is copied to each.
    per_url = (salted_join(posters, sketches, "tweeter", left_spread="url", right_spread="tweeter")
               .groupBy("url").agg(F.hll_union_agg("_sketch", True).alias("_u"))
               .select("url", F.hll_sketch_estimate("_u").alias("reach_est")))
    joined = requests.join(per_url, requests["args"] == per_url["url"], "left")
    return answer_requests(requests, joined.select("request_id", "reach_est"), "reach_est")


def approx_follower_counts(spark: SparkSession, data_dir: str,
                           lg_k: int = FOLLOWERS_LG_K) -> DataFrame:
    """Estimated distinct followers of every followed account (the set of accounts is exact)."""
    edges = read_table(spark, data_dir, "follow_edges").select("tweeter", "follower")
    return edges.groupBy("tweeter").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("follower", lg_k)).alias("followers_est"))


def approx_distinct_words(spark: SparkSession, data_dir: str, lg_k: int = WORDS_LG_K) -> DataFrame:
    """Exact token total and estimated distinct words, in one pass without a shuffle by word."""
    feed = read_table(spark, data_dir, "sentence_feed")
    toks = split_words(feed.select("sentence"), "sentence")
    return toks.agg(F.count("word").alias("tokens"),
                    F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).alias("words_est"))


def approx_word_counts(spark: SparkSession, data_dir: str, epsilon: float = 0.0002,
                       delta: float = 0.001) -> DataFrame:
    """Estimated count of each word named in a 'words' call, from a count-min sketch.

    Estimates never fall below the true count and exceed it by more than
    ``epsilon`` times the token total with probability at most ``delta``.
    """
    feed = read_table(spark, data_dir, "sentence_feed")
    requests = select_requests(read_table(spark, data_dir, "rpc_requests"), "words")
    depth, width = cms_shape(epsilon, delta)
    sketch = count_min_sketch(split_words(feed.select("sentence"), "sentence"), "word", depth, width)
    asked = split_words(requests, "args")
    return count_min_estimate(asked, "word", sketch, depth, width)


def heavy_hitter_words(spark: SparkSession, data_dir: str, report: float = 0.00375,
                       max_items: int = 16384, candidates: int = 2000) -> DataFrame:
    """Words whose estimated share of all tokens is at least ``report``.

    With ``max_items`` counters the estimate is within about 0.0002 of the
    token total, so every word above 0.5% is reported and none below 0.25%.
    """
    feed = read_table(spark, data_dir, "sentence_feed")
    toks = split_words(feed.select("sentence"), "sentence")
    hits = heavy_hitters(toks, "word", max_items, candidates)
    return (hits.filter(F.col("count_est") >= F.col("total") * F.lit(report))
            .select(F.col("item").alias("word"), "count_est"))
