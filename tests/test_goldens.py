"""Small hand-built inputs with known answers for the three workloads:
match counting, word sums and reach.

The sentences, handles, URLs and requests below are made up for the test;
the expected values are worked out by hand.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.operators.aggregates import running_ordinal
from streamtally.operators.lookups import select_requests
from streamtally.plans.reach import reach_of_requests

CYCLE = [
    "rain fell on the quiet harbour",
    "the keeper lit the lamp and watched the boats",
    "nine boats left before rain",
    "who lit the lamp",
    "on and on the rain fell",
]

# Nobody follows sven, and tove has no rows at all.
URL_TWEETERS = [
    ("harbour.example/log/3", ["ines", "otto", "pavel"]),
    ("harbour.example/log/8", ["otto", "runa"]),
    ("tides.example/now", ["runa", "sven", "tove"]),
]

FOLLOWERS = {
    "ines": ["otto", "mira", "kato", "wen"],
    "otto": ["mira", "lena", "ines"],
    "pavel": ["kato"],
    "runa": ["lena", "wen", "otto", "hugo", "yara"],
    "sven": [],
}


def _feed(spark, sentences):
    return spark.createDataFrame([(i, s) for i, s in enumerate(sentences)], "msg_id long, sentence string")


def _edges(spark):
    return spark.createDataFrame([(t, f) for t, fs in FOLLOWERS.items() for f in fs],
                                 "tweeter string, follower string")


def _lists(spark):
    return spark.createDataFrame(URL_TWEETERS, "url string, tweeters array<string>")


def test_reach_goldens(spark):
    args = ["unknown", "harbour.example/log/3", "harbour.example/log/8", "tides.example/now"]
    requests = spark.createDataFrame(list(enumerate(args)), "request_id long, args string")
    got = {r.request_id: r.reach for r in reach_of_requests(requests, _lists(spark), _edges(spark)).collect()}
    assert got == {0: 0, 1: 6, 2: 7, 3: 5}


def test_running_ordinal_has_no_gaps_at_any_partition_count(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    for buckets in (1, 3, 17):
        got = running_ordinal(df, "k", buckets=buckets).collect()
        assert sorted(r.ordinal for r in got) == list(range(1, 5001))
        assert all(r.ordinal == r.k + 1 for r in got)


def test_running_ordinal_per_key_matches_brute_force_with_hot_and_null_keys(spark):
    # A third of the rows share key "hot"; a few have no key at all.
    rows = [("hot" if i % 3 == 0 else None if i % 50 == 1 else f"k{i % 7}", (i * 7919) % 3000)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, k long").repartition(5)
    got = sorted((r.key or "", r.k, r.ordinal)
                 for r in running_ordinal(df, "k", ["key"], buckets=6).collect())
    want = []
    for key in {key for key, _ in rows}:
        ks = sorted(k for kk, k in rows if kk == key)
        want += [(key or "", k, i + 1) for i, k in enumerate(ks)]
    assert got == sorted(want)


def test_running_ordinal_ties_take_consecutive_numbers(spark):
    df = spark.createDataFrame([(5,), (5,), (1,), (9,), (5,)], "k long")
    got = sorted((r.k, r.ordinal) for r in running_ordinal(df, "k", buckets=4).collect())
    assert got == [(1, 1), (5, 2), (5, 3), (5, 4), (9, 5)]


def test_select_requests_keeps_one_copy(spark):
    calls = spark.createDataFrame(
        [(1, "words", "a"), (1, "words", "a"), (2, "Words", "a"), (3, None, "a"), (4, "reach ", "u")],
        "request_id long, method string, args string")
    assert [r.request_id for r in select_requests(calls, "words").collect()] == [1]
    assert select_requests(calls, "reach").count() == 0
