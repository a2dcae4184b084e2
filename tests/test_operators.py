"""Generic operators on small hand-built rows, odd rows included."""

from __future__ import annotations


from pyspark.sql import functions as F

from streamtally.operators.aggregates import (count_by_key, count_distinct_by_key, distinct_by_key,
                                              sum_per_key, top_n)
from streamtally.operators.lookups import answer_requests, keyed_lists, lookup_static
from streamtally.operators.rows import (expand_list, filter_equals, filter_not_null, project_fields,
                                        sample_by_key, tag_random)


def test_project_and_filters(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, "x"), (3, "a ", "y")], "id int, s string, t string")
    out = project_fields(df, ["id", "s"], {"n": F.length("s")})
    assert out.columns == ["id", "s", "n"]
    assert [r.id for r in filter_equals(df, "s", "a").collect()] == [1]
    assert sorted(r.id for r in filter_not_null(df, ["s", "t"]).collect()) == [3]


def test_expand_list_keeps_repeats_and_null_elements(spark):
    df = spark.createDataFrame([("u", ["a", "a", None]), ("e", []), ("n", None)],
                               "url string, tweeters array<string>")
    rows = sorted((r.url, r.tweeter or "") for r in expand_list(df, "tweeters", "tweeter", ["url"]).collect())
    assert rows == [("u", ""), ("u", "a"), ("u", "a")]
    kept = expand_list(df, "tweeters", "tweeter", ["url"], drop_null_elements=True)
    assert kept.count() == 2


def test_keyed_aggregates(spark):
    df = spark.createDataFrame([("k", "a", 1), ("k", "a", 2), ("k", "b", 3), ("j", None, 4)],
                               "key string, v string, n long")
    assert sorted(tuple(r) for r in count_by_key(df, ["key"]).collect()) == [("j", 1), ("k", 3)]
    assert sorted(tuple(r) for r in distinct_by_key(df, ["key", "v"]).collect()) == \
        [("j", None, 1), ("k", "a", 1), ("k", "b", 1)]
    assert sorted(tuple(r) for r in sum_per_key(df, ["key"], "n").collect()) == [("j", 4), ("k", 6)]
    assert sorted(tuple(r) for r in count_distinct_by_key(df, ["key"], "v").collect()) == [("j", 0), ("k", 2)]


def test_top_n_breaks_ties_by_the_second_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1), ("d", 5)], "w string, c long")
    got = [tuple(r) for r in top_n(df, 3, [F.desc("c"), F.asc("w")]).collect()]
    assert got == [("d", 5, 1), ("a", 2, 2), ("b", 2, 3)]


def test_lookup_keeps_every_row_and_misses_are_null(spark):
    df = spark.createDataFrame([(1, "a"), (2, "zz"), (3, None)], "id int, k string")
    table = keyed_lists(spark.createDataFrame([("a", "y"), ("a", "x"), ("b", "z")], "k string, v string"),
                        "k", "v", size="n")
    got = {r.id: (r.vs, r.n) for r in lookup_static(df, table, "k").collect()}
    assert got == {1: (["x", "y"], 2), 2: (None, None), 3: (None, None)}


def test_answer_requests_zero_fills(spark):
    reqs = spark.createDataFrame([(1,), (2,)], "request_id long")
    res = spark.createDataFrame([(1, 7)], "request_id long, sum long")
    assert sorted(tuple(r) for r in answer_requests(reqs, res, "sum").collect()) == [(1, 7), (2, 0)]


def test_seeded_tags_are_stable_and_near_one_in_ten(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "msg_id")
    tagged = tag_random(df, "msg_id", "hit", "miss")
    hits = tagged.filter(F.col("label") == "hit").count()
    assert 1700 < hits < 2300
    assert sample_by_key(df, "msg_id").count() == hits
    again = tag_random(df.repartition(5), "msg_id", "hit", "miss")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in tagged.collect())
