"""The word-splitting rule: single spaces cut, trailing empties dropped."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions.text import split_java_style, tokens
from streamtally.operators.rows import split_words

EDGE_CASES = [
    ("", [""]),
    (" ", []),
    (" a", ["", "a"]),
    ("a  a", ["a", "", "a"]),
    ("a  ", ["a"]),
    ("a\na", ["a\na"]),
    ("a\tb", ["a\tb"]),
    ("a b", ["a b"]),
    ("The the", ["The", "the"]),
    ("   ", []),
    ("  x  y ", ["", "", "x", "", "y"]),
]


def test_python_rule_edge_cases():
    for text, expected in EDGE_CASES:
        assert split_java_style(text) == expected, text
    assert split_java_style(None) == []


def test_spark_rule_edge_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(EDGE_CASES)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", tokens("s").alias("t")).collect()}
    for i, (text, expected) in enumerate(EDGE_CASES):
        assert got[i] == expected, repr(text)


def test_null_sentence_gives_no_rows(spark):
    df = spark.createDataFrame([(1, None), (2, "a b")], "msg_id long, sentence string")
    rows = split_words(df, keep=["msg_id"], pos="pos").collect()
    assert sorted((r.msg_id, r.pos, r.word) for r in rows) == [(2, 0, "a"), (2, 1, "b")]


PIECES = list("ab ") + ["\t", "\n", "\u00a0", "\u00e9", "e\u0301", "\U0001f642", "."]
texts = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_spark_matches_python_rule(spark, samples):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(samples)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", tokens("s").alias("t")).collect()}
    for i, text in enumerate(samples):
        assert got[i] == split_java_style(text), repr(text)


def test_split_keeps_case_and_punctuation(spark):
    df = spark.createDataFrame([("Hello, World. hello",)], "sentence string")
    assert [r.word for r in split_words(df).collect()] == ["Hello,", "World.", "hello"]


def test_empty_text_counts_as_one_empty_word(spark):
    df = spark.createDataFrame([("",), (" ",)], "sentence string")
    assert [r.word for r in split_words(df).collect()] == [""]
    assert df.select(F.size(tokens("sentence")).alias("n")).collect()[1].n == 0
