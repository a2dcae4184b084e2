"""Text statistics against a plain version; verdicts against the labelled documents."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from streamtally.llm.quality_rules import document_quality, keep_good, text_statistics


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_plain_version(spark):
    texts = [None, "", " \n\t ", "one", "a b", "a b c", "a b c a b c", "a a a a a", "x y z\nx y z\n\nx y z \n", "é ü\x0bß\xa0à | # <b>",
             "😀 😀 😀 😀 word", "w " * 3000, "to be or not to be or not to", "q" * 100_000, "a b c d a b c e f a b"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(1, "", "clash")]
    got = text_statistics(spark.createDataFrame(rows, "doc_id long, text string, word string")).collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.text), r.text


def test_verdicts_agree_with_labels(spark, sf):
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    both = document_quality(spark, sf).join(labels, "doc_id").filter("n_words >= 50")
    r = both.select(labels["quality"].alias("label"), "kept").groupBy("label").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    share = {x.label: x.kept for x in r}
    assert share[1] > 0.95 and share[0] < 0.35


def test_keep_good_returns_the_same_columns(spark):
    good = ". ".join(" ".join(f"word{i * j % 97}" for j in range(1, 12)) for i in range(1, 20)) + "."
    rows = [(1, good, "a"), (1, good, "a"), (None, good + " End.", None), (2, None, "b"), (3, "short", "b"), (4, "spam " * 99, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = keep_good(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in got.collect()) == [0, 1, 1]
    assert keep_good(docs.filter(F.lit(False))).count() == 0
