"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from streamtally.llm import ranking
from streamtally.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, queries, top=10):
    found = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    found = [(i, c) for i, c in found if c]
    n_docs, n_terms = len(found), sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for name, text in set(queries):
        scores = []
        for i, c in found:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in TERM.findall((text or "").translate(LOWER)) if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(name, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def _run(spark, docs, queries, parts=4):
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, query string")
    asked = spark.createDataFrame([(*q, 5) for q in queries], "item_id long, text string, rank int")
    return sorted((tuple(r) for r in rank_documents(table.repartition(parts), asked).collect()), key=str)


def test_matches_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ranking, "FIRST_GROUPS", 1)
    monkeypatch.setattr(ranking, "QUERY_CHARS", 2500)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(150)] + ["Été", "été", "漢字", "don't", "x-y", "UPPER"]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(600)]
    docs += [(700, docs[3][1]), (3, docs[3][1]), (701, None), (702, "  "), (None, docs[3][1]), (703, text(40_000)), (2**60 + 1, docs[3][1])]
    queries = [(i, text(rng.choice([1, 5, 30, 300]))) for i in range(25)] + [(30, None), (31, "unseen"), (32, docs[3][1]), (32, docs[3][1]), (None, "w5 w5 w9")]
    got = _run(spark, docs, queries)
    assert got == plain(docs, queries) and len(got) > 200


def test_fewer_matches_than_places_and_empty_tables(spark):
    docs, queries = [(1, "red fish"), (2, "blue fish"), (3, "a bird"), (4, "a tree")], [(1, "fish"), (2, "red red")]
    assert _run(spark, docs, queries) == plain(docs, queries)
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(queries, "item_id long, text string")
    assert rank_documents(none, items).count() == 0
    assert rank_documents(spark.createDataFrame(docs, none.schema), items.filter(F.lit(False))).count() == 0
