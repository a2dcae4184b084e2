"""Removal of recurring strings against a count of every string."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm import suffix_dedup
from streamtally.llm.suffix_dedup import drop_recurring, recurring


def plain(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    out = []
    for b in data:
        gone = np.zeros(len(b) + 1, np.int8)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = 1
        out.append((bytes(c for c, g in zip(b, gone) if not g), len(b), int((np.diff(gone, prepend=0) > 0).sum())))
    return out


@pytest.mark.parametrize("length, crowd", [(40, 5000), (43, 5000), (40, 3)])
def test_matches_plain_count(spark, monkeypatch, length, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    rng = random.Random(length)
    draw = lambda n: "".join(rng.choices("abé d", k=n))
    shared = [draw(n) for n in (30, 39, 41, 60, 90, 200)]
    texts = ["".join(draw(rng.randint(0, 60)) + rng.choice(shared)[rng.randint(0, 9):] for _ in range(rng.randint(0, 4))) for _ in range(80)]
    for _ in range(20):
        copy = list(rng.choice(texts) or "x")
        copy[rng.randrange(len(copy))] = "!"
        texts.append("".join(copy))
    texts += [None, "", "", "a" * 100, "ab" * 30, texts[5], texts[5]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_spans) for r in drop_recurring(docs, length=length).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, length)


def test_long_text_and_empty_table(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PIECE", 1000)
    rng = random.Random(1)
    text = "".join(rng.choices("abcdefgh ", k=5000))
    texts = [text, "start" + text[700:3100] + "end", text[:399]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_spans) for r in drop_recurring(docs).collect()}
    assert [got[i] for i in range(3)] == plain(texts, 400)
    assert drop_recurring(docs.filter(F.lit(False))).count() == 0


def test_deep_shallow_sorting_finds_equal_strings():
    rng = np.random.default_rng(3)
    text = np.tile(rng.integers(0, 2, 300, np.uint8), 5)
    text[rng.integers(0, len(text), 12)] = 7
    for length in (8, 13, 64, 200):
        starts = np.arange(len(text) - length + 1)
        strings = [text[i:i + length].tobytes() for i in starts]
        seen = Counter(strings)
        assert recurring(text, starts, length).tolist() == [seen[s] > 1 for s in strings]
