"""Trie-shared token counts against a plain search per word."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from streamtally.llm import token_counts
from streamtally.llm.token_counts import TrieCounter, count_tokens, piece_scores

SCORES = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def plain(text: str | None) -> int:
    total = 0
    for word in (text or "").split():
        word = "▁" + word
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[end - 1][0] - 20.0 * size, -best[end - 1][1] - size)]
            options += [(best[s][0] + SCORES[word[s:end]], -best[s][1] - 1) for s in range(end) if word[s:end] in SCORES]
            score, tokens = max(options)
            best.append((score, -tokens))
        total += best[-1][1]
    return total


def test_matches_plain_search(monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT", 50)
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("aeinorstéß漢😀", (9, 9, 9, 9, 9, 9, 9, 9, 2, 1, 1, 1), k=rng.randint(1, 14)))
                      for _ in range(30)) for _ in range(40)]
    counter = TrieCounter(SCORES)
    for start in range(0, 40, 8):
        assert counter.count(texts[start:start + 8]) == [plain(t) for t in texts[start:start + 8]]
    assert counter.count(texts) == [plain(t) for t in texts]


def test_odd_rows(spark):
    rows = [(1, None, 7), (2, "", 7), (3, " \n", 7), (4, "one two", 7), (4, "one two", 7), (None, "ab" * 20_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    got = sorted((r.doc_id or 0, r.n_tokens) for r in count_tokens(docs).collect())
    counter = TrieCounter(SCORES)
    assert got == sorted((i or 0, counter.count([t])[0]) for i, t, _ in rows) and got[1:4] == [(1, 0), (2, 0), (3, 0)]
    assert count_tokens(docs.filter(F.lit(False))).count() == 0
