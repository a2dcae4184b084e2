"""Similar words and exact quantiles against brute force."""

from __future__ import annotations

import math
import random

from streamtally.operators.quantiles import exact_quantiles
from streamtally.operators.spelling import similar_words


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_words_are_all_found(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcé漢😀", k=rng.randint(1, 9)))
    words, known = {word() for _ in range(150)} | {"a"}, {word() for _ in range(400)} | {"b", "é"}
    want = sorted((a, b, d) for a in words for b in known if (d := _distance(a, b)) <= 2)
    got = similar_words(spark.createDataFrame([(w,) for w in sorted(words)], "word string"),
                        spark.createDataFrame([(w,) for w in sorted(known)], "suggested string"))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_quantiles_are_exact(spark):
    rng = random.Random(12)
    rows = [("hot" if i % 3 else f"k{i % 5}", rng.choice([None, rng.randint(-50, 50), rng.randint(-9999, 9999)])) for i in range(3000)]
    rows += [("one", 7), ("none", None)]
    got = exact_quantiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", {"low": 0.0, "mid": 0.5, "high": 0.99}, width=100)
    want = []
    for key in {k for k, _ in rows}:
        values = sorted(v for k, v in rows if k == key and v is not None)
        if values:
            want.append((key, *[values[max(1, math.ceil(len(values) * share)) - 1] for share in (0.0, 0.5, 0.99)]))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
