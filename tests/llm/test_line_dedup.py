"""Line removal against a brute-force comparison of all earlier lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from streamtally.llm.line_dedup import drop_repeated_lines


def one_apart(a: list[str], b: list[str]) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(rows: list[tuple]) -> list[str | None]:
    seen, out = [], []
    for _, text in rows:
        kept = []
        for line in text.split("\n"):
            words = line.split()
            repeated = any(w == words or len(words) >= 10 and len(w) >= 10 and one_apart(w, words)
                                               for w in seen)
            if words:
                seen.append(words)
            if not repeated:
                kept.append(line)
        out.append("\n".join(kept))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(11)
    bases = [[rng.choice("abcdefgh") + str(rng.randint(0, 9)) for _ in range(n)] for n in (2, 3, 9, 10, 11, 12, 20, 31) for _ in range(3)]

    def line() -> str:
        words = list(rng.choice(bases))
        for _ in range(rng.choice((0, 1, 1, 2))):
            i = rng.randrange(len(words))
            words[i:i + 1] = rng.choice(([], ["new" + str(rng.randint(0, 3))], [words[i], "more"]))
        return rng.choice((" ", "  ", "\t")).join(words)

    rows = [(i, "\n".join(line() for _ in range(rng.randint(1, 8)))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert [got[i] for i, _ in rows] == plain(rows)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(5_000))
    rows = [(1, None, "a"), (2, "", "a"), (3, f"one two three\n{long}", "a"), (3, f"one two three\n{long}", "a"),
            (None, f"one  two three\nleft\n{long} x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "row", "n_dropped"]
    assert sorted(((r.doc_id or 9, r.text, r.n_dropped) for r in got.collect()), key=repr) == sorted(
        [(1, None, 0), (2, "", 0), (3, rows[2][1], 0), (3, rows[2][1], 0), (9, "left", 2)], key=repr)
    assert drop_repeated_lines(docs.filter(F.lit(False))).count() == 0


def test_short_and_unspaced_lines(spark):
    unspaced = "\u6587\u5b57" * 40
    rows = [(1, f"Menu\n\n{unspaced}\nread more\n \n}}"), (2, f" Menu\n\n{unspaced}\nread  more\n \n}}\nnew")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.text, r.n_dropped) for r in got] == [(rows[0][1], 0), ("\n \nnew", 4)]
