"""Source divergence against exact arithmetic in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from streamtally.llm import source_audit
from streamtally.llm.source_audit import audit_sources, shares

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least_docs, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    times, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        words = TERM.findall((text or "").translate(lower))
        groups[lang or ""].add(source or "")
        times[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        every = Counter()
        for s in sources:
            every.update(times[lang, s])

        def share(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        p, q = {s: share(times[lang, s]) for s in sources}, share(every)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-f(p[s][t], q[t]), t) for t in kept if times[lang, s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def _docs(spark, rows):
    # Columns of the result's own names are in the way on purpose.
    return spark.createDataFrame([(*r, 7, "x") for r in rows], "lang string, source string, text string, rank int, item string")


def test_matches_plain_python(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "HELD", 50)
    rng = random.Random(8)
    words = ["Sea", "sea", "tide", "Été", "été", "x1y", "漢字", "don't", "a_b", "", "wind", " salt"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["web", "books", "news", None]),
             " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(300)]
    rows += [("en", "web", None), ("en", "web", None), ("de", "web", "few words"), ("de", "mail", None), ("es", "web", "solo"),
             ("en", "long", "tide " * 50_000)]
    got = audit_sources(_docs(spark, rows).repartition(5), least_docs=4, top=3)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 4, 3)


def test_empty_table(spark):
    assert audit_sources(_docs(spark, [("en", "web", "a")]).filter(F.lit(False))).count() == 0


def test_shares_of_large_counts_are_exact():
    total = 9 * 10**15 - 1
    counts = np.array([0, 1, 10**10, total - 2, 7 * 10**15 + 3])
    assert shares(counts, total).tolist() == [1 + 10**9 * (c + 2) // total for c in counts.tolist()]
