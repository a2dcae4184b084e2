"""License places against a plain scan of the words."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from streamtally.llm.licenses import PHRASES, document_licenses, scan_licenses


def plain(text: str | None) -> tuple:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for p in [phrase.split()]
              for i in range(len(words)) if words[i:i + len(p)] == p]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def columns(r) -> tuple:
    return r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels


def test_places_match_plain_scan(spark):
    texts = [None, "", "...", "MIT", "Released under the MIT License.", "CC BY-NC 4.0, cc-by! apache\nlicense MIT mit license",
             "GNU General Public License, version 3", "gnu general public\tlicense gnu general license", "MİT License MIT Licenſe",
             "cc by " * 500, "é" * 50_000 + " cc by", "Mit license mit license mit license"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "cc by", "x"), (4, "cc by", None)],
                                 "doc_id long, text string, labels string")
    got = {(r.doc_id, r.n_words): columns(r) for r in scan_licenses(docs).collect()}
    for i, t in [*enumerate(texts), (None, "cc by"), (4, "cc by")]:
        assert got[i, plain(t)[0]] == plain(t), t
    assert scan_licenses(docs.filter(F.lit(False))).count() == 0


def test_notices_may_lack_or_add_words(spark):
    text = ("Permission is hereby granted, free of charge, to any one person obtaining a copy of this software "
            "and associated files. Creative Commons Attribution")
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_base, row.base_labels, row.labels) == (0, "", "cc-by,mit-text") and 0.8 <= row.score <= 1


def test_notices_must_keep_their_order(spark):
    texts = {"stand by sa cc by": "cc-by", "cc by and by sa": "cc-by", "cc by sa": "cc-by,cc-by-sa", "by sa cc": "",
             "cc by " * 300 + "sa": "cc-by,cc-by-sa", "by sa " + "cc by " * 300: "cc-by",
             "rights reserved all rights": "", "no rights, all rights reserved": "proprietary",
             "version 2 0 apache license version under the apache licensed under": "apache",
             "licensed under the apache license, version 2.0": "apache,apache-2.0"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == dict(enumerate(texts.values()))


def test_whole_table(spark, tiny):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = document_licenses(spark, tiny).collect()
    assert len(rows) == len(texts)
    assert all(columns(r) == plain(texts[r.doc_id]) for r in rows)
