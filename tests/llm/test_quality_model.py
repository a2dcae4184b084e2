"""Held-out accuracy of the co-trained quality scores."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.llm.quality_model import score_quality


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 4000")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("doc_id < 4000")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    scored = score_quality(docs, labels.filter(~held))
    right = scored.join(labels.filter(held), "doc_id").groupBy("quality").agg(
        F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")).alias("right"), F.count("*").alias("n"))
    shares = {r.quality: r.right for r in right.collect()}
    assert shares[1] > 0.98 and shares[0] > 0.9, shares


def test_odd_rows_and_missing_labels(spark):
    schema = "doc_id long, text string, source string, lang string, n_chars long, label int, score double"
    docs = spark.createDataFrame([(1, None, None, None, None, 1, 0.0), (None, "", "s", "en", 0, None, None),
                                  (2, "word " * 50_000, "s", "en", 250_000, 1, 0.0), (2, "x", "s", "en", 1, 1, 0.0)], schema)
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    got = score_quality(docs, labels)
    assert got.columns == ["doc_id", "score", "kept"] and got.count() == 4
    assert score_quality(docs.filter(F.lit(False)), labels).count() == 0
    assert score_quality(docs, labels.filter(F.lit(False))).filter("kept").count() == 4
    mixed = spark.createDataFrame([(i, "Good text, ok." if i % 2 else "### |||", "s", "en", 9, 1, 0.0) for i in range(60)], schema)
    marks = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    assert {(r.doc_id, r.kept) for r in score_quality(mixed.union(docs), marks).collect() if r.doc_id and r.doc_id > 2} == {
        (i, i % 2 == 1) for i in range(3, 60)}
