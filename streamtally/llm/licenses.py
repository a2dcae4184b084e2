"""License phrases and notices in texts, found by diagonal voting.

Every pair of neighbouring words that a template also has votes for the offset
("diagonal") at which the template would have to start. A phrase stands where
all its pairs vote for one diagonal. Longer notices may have words added or
left out, which shifts the rest to a neighbouring diagonal, so those are merged
before the place is verified: the pairs count that stand in the template's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from streamtally.session import ensure_checkpoint_dir

#: Phrases whose every place is counted, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of common license notices, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
    "permission to use copy modify and or distribute this software for any purpose": "isc-text",
    "this program is free software you can redistribute it and or modify it under the terms": "gpl-text",
    "subject to the terms of the mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "licensed under the apache license version 2 0": "apache-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu general public license version 2": "gpl-2.0",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "all rights reserved": "proprietary",
}

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FOUND_SHARE = 0.8   # of a notice's word pairs
NEAR = 3            # words by which a notice's diagonals may drift from one to the next


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per template and word position: the pair of words that starts there."""
    rows = [(n, text, label, n < len(phrases)) for n, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    values = ", ".join(f"({n}, '{text}', '{label}', {whole})" for n, text, label, whole in rows)
    words = F.split("text", " ")
    return (spark.sql(f"SELECT * FROM VALUES {values} AS t(template, text, label, whole)")
            .withColumns({"words": words, "pairs": F.size(words) - 1})
            .select("template", "label", "whole", "pairs", F.posexplode(F.transform(
                F.slice("words", 1, F.col("pairs")), lambda w, i: F.concat_ws(" ", w, F.get("words", i + 1)))).alias("at", "pair")))


def in_order(hits: Column, pairs: Column) -> Column:
    """The most pairs of a template that stand one after another in its order.

    ``hits`` are structs of the place ``pos`` in the text and ``back``, the
    place in the template times -1, sorted. From one pair to the next the text
    may have or lack as many words as pairs may be missing, so short notices
    must stand unbroken. Each pair goes on from the latest places of those before it.
    """
    none = F.struct(F.lit(None).cast("int").alias("pos"), F.lit(0).alias("n"))
    slack = F.least(F.lit(NEAR), pairs - F.ceil(pairs * FOUND_SHARE))

    def step(state: Column, hit: Column) -> Column:
        at = -hit["back"]
        before = F.transform(F.slice(state["last"], 1, at), lambda last, i: F.when(
            F.abs(hit["pos"] - last["pos"] - at + i) <= slack, last["n"]).otherwise(0))
        n = F.coalesce(F.array_max(before), F.lit(0)) + 1
        here = F.struct(hit["pos"].alias("pos"), n.alias("n"))
        return F.struct(F.transform(state["last"], lambda last, i: F.when(i == at, here).otherwise(last)).alias("last"),
                        F.greatest(state["best"], n).alias("best"))

    start = F.struct(F.array_repeat(none, pairs).alias("last"), F.lit(0).alias("best"))
    return F.aggregate(hits, start, step, lambda state: state["best"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Return per row the word count, the places of the phrases and all labels.

    Columns: ``id_col``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word``/``last_word`` (smallest and largest start, from 0),
    ``base_labels``, ``labels`` (comma-joined) and ``score``, the largest share
    of a template that was found. Words are runs of ASCII letters and digits
    and of any other non-ASCII characters. Null and empty texts have no words;
    repeated rows are scanned each for itself. Templates are lower-case words
    of two or more, joined by single spaces.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    templates = template_pairs(spark, phrases, notices)
    known = {" ".join(pair) for text in [*phrases, *notices] for words in [text.split()] for pair in zip(words, words[1:])}
    hashes = [r[0] for r in spark.range(1).select(F.explode(F.array(*map(F.lit, sorted(known))))).select(
        F.xxhash64(F.split("col", " ")[0], F.split("col", " ")[1])).collect()]
    # lower() changes more than A-Z, but turns no other character into one that a phrase has.
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), NOT_WORD), "")
    second = lambda i: F.get("words", i + 1)
    hits = F.filter(F.transform("words", lambda w, i: F.when(F.xxhash64(w, second(i)).isin(hashes), F.struct(
        i.alias("pos"), F.concat_ws(" ", w, second(i)).alias("pair")))), lambda h: h.isNotNull())
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words.alias("words"))
            .select("row", "id", F.size("words").cast("long").alias("n_words"), hits.alias("hits")).checkpoint())
    diagonals = (rows.select("row", F.explode("hits").alias("hit")).select("row", "hit.pos", "hit.pair")
                 .join(templates, "pair").withColumn("start", F.col("pos") - F.col("at"))
                 .groupBy("row", "template", "label", "whole", "pairs", "start").agg(F.collect_set("at").alias("found")))
    places = (diagonals.filter(F.col("whole") & (F.size("found") == F.col("pairs")))
              .groupBy("row").agg(F.count("*").alias("n_base"), F.min("start").alias("first_word"),
                                  F.max("start").alias("last_word"), F.collect_set("label").alias("base")))
    order = Window.partitionBy("row", "template").orderBy("start")
    merged = (diagonals.filter(~F.col("whole"))
              .withColumn("new", (F.col("start") - F.lag("start", 1, -1000).over(order) > NEAR).cast("int"))
              .withColumn("span", F.sum("new").over(order))
              .groupBy("row", "template", "label", "pairs", "span")
              .agg(F.sort_array(F.flatten(F.collect_list(F.transform("found", lambda at: F.struct(
                  (F.col("start") + at).alias("pos"), (-at).alias("back")))))).alias("hits"))
              .filter(F.size("hits") >= F.col("pairs") * FOUND_SHARE)
              .withColumn("share", in_order(F.col("hits"), F.col("pairs")) / F.col("pairs"))
              .filter(F.col("share") >= FOUND_SHARE)
              .groupBy("row").agg(F.max("share").alias("share"), F.collect_set("label").alias("more")))
    none = F.array().cast("array<string>")
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    base = F.coalesce("base", none)
    return rows.join(places, "row", "left").join(merged, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.array_union(base, F.coalesce("more", none))).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases, labels and score of every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
