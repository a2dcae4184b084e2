"""Join words to similar ones, up to a few edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(length: Column, part: int, parts: int) -> tuple[Column, Column]:
    """Start and end, from 0, of one of the parts that a word of a given length is cut into."""
    cut = lambda i: F.floor(length * i / parts).cast("int")
    return cut(part), cut(part + 1)


def similar_words(words: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """``(word, suggested, edits)`` for all pairs at most ``edits`` insertions, deletions or replacements apart.

    ``words`` has the column ``word`` and ``known`` the column ``suggested``. A
    known word is cut into one part more than there may be edits, so one part
    stands unchanged in every similar word, shifted by ``edits`` places at most.
    An equality join on (length, part, its text) finds these, and the edit
    distance is then measured. Keys per word do not grow with its length.
    """
    parts = edits + 1
    size = F.char_length("suggested")
    cuts = [_segment(size, i, parts) for i in range(parts)]
    indexed = known.select("suggested", F.explode(F.array(*[F.struct(
        size.alias("size"), F.lit(i).alias("part"), F.substring("suggested", start + 1, end - start).alias("text"))
        for i, (start, end) in enumerate(cuts)])).alias("key"))
    probes = words.select("word", F.explode(F.sequence(
        F.greatest(F.char_length("word") - edits, F.lit(0)), F.char_length("word") + edits)).alias("size"))
    texts = []
    for i in range(parts):
        start, end = _segment(F.col("size"), i, parts)
        texts += [F.when((start + shift >= 0) & (end + shift <= F.char_length("word")), F.struct(
            "size", F.lit(i).alias("part"), F.substring("word", start + shift + 1, end - start).alias("text")))
            for shift in range(-edits, edits + 1)]
    probes = probes.select("word", F.explode(F.array_distinct(F.array_compact(F.array(*texts)))).alias("key"))
    return (probes.join(indexed, "key").select("word", "suggested").distinct()
            .withColumn("edits", F.levenshtein("word", "suggested")).filter(F.col("edits") <= edits))
