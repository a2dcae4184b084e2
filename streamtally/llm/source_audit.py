"""How far the sources of a language differ in the words they use.

Each task counts the terms of its documents with a translate table, a split and
a ``Counter`` per document, and adds them up per language and source before
anything is shuffled. Terms that enough documents of a language hold are kept
with the counts of all its sources in one row, so every pair of sources is
compared term by term without a join.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from streamtally.llm.terms import LETTERS, separator_table
from streamtally.session import ensure_checkpoint_dir, ship_package

TABLE = separator_table(LETTERS)
HELD = 400_000      # counted terms that a task holds before it passes them on
CELLS = 1_000_000   # counts that are compared at a time
UNIT = 10**9        # shares are whole numbers of billionths


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, in bounded portions."""
    totals: dict[tuple, list[int]] = {}
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            for term, times in Counter(text.translate(TABLE).split()).items():
                seen = totals.get((lang, source, term))
                if seen is None:
                    totals[lang, source, term] = [times, 1]
                else:
                    seen[0] += times
                    seen[1] += 1
            if len(totals) > HELD:
                yield _portion(totals)
                totals = {}
    if totals:
        yield _portion(totals)


def _portion(totals: dict[tuple, list[int]]) -> pa.RecordBatch:
    langs, sources, terms = zip(*totals)
    times, docs = zip(*totals.values())
    return pa.RecordBatch.from_arrays(
        [pa.array(langs), pa.array(sources), pa.array(terms, pa.binary()), pa.array(times), pa.array(docs)],
        ["lang", "source", "term", "times", "docs"])


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(UNIT * (counts + 2) / total), exact for totals below 9 * 10**15.

    Long division by thousands keeps every step within 64 bits.
    """
    rest, share = counts + 2, np.zeros_like(counts)
    whole, rest = np.divmod(rest, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digit
    return whole * UNIT + share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference of two shares over their sum, rounded down."""
    return (p - q) ** 2 // (p + q)


def _compare(langs: dict[str, dict], top: int):
    """Function that turns kept terms into parts of pair sums and the best terms of each source."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = defaultdict(list)
            for lang, term, places, times in zip(*(column.to_pylist() for column in batch.columns)):
                rows[lang].append((term, places, times))
            for lang, terms in rows.items():
                sources, totals = langs[lang]["sources"], np.array(langs[lang]["totals"])
                step = max(1, CELLS // len(sources))
                for start in range(0, len(terms), step):
                    yield _compare_terms(lang, terms[start:start + step], sources, totals, langs[lang]["total"], top)
    return compare


def _compare_terms(lang: str, terms: list[tuple], sources: list[str], totals: np.ndarray, total: int,
                   top: int) -> pa.RecordBatch:
    counts = np.zeros((len(sources), len(terms)), dtype=np.int64)
    at = {source: i for i, source in enumerate(sources)}
    for j, (_, places, times) in enumerate(terms):
        counts[[at[source] for source in places], j] = times
    p, q = shares(counts, totals[:, None]), shares(counts.sum(axis=0), total)
    out = []
    for i, source in enumerate(sources):
        sums = divergence(p[i], p).sum(axis=1).tolist()
        out += [(lang, source, "pair", other, value) for other, value in zip(sources, sums) if other != source]
        more = np.flatnonzero((counts[i] > 0) & (p[i] > q))
        value = divergence(p[i, more], q[more])
        if len(more) > top:
            high = value >= np.partition(value, -top)[-top]  # with all that are equal to the last
            more, value = more[high], value[high]
        best = sorted((-v, terms[j][0]) for j, v in zip(more.tolist(), value.tolist()))[:top]
        out += [(lang, source, "term", term, -v) for v, term in best]
    columns = list(zip(*out)) or [[]] * 5
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["lang", "source", "part", "item", "value"])


def audit_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                  least_docs: int = 10, top: int = 10) -> DataFrame:
    """Return ``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    Part ``pair`` ranks the other sources of the language by the divergence of
    their term shares. Part ``term`` ranks the ``top`` terms that the source
    uses more than the language does. Terms in fewer than ``least_docs``
    documents of a language do not count. Null languages, sources and texts
    are read as empty; a language without kept terms has pairs of value 0; a
    source without terms still has its pairs; repeated rows count each time.

    The list of sources, with one number each, is sent to every task. It is far
    smaller than the result, which has a row for every pair of them.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    read = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"),
                       text(text_col).cast("binary").alias("text"))
    groups = read.select("lang", "source").distinct().checkpoint()
    counts = (read.mapInArrow(_count_terms, "lang string, source string, term binary, times bigint, docs bigint")
              .groupBy("lang", "term", "source").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs")))
    kept = (counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "times")).alias("by"), F.sum("docs").alias("docs"))
            .filter(F.col("docs") >= least_docs)
            .select("lang", F.col("term").cast("string").alias("term"), F.col("by.source").alias("sources"),
                    F.col("by.times").alias("times")).checkpoint())

    terms = {r["lang"]: r["n"] for r in kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {(r["lang"], r["source"]): r["n"] for r in kept.select("lang", F.explode(F.arrays_zip("sources", "times")).alias("x"))
             .groupBy("lang", F.col("x.sources").alias("source")).agg(F.sum("x.times").alias("n")).collect()}
    langs: dict[str, dict] = {}
    for lang, source in sorted(tuple(r) for r in groups.collect()):
        if lang in terms:
            known = langs.setdefault(lang, {"sources": [], "totals": [], "total": 2 * terms[lang]})
            known["sources"].append(source)
            known["totals"].append(sizes.get((lang, source), 0) + 2 * terms[lang])
            known["total"] += sizes.get((lang, source), 0)

    found = kept.mapInArrow(_compare(langs, top), "lang string, source string, part string, item string, value bigint")
    others = groups.withColumnRenamed("source", "item")
    pairs = groups.join(others, "lang").filter("source <> item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("bigint").alias("value"))
    values = found.union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (values.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter((F.col("part") == "pair") | (F.col("rank") <= top)))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of every language in the documents table."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
