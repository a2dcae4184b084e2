"""Ranked lexical search: the best documents for each of many queries.

Each task turns its documents into postings of the terms that queries use.
For a query, the documents of a batch are grouped by which of its terms they
hold, one bit a term. What a group can score at most follows from the best
posting of each of its terms, so groups are scored from the most promising on
until no other can reach the ten best found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from streamtally.llm.terms import DIGITS, LETTERS, separator_table
from streamtally.session import ensure_checkpoint_dir, ship_package

TABLE = separator_table(LETTERS + DIGITS)
QUERY_CHARS = 20_000_000  # text of queries that one pass over the documents answers
LENGTH_PERCENT = 75       # how much of a document's relative length counts
NO_ID = 2**63 - 1         # stands for a null id, which so comes last among ties
FIRST_GROUPS = 16         # groups scored before the first look at what is left


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TABLE).split()


def _postings(index: dict[bytes, int]):
    """Function that gives each document's number of terms and its counts of indexed ones."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch.column(1).to_pylist():
                words = text.translate(TABLE).split() if text else []
                known = Counter(map(index.get, words))
                known.pop(None, None)
                sizes.append(len(words))
                terms += known
                counts += known.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int64())) for v in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists],
                                             ["id", "size", "terms", "counts"])
    return read


class Batch:
    """Postings of a batch of documents, sorted by term, with what each adds to a score."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = ids
        norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes * n_docs // n_terms
        docs = np.repeat(np.arange(len(ids)), np.diff(ends))
        order = np.argsort(terms, kind="stable")
        terms, self.docs, counts = terms[order], docs[order], counts[order]
        self.scores = weights[terms] * (10**9 * counts // (1000 * counts + 8 * norm[self.docs]))
        self.terms, starts = np.unique(terms, return_index=True)
        self.starts = np.append(starts, len(terms))
        self.best = np.maximum.reduceat(self.scores, starts) if len(terms) else starts

    def search(self, query: list[tuple[int, int]], top: int, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``top`` documents for (term, times) pairs, among ``known`` ones and this batch."""
        place = np.searchsorted(self.terms, [t for t, _ in query])
        held = [(p, times) for p, (t, times) in zip(place.tolist(), query) if p < len(self.terms) and self.terms[p] == t]
        if not held:
            return known
        masks = np.zeros((-(-len(held) // 64), len(self.ids)), dtype=np.uint64)
        for bit, (p, _) in enumerate(held):
            masks[bit // 64, self.docs[self.starts[p]:self.starts[p + 1]]] |= np.uint64(1 << bit % 64)
        group = np.zeros(len(self.ids), dtype=np.int64)
        for word in masks:
            kinds, inverse = np.unique(word, return_inverse=True)
            _, first, group = np.unique(group * len(kinds) + inverse, return_index=True, return_inverse=True)
        limit = sum(times * self.best[p] * ((masks[bit // 64, first] >> np.uint64(bit % 64)) & np.uint64(1)).astype(np.int64)
                    for bit, (p, times) in enumerate(held))
        ranked = np.argsort(-limit, kind="stable")
        rank = np.empty_like(ranked)
        rank[ranked] = np.arange(len(ranked))
        by_rank = np.argsort(rank[group], kind="stable")
        edges = np.searchsorted(rank[group][by_rank], np.arange(len(ranked) + 1))
        start, size = 0, FIRST_GROUPS
        while start < len(ranked):
            most = limit[ranked[start]]
            if most <= 0 or (len(known[0]) == top and most < known[0][-1]):
                break  # no document that is left can get in, not even by its id
            end = min(start + size, len(ranked))
            docs = np.sort(by_rank[edges[start]:edges[end]])
            scores = np.zeros(len(docs), dtype=np.int64)
            for bit, (p, times) in enumerate(held):
                have = np.flatnonzero((masks[bit // 64, docs] >> np.uint64(bit % 64)) & np.uint64(1))
                listed = slice(self.starts[p], self.starts[p + 1])
                scores[have] += times * self.scores[listed][np.searchsorted(self.docs[listed], docs[have])]
            found = scores > 0
            known = _best(np.concatenate([known[0], scores[found]]), np.concatenate([known[1], self.ids[docs[found]]]), top)
            start, size = end, 2 * size
        return known


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def _search(queries: list[list[tuple[int, int]]], weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    """Function that gives the best documents of its partition for each query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none)] * len(queries)
        for rows in batches:
            terms, counts = rows.column(2), rows.column(3)
            numbers = lambda column: column.to_numpy(zero_copy_only=False)
            batch = Batch(numbers(rows.column(0).fill_null(NO_ID)), numbers(rows.column(1)), numbers(terms.offsets),
                          numbers(terms.flatten()), numbers(counts.flatten()), weights, n_docs, n_terms)
            best = [batch.search(query, top, known) for query, known in zip(queries, best)]
        for query, (scores, ids) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)],
                                                 ["query", "id", "score"])
    return search


def _portions(queries: DataFrame) -> Iterator[list[tuple]]:
    """The queries as (id, text) in lists of bounded size."""
    portion, size = [], 0
    for row in queries.toLocalIterator():
        portion.append(tuple(row))
        size += len(row[1] or "")
        if size > QUERY_CHARS:
            yield portion
            portion, size = [], 0
    yield portion


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """Return ``(query_id, rank, id_col, score)``: the ``top`` documents for each query, by integer BM25 scores.

    A query's repeated terms count each time. Null texts have no terms;
    queries without matches have no rows. Repeated rows of ``docs`` rank
    beside each other, repeated queries are answered once, and documents
    without an id come last among equal scores. Ids are whole numbers.

    Queries are sent to all tasks in portions of bounded size; each portion
    takes one pass over the documents.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("query")).distinct()
    kind = asked.schema["query_id"].dataType.simpleString()
    results = None
    for portion in _portions(asked):
        counted = [Counter(terms_of(text)) for _, text in portion]
        index = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
        postings = texts.mapInArrow(_postings(index), "id long, size long, terms array<long>, counts array<long>").checkpoint()
        n_docs, n_terms = postings.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
        held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        weights = np.zeros(len(index), dtype=np.int64)
        for term, df in held:
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        numbered = [[(index[t], times) for t, times in terms.items()] for terms in counted]
        found = postings.filter("size > 0").mapInArrow(_search(numbered, weights, n_docs, n_terms, top), "query long, id long, score long")
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(portion)], f"query long, query_id {kind}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = (found.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= top).join(names, "query")
                  .select(F.col("query_id").alias(query_id), "rank", F.nullif("id", F.lit(NO_ID)).alias(id_col), "score"))
        results = ranked if results is None else results.union(ranked)
    return results


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
