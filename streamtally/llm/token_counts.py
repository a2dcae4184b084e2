"""Token counts of texts under a unigram vocabulary.

The best segmentation of a word ends in some piece, and what stands before it
is a prefix of the word, so forward scores belong to prefixes. The distinct
words of a batch are walked as a trie, in sorted order: a word takes over the
scores of the prefix it shares with the word before it and computes only the
rest. The count at its last character is the word's number of tokens.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from streamtally.session import ship_package

WORD_START = "▁"
UNKNOWN = -20.0      # log-probability of each byte of a character without a piece
KEPT = 500_000       # words in one generation of a worker's memory
KEPT_CHARS = 64      # longer words are counted each time they occur


def piece_scores(model_path: str) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece vocabulary.

    A unigram model states them. A BPE model states merge ranks instead, from
    which they follow by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    if all(score == int(score) for _, score in pieces):
        return {piece: -math.log(10 - score) for piece, score in pieces}
    return dict(pieces)


class TrieCounter:
    """Token counts per word, remembered within bounds."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.known: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text."""
        words = [t.split() if t else [] for t in texts]
        fresh = set().union(*words).difference(self.known)
        counts = {w: self.older[w] for w in fresh if w in self.older}
        counts.update(self.walk(sorted(fresh.difference(counts))))
        if len(self.known) + len(counts) > KEPT:
            # Words of this batch that stand in the full generation must stay at hand.
            self.older, self.known = self.known, {w: self.known[w] for ws in words for w in ws if w in self.known}
        self.known.update(counts)
        totals = [sum(map(self.known.__getitem__, ws)) for ws in words]
        for word in counts:
            if len(word) > KEPT_CHARS:
                del self.known[word]
        return totals

    def walk(self, words: list[str]) -> dict[str, int]:
        """Token counts of distinct words in sorted order."""
        found, before = {}, ""
        best, tokens = [0.0], [0]
        score_of, longest = self.scores.get, self.longest
        for word in words:
            marked = WORD_START + word
            shared = len(os.path.commonprefix((before, marked)))
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                size = len(marked[end - 1].encode())
                top, least = best[end - 1] + size * UNKNOWN, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = score_of(marked[start:end])
                    if score is not None:
                        total, n = best[start] + score, tokens[start] + 1
                        if total > top or total == top and n < least:
                            top, least = total, n
                best.append(top)
                tokens.append(least)
            found[word], before = tokens[-1], marked
        return found


@lru_cache(maxsize=1)
def _counter(scores: Broadcast) -> TrieCounter:
    return TrieCounter(scores.value)


def token_count(text: Column, scores: Broadcast) -> Column:
    """Number of tokens of a string column; 0 for null, empty and blank texts."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(scores).count(texts.tolist()), dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model_path: str | None = None, text_col: str = "text") -> DataFrame:
    """Append ``n_tokens`` to every row of ``docs``, in place of a column of that name.

    The vocabulary defaults to the 32k pieces in the folder that
    ``TOKENIZER_DIR`` names; it is sent to the executors whole, and its size
    does not depend on the corpus.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.withColumn("n_tokens", token_count(F.col(text_col), spark.sparkContext.broadcast(piece_scores(path))))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).drop("text")
