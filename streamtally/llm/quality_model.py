"""Document quality by co-training on two views.

One classifier sees the text, the other what is known about the document (its
source, language and length). Few documents are labelled, so in each round the
classifiers label unlabelled documents for each other, each where it is sure.
Both are then calibrated on documents held out from training, and their
log-odds are added up to score the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from streamtally.session import ship_package

LABELLED = 4_000     # labelled documents used for training and calibration, at most
TAUGHT = 4_000       # documents, drawn from all, that the classifiers label for each other in a round
ROUNDS = 3
SURE = 0.97
BYTE_PAIRS = 512     # hashed two-byte frequencies in the text view
CHUNK = 1 << 20      # bytes counted at a time


def text_view(text: bytes | None) -> np.ndarray:
    """Frequencies of hashed byte pairs, and how much the words vary."""
    text = text or b""
    counts = np.zeros(BYTE_PAIRS)
    for start in range(0, len(text), CHUNK):
        part = np.frombuffer(text[start:start + CHUNK + 1], np.uint8).astype(np.int64)
        counts += np.bincount((part[:-1] * 31 + part[1:] * 17) % BYTE_PAIRS, minlength=BYTE_PAIRS)
    words = text.split()
    varied = len(set(words)) / len(words) if words else 0.0
    return np.append(np.sqrt(counts / max(1, len(text))), [varied, np.log1p(len(words))]).astype("<f4")


def metadata_view(source: str | None, lang: str | None, size: int | None) -> np.ndarray:
    """Hashed source and language, and the length by powers of two."""
    view = np.zeros(112, "<f4")
    view[zlib.crc32((source or "").encode()) % 64] = 1
    view[64 + zlib.crc32((lang or "").encode()) % 16] = 1
    view[80 + min(31, max(0, int(size or 0)).bit_length())] = 1
    return view


class Classifier:
    """Ridge-regularised logistic regression with calibrated log-odds."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> Classifier:
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        self.slope, self.shift = 1.0, 0.0
        self.weights = _logistic(self._scaled(x), y, 10.0)
        return self

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        odds = self._scaled(x) @ self.weights
        self.slope, self.shift = _logistic(np.stack([odds, np.ones(len(x))], 1), y, 1.0)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.slope * (self._scaled(x) @ self.weights) + self.shift, -15, 15)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([(x - self.mean) / self.scale, np.ones((len(x), 1))], 1)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Newton steps for the weights of a logistic regression."""
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def _stacked(views: Iterable[bytes]) -> np.ndarray:
    return np.stack([np.frombuffer(v, "<f4") for v in views]).astype(np.float64)


def _views(models: list[Classifier] | None = None) -> Column:
    """Both views of each document and, given the classifiers, the log-odds that each finds in its own."""
    @F.pandas_udf("struct<text: binary, metadata: binary, by_text: double, by_metadata: double>")
    def views(texts: pd.Series, sources: pd.Series, langs: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"text": [text_view(t).tobytes() for t in texts], "metadata": [
            metadata_view(s, g, None if pd.isna(n) else n).tobytes() for s, g, n in zip(sources, langs, sizes)]}, dtype=object)
        for name, i in (("by_text", 0), ("by_metadata", 1)):
            known = models is not None and len(out)
            out[name] = models[i].log_odds(_stacked(out.iloc[:, i])) if known else np.zeros(len(out))
        return out

    return views(F.col("text").cast("binary"), "source", "lang", F.col("n_chars").cast("long"))


def _taught(docs: DataFrame, size: int, models: list[Classifier], turn: int) -> list:
    """Documents that either classifier is sure of, drawn evenly from all ``size`` of them, others in each turn.

    The draw depends on the id alone, so Spark makes it before it scores, and
    what reaches the driver does not grow with the corpus.
    """
    place = F.xxhash64("doc_id", F.lit(turn))
    drawn = F.pmod(place, F.lit(1 << 40)) < int((1 << 40) * min(1.0, 2 * TAUGHT / max(1, size)))
    sure = float(np.log(SURE / (1 - SURE)))
    scored = docs.filter(F.col("doc_id").isNotNull() & drawn).select("doc_id", _views(models).alias("v")).select("doc_id", "v.*")
    return (scored.filter((F.abs("by_text") > sure) | (F.abs("by_metadata") > sure))
            .orderBy(place, "doc_id").limit(TAUGHT).collect())


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[list[Classifier], float] | float:
    """One classifier per view and the log-odds of a good document; the latter alone without labels of both kinds.

    At most ``LABELLED`` labelled rows are used, a third of them for
    calibration only. In each round both classifiers score documents drawn from
    the whole corpus, and what one is sure of teaches the other.
    """
    marked = (labels.select("doc_id", F.col("quality").cast("int").alias("label")).dropna()
              .groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    rows = (docs.join(F.broadcast(marked), "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "label", _views().alias("v")).select("doc_id", "label", "v.*").collect())
    rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), str(r.doc_id)))
    y = np.array([r.label for r in rows], dtype=np.int64)
    good, bad = int((y == 1).sum()), int((y == 0).sum())
    if min(good, bad) < 6:
        return float(np.log((good + 1) / (bad + 1)))
    views = [_stacked([r[name] for r in rows]) for name in ("text", "metadata")]
    held = np.arange(len(y)) % 3 == 0
    labelled = {r.doc_id for r in rows}
    size = docs.count()
    known = own = [(v[~held], y[~held]) for v in views]
    for turn in range(ROUNDS):
        taught = [r for r in _taught(docs, size, [Classifier().fit(*k) for k in known], turn) if r.doc_id not in labelled]
        known = list(own)
        for pupil, view, teacher in ((0, "text", "by_metadata"), (1, "metadata", "by_text")):
            lesson = [r for r in taught if abs(r[teacher]) > np.log(SURE / (1 - SURE))]
            if lesson:
                known[pupil] = (np.concatenate([own[pupil][0], _stacked([r[view] for r in lesson])]),
                                np.concatenate([own[pupil][1], [int(r[teacher] > 0) for r in lesson]]))
    models = [Classifier().fit(*k) for k in known]
    for model, view in zip(models, views):
        model.calibrate(view[held], y[held])
    return models, float(np.log((good + 1) / (bad + 1)))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``(doc_id, score, kept)`` for every row of ``docs(doc_id, text, source, lang, n_chars)``.

    ``score`` is the probability that a document is good. ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad); of contradicting labels the
    worse holds. Nulls anywhere count as empty values. Without labels of both
    kinds every document gets the share of good labels as its score.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", "source", "lang", "n_chars")
    fitted = fit_quality(docs, labels)
    if isinstance(fitted, float):
        score = F.lit(1 / (1 + np.exp(-fitted)))
    else:
        models, prior = fitted

        @F.pandas_udf("double")
        def probability(texts: pd.Series, sources: pd.Series, langs: pd.Series, sizes: pd.Series) -> pd.Series:
            if not len(texts):
                return pd.Series([], dtype=float)
            metadata = [metadata_view(s, g, None if pd.isna(n) else n) for s, g, n in zip(sources, langs, sizes)]
            odds = models[0].log_odds(np.stack([text_view(t) for t in texts])) + models[1].log_odds(np.stack(metadata)) - prior
            return pd.Series(1 / (1 + np.exp(-odds)))

        score = probability(F.col("text").cast("binary"), "source", "lang", F.col("n_chars").cast("long"))
    return docs.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= threshold)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learnt from the labels table."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
