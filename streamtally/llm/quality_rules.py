"""Document quality from rules that vote, weighed by their estimated accuracy.

Filters that demand every rule to pass drop good texts whenever one rule errs.
Here each rule votes good or bad, or abstains where it knows nothing, and
expectation-maximisation over the votes of the whole corpus estimates how
often each rule is right. A document is kept by its posterior probability of
being good. Everything runs in built-in column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from streamtally.session import ensure_checkpoint_dir

SPACES = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
ROUNDS = 50
UNSEEN = 0.01  # documents that stand in for a kind of vote never seen, so its odds stay finite

#: Rule name: (measure, good when, bad when) over the columns of ``text_statistics``.
RULES = {
    "length": ("n_words", "x >= 100", "x < 50"),
    "word_length": ("word_chars / nullif(n_words, 0)", "x between 3 and 12", "x < 2 or x > 20"),
    "symbols": ("n_symbols / nullif(n_words, 0)", "x < 0.05", "x > 0.2"),
    "repeated_lines": ("n_dup_lines / nullif(n_lines, 0)", "x < 0.1", "x > 0.3"),
    "repeated_words": ("n_repeat_words / nullif(n_words, 0)", "x < 0.2", "x > 0.4"),
    "shouting": ("n_shouted / nullif(n_words, 0)", "x < 0.1", "x > 0.3"),
    "sentences": ("n_ended_lines / nullif(n_lines, 0)", "x > 0.6", "x < 0.2"),
}


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Append word, symbol, line and repetition counts of a text column.

    Columns of ``docs`` with the names of the counts are replaced. A null text
    counts as no words. Words are runs of characters other than
    ASCII white space; lines are cut at line feeds.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, lines, windows = F.col("_words"), F.col("_lines"), F.col("_windows")
    visible = docs.withColumns({
        "_words": F.array_remove(F.split(text, SPACES), ""),
        "_lines": F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_shouted": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("long"),
        "n_ended_lines": F.regexp_count(text, F.lit(r"(?m)[.!?:;\"')]\s*$")).cast("long"),
    }).withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "_windows": F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(
            w, F.get(words, i + 1), F.get(words, i + 2))),
    })
    return visible.withColumns({
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "_placed": F.when(F.size(windows) > F.size(F.array_distinct(windows)), F.sort_array(
            F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    }).withColumn("_repeats", _repeated_starts(F.col("_placed"))).withColumn("n_repeat_words", F.coalesce(_covered("_repeats"), F.lit(0)).cast("long")).drop(
        "_words", "_lines", "_windows", "_placed", "_repeats")


def _repeated_starts(placed: Column) -> Column:
    """Ascending positions of the hashes that have an equal neighbour in ``placed``, which is sorted by hash."""
    repeated = F.filter(placed, lambda p, k: (p["h"] == F.get(placed, k + 1)["h"]) | (
        (k > 0) & (p["h"] == F.get(placed, k - 1)["h"])))
    return F.sort_array(F.transform(repeated, lambda p: p["i"]))


def _covered(starts: str) -> Column:
    """Words that lie in the three-word windows at the given ascending starts."""
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, p: F.struct(
        (s["n"] + p + 3 - F.greatest(s["end"], p)).alias("n"), (p + 3).alias("end")), lambda s: s["n"])


def votes() -> dict[str, Column]:
    """Per rule: 1 for good, -1 for bad, 0 to abstain."""
    return {f"vote_{name}": F.expr(
        f"case when {good.replace('x', f'({measure})')} then 1 when {bad.replace('x', f'({measure})')} then -1 else 0 end")
        for name, (measure, good, bad) in RULES.items()}


def fit_rules(statistics: DataFrame) -> tuple[float, list[tuple[float, float]]]:
    """Estimate the log-odds that each vote carries, from all documents that do not fail outright.

    Documents are counted by vote pattern, of which there are at most
    3 ** len(RULES); only these counts reach the driver. Returns the prior
    log-odds of a good document and, per rule, those of a good and a bad vote.
    """
    columns = votes()
    rows = statistics.filter(~_fails()).select(*[c.alias(n) for n, c in columns.items()]).groupBy(*columns).count().collect()
    patterns = [(tuple(r)[:-1], r["count"]) for r in rows]
    total = sum(n for _, n in patterns)
    if not total:
        return 0.0, [(0.0, 0.0)] * len(columns)
    good = [0.001 if min(p) < 0 else 0.999 for p, _ in patterns]  # at first, any bad vote counts
    for _ in range(ROUNDS):
        weight_good = sum(g * n for g, (_, n) in zip(good, patterns))
        prior = math.log((weight_good + 1) / (total - weight_good + 1))
        weights = []
        for j in range(len(columns)):
            seen = [(g, p[j], n) for g, (p, n) in zip(good, patterns) if p[j]]
            right = sum(g * n for g, v, n in seen if v > 0) + UNSEEN
            missed = sum(g * n for g, v, n in seen if v < 0) + UNSEEN
            fooled = sum((1 - g) * n for g, v, n in seen if v > 0) + UNSEEN
            caught = sum((1 - g) * n for g, v, n in seen if v < 0) + UNSEEN
            is_good, is_bad = right + missed, fooled + caught
            weights.append((max(0.0, math.log(right / is_good * is_bad / fooled)),
                            min(0.0, math.log(missed / is_good * is_bad / caught))))
        good = [1 / (1 + math.exp(-max(-500, min(500, prior + sum(
            w[0] if v > 0 else w[1] if v < 0 else 0.0 for w, v in zip(weights, p)))))) for p, _ in patterns]
    return prior, weights


def _fails() -> Column:
    """Whether a text is too short or mostly repeats itself, whatever the rules say."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge(statistics: DataFrame, fitted: tuple[float, list[tuple[float, float]]], threshold: float = 0.5) -> DataFrame:
    """Append ``base_failed``, ``quality`` (posterior probability of being good) and ``kept``.

    Texts with under 50 words, or with over half of their words in repeated
    three-word windows, fail outright.
    """
    prior, weights = fitted
    odds = F.lit(prior)
    for vote, (if_good, if_bad) in zip(votes().values(), weights):
        odds = odds + F.when(vote > 0, F.lit(if_good)).when(vote < 0, F.lit(if_bad)).otherwise(F.lit(0.0))
    return (statistics.withColumn("base_failed", _fails()).withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text passes, with their own columns only.

    The rules are fitted on all rows; null, empty and short texts fail.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    whole = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    # Stored once with its statistics, a row is judged where it lies: nothing is computed twice or joined.
    statistics = text_statistics(whole).drop("text").checkpoint()
    return judge(statistics, fit_rules(statistics)).filter("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, posterior quality and verdict for every document."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    statistics = text_statistics(docs).drop("text").checkpoint()
    return judge(statistics, fit_rules(statistics)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
