"""Turns the documents table into token ids ready for training.

Each stage gets what the one before it kept, as a table of its own, so no stage
is computed twice, and a run that is given the folder of a failed one goes on
from the last table that was finished there.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from streamtally.llm import bpe, decontamination, line_dedup, quality_rules, simhash
from streamtally.session import run_folder
from streamtally.sources.storage import write_once

SHINGLE = 3   # words per SimHash shingle
DISTANCE = 2  # differing fingerprint bits up to which documents are linked


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules accept."""
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those with no text left go."""
    left = line_dedup.drop_repeated_lines(docs).filter(F.col("text").rlike(r"\S") | (F.col("n_dropped") == 0))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    row = F.struct(F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("content"))
    first = (simhash.near_duplicates(docs.select(row.alias("row"), "text"), "row", "text", SHINGLE, DISTANCE)
             .filter("row = component_id").select("row").distinct())
    return (docs.select(row.alias("row"), F.struct(*docs.columns).alias("doc")).join(first, "row", "left_semi")
            .dropDuplicates(["row"]).select("doc.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of each document, and whether they decode to its exact text."""
    ranks = bpe.share_ranks(spark, bpe.default_ranks())
    return (docs.select("doc_id", "lang", "source", "text", bpe.encode(F.col("text"), ranks).alias("ids"))
            .select("doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    (bpe.decode(F.col("ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")).alias("exact")))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the last table; tables finished in ``out_dir`` are kept."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), out_dir or run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = write_once(spark, f"{folder}/{name}", partial(stage, spark, docs, sf_dir))
    return docs
