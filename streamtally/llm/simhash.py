"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, bit by bit, the majority over the hashes of a text's word
shingles, so texts that share most shingles differ in few bits. Fingerprints
within a small Hamming distance are found by the pigeonhole principle: cut
into blocks, a close pair must agree on all but ``distance`` of them, so an
equality join on the agreeing blocks meets every close pair, and the distance
is then verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from streamtally.llm.components import connected_components
from streamtally.session import ensure_checkpoint_dir, ship_package

SEED = 42
CHUNK = 1 << 16  # shingles hashed at a time, which bounds the memory of a long text
BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_SLOT = np.arange(8, dtype=np.int64) * 256


def simhash(text: bytes | None, shingle: int) -> int:
    """Fingerprint of one UTF-8 text as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()  # bytes: only A-Z change, only ASCII space cuts
    if not words:
        return 0
    if len(words) < shingle:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        total = len(words) - shingle + 1
    hashes = (xxhash.xxh64_intdigest(s, SEED) for s in shingles)
    ones = np.zeros((8, 8), dtype=np.int64)
    for start in range(0, total, CHUNK):
        part = np.fromiter(hashes, np.uint64, min(CHUNK, total - start))
        slots = part.astype("<u8").view(np.uint8).reshape(-1, 8) + BYTE_SLOT
        ones += np.bincount(slots.ravel(), minlength=2048).reshape(8, 256) @ BIT_OF_BYTE
    return int(np.packbits((ones * 2 > total).ravel(), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Column of SimHash fingerprints (bigint) of a string column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def block_masks(blocks: int, distance: int) -> list[int]:
    """Signed 64-bit masks that each keep ``blocks - distance`` of the blocks."""
    cuts = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - distance):
        bits = sum(((1 << (cuts[b + 1] - cuts[b])) - 1) << cuts[b] for b in kept)
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    return masks


def close_pairs(prints: DataFrame, distance: int = 2, blocks: int = 5) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct fingerprints at most ``distance`` bits apart.

    ``prints`` has one column of distinct fingerprints. With more blocks than
    ``distance + 1`` the join key is longer (38 bits or more for 5 blocks and
    2 bits), so unrelated fingerprints rarely meet at any corpus size.
    """
    value = prints.columns[0]
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col(value).bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(block_masks(blocks, distance))]))
    keyed = prints.select(F.col(value).alias("a"), keys.alias("k")).select("a", "k.part", "k.bits")
    return (keyed.join(keyed.withColumnRenamed("a", "b"), ["part", "bits"])
            .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 2) -> DataFrame:
    """Return ``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    Rows whose fingerprints are linked, directly or through others, share the
    smallest id among them as ``component_id``. Identical fingerprints are one
    node of the graph, so thousands of copies cost one row there. Null and
    wordless texts have fingerprint 0 and are linked like any other. A row
    with a null id is grouped too, but never names its group; a group with
    null ids only has a null ``component_id``. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    marked = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("print")).checkpoint()
    nodes = marked.groupBy("print").agg(F.min("id").alias("least")).checkpoint()
    roots = connected_components(close_pairs(nodes.select("print"), distance))
    rooted = (nodes.join(roots, nodes["print"] == roots["node"], "left")
              .select("print", "least", F.coalesce("root", "print").alias("root")))
    names = rooted.groupBy("root").agg(F.min("least").alias("component"))
    groups = rooted.join(names, "root").select("print", "component")
    return marked.join(groups, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), F.col("component").alias("component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
