"""Benchmark items that stand in documents, exactly or nearly.

A document is compared with an item through windows of the item's own length.
Windows and items get SimHash fingerprints over their words, whose eight-bit
blocks are looked up with up to two changed bits each: that meets every pair
within 23 bits, since among eight blocks one must then have at most two. The
exact similarity over weighted five-word shingles decides. Windows are built
where a shared shingle has the same place as in an item, and, as parts of an item
may stand in another order, wherever enough shared shingles lie close together.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from streamtally.session import ensure_checkpoint_dir

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 23
BLOCK_FLIPS = [0, *(1 << i for i in range(8)), *((1 << i) | (1 << j) for i, j in combinations(range(8), 2))]
LANES = 0x0000000100000001  # one counter for a low and one for a high bit


def _words(text: str) -> Column:
    """Lower-case runs of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), NOT_WORD), "")


def _shingles(words: Column) -> Column:
    """Hashes of the five-word shingles; none for shorter texts."""
    at = lambda i: F.get(words, i)
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - SHINGLE + 1, F.lit(0))),
                       lambda w, i: F.xxhash64(w, *[at(i + k) for k in range(1, SHINGLE)]))


def _weighted(shingles: Column) -> Column:
    """A set that holds a shingle as often as it occurs, by numbering its occurrences."""
    ordered = F.sort_array(shingles)
    return F.transform(ordered, lambda h, i: F.xxhash64(h, i - F.array_position(ordered, h)))


def _fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """SimHash over the words of each row of ``texts(*keys, words)``."""
    hashed = texts.select(*keys, F.explode("words").alias("word")).withColumn("h", F.xxhash64("word"))
    counts = hashed.groupBy(*keys).agg(F.count("*").alias("n"), *[
        F.sum(F.shiftrightunsigned("h", b).bitwiseAND(F.lit(LANES))).alias(f"s{b}") for b in range(32)])
    bits = F.lit(0).cast("long")
    for b in range(32):
        low = (F.col(f"s{b}").bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("n")).cast("long")
        high = (F.shiftrightunsigned(f"s{b}", 32) * 2 > F.col("n")).cast("long")
        bits = bits.bitwiseOR(F.shiftleft(low, b)).bitwiseOR(F.shiftleft(high, b + 32))
    return counts.select(*keys, bits.alias("print"))


def _blocks(flips: list[int]) -> Column:
    """The eight blocks of a fingerprint, each with the given bits changed."""
    def block(b: int) -> Column:
        bits = F.shiftrightunsigned("print", 8 * b).bitwiseAND(F.lit(255))
        return F.transform(F.array(*map(F.lit, flips)), lambda f: F.struct(
            F.lit(b).alias("block"), bits.bitwiseXOR(f.cast("long")).alias("bits")))

    return F.explode(F.flatten(F.array(*map(block, range(8)))))


def _dense_starts(shared: DataFrame) -> DataFrame:
    """Starts of the windows that hold enough of the shared shingles ``(content, length, size, pos)`` to be similar.

    A window loses nothing when it moves on to its first shared shingle, and
    gains nothing by moving past that one unless another enters at its end. So
    the starts are those shared shingles before which another has just entered.
    """
    width = F.col("size") - SHINGLE + 1
    order = Window.partitionBy("content", "length", "size").orderBy("x", F.desc("step"))
    events = (shared.select("content", "length", "size", "pos").distinct()
              .select("content", "length", "size", F.inline(F.array(
                  F.struct((F.col("pos") - width + 1).alias("x"), F.lit(1).alias("step")),
                  F.struct(F.col("pos").alias("x"), F.lit(-1).alias("step")))))
              .withColumns({"entered": F.lag("step").over(order) == 1,
                            "held": F.sum("step").over(order.rowsBetween(Window.unboundedPreceding, -1))}))
    least = SIMILARITY / 2 * (width + F.least("length", "size") - SHINGLE + 1) - 1e-6
    return events.filter((F.col("step") == -1) & F.col("entered") & (F.col("held") >= least)).select(
        "content", "length", "size", F.col("x").alias("start"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return ``(id_col, item_col, first_word, n_words, similarity)`` for each document that holds an item.

    One row per document and item, for the most similar place. Similarity is
    the share of weighted shingles that the window and the item have in common,
    0.8 or more. Items of fewer than five words cannot be told from chance and
    match nothing, like null and empty texts. Repeated documents are each
    reported once per distinct id; repeated items count once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = (benchmark.select(F.col(item_col).alias("item"), _words(item_text_col).alias("words")).distinct()
             .withColumns({"size": F.size("words"), "shingles": _shingles(F.col("words"))})
             .filter(F.size("shingles") > 0).withColumn("item_no", F.xxhash64("item", "words")).checkpoint())
    probes = items.select("size", F.posexplode("shingles").alias("at", "shingle")).distinct()

    content = F.md5(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(content.alias("content"), _words(text_col).alias("words"))
    shared = (texts.select("content", F.size("words").alias("length"), F.posexplode(_shingles(F.col("words"))).alias("pos", "shingle"))
              .join(probes, "shingle").select("content", "length", "size", "pos", "at").distinct().checkpoint())
    starts = (shared.select("content", "length", "size", (F.col("pos") - F.col("at")).alias("start")).union(_dense_starts(shared))
              .select("content", "size", F.greatest(F.lit(0), F.least("start", F.col("length") - F.col("size"))).alias("start"))
              .distinct())
    places = starts.groupBy("content").agg(F.collect_list(F.struct("start", "size")).alias("places"))
    windows = (texts.join(places, "content").dropDuplicates(["content"])
               .select("content", "words", F.explode("places").alias("p"))
               .select("content", "p.start", "p.size", F.slice("words", F.col("p.start") + 1, F.col("p.size")).alias("words"))
               .checkpoint())

    sought = (_fingerprints(items, "item_no", "size").select("item_no", "size", "print", _blocks(BLOCK_FLIPS).alias("b"))
              .select("item_no", "size", F.col("print").alias("item_print"), "b.block", "b.bits"))
    close = (_fingerprints(windows, "content", "start", "size").select("content", "start", "size", "print", _blocks([0]).alias("b"))
             .select("content", "start", "size", "print", "b.block", "b.bits").join(sought, ["size", "block", "bits"])
             .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
             .select("content", "start", "size", "item_no").distinct())
    own, common = F.col("window_shingles"), F.size(F.array_intersect("window_shingles", "item_shingles"))
    verified = (close.join(windows.select("content", "start", "size", _weighted(_shingles(F.col("words"))).alias("window_shingles")),
                           ["content", "start", "size"])
                .join(items.select("item_no", "item", _weighted(F.col("shingles")).alias("item_shingles")), "item_no")
                .withColumn("similarity", 2 * common / (F.size(own) + F.size("item_shingles")))
                .filter(F.col("similarity") >= SIMILARITY)
                .groupBy("content", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "size")).alias("best")))
    return (docs.select(F.col(id_col).alias("id"), content.alias("content")).distinct().join(verified, "content").select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.back")).alias("first_word"),
        F.col("best.size").alias("n_words"), "best.similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item; null texts stay."""
    content = F.md5(F.coalesce(F.col(text_col), F.lit("")))
    by_content = docs.select(content.alias("own_content"), F.col(text_col).alias("own_text"))
    found = find_contamination(by_content, benchmark, "own_content", "own_text").select("own_content").distinct()
    return (docs.select(F.struct("*").alias("doc"), content.alias("own_content"))
            .join(found, "own_content", "left_anti").select("doc.*"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
