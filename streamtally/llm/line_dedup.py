"""Removal of lines that repeat an earlier line, up to one changed word.

Two lines are within one word edit when deleting one word makes them equal:
the same position for a replaced word, or one line's variant equal to the other
line for an added one. So every line emits its deletion variants as hashed
keys, equal keys meet, the edit distance is verified, and the earliest line
stays. A line can only have such a partner if it shares its first or last half
with another line; all others are spared the variants.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from streamtally.session import ensure_checkpoint_dir

SPACES = r"[\x20\x09-\x0D]+"
UNEVEN = ["  ", "\t", "\v", "\f", "\r"]  # within a line, all but single spaces between words
NEAR_WORDS = 10  # from here on a line may differ in one word; shorter ones must be equal


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(row, id, text)``: rows with equal id and text share one key."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.xxhash64(F.col(id_col), text).alias("row"), F.col(id_col).alias("id"), text.alias("text"))


def _has_words(raw: Column, count: int) -> Column:
    """Whether a line has ``count`` words or more; reads no further than that, and never goes back."""
    return raw.rlike(r"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){%d}[^\x20\x09-\x0D]" % (count - 1))


def _plain(raw: Column) -> Column:
    """The words of a line joined by single spaces; most lines are so already."""
    uneven = reduce(Column.__or__, [raw.contains(s) for s in UNEVEN], raw.startswith(" ") | raw.endswith(" "))
    return F.when(uneven, F.trim(F.regexp_replace(raw, SPACES, " "))).otherwise(raw)


def _half_keys() -> list[Column]:
    """Hashes of a line's first and last halves, cut so that lines one word apart share one.

    A half leaves out the middle word of an odd number; an even number is also
    cut one word shorter, as it meets lines with one word less.
    """
    n = F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" "), F.lit(""))) + 1
    half = F.floor(n / 2).cast("int")
    part = lambda count: F.call_function("substring_index", F.col("words"), F.lit(" "), count)
    return [F.when((n >= NEAR_WORDS) & fits, F.xxhash64(F.lit(side), part(count)))
            for fits, a in ((F.lit(True), half), (n % 2 == 0, half - 1)) for side, count in (("first", a), ("last", -a))]


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(row, at)`` of every line that repeats an earlier one; blank lines never do.

    Earlier means a smaller id, then an earlier line; a null id comes last.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed, keys = _keyed(docs, id_col, text_col), _half_keys()
    halves = [f"half{i}" for i in range(4)]
    lines = (keyed.select("row", "id", F.posexplode(F.split("text", "\n")).alias("at", "raw"))
             .filter(_has_words(F.col("raw"), 1)).withColumn("words", _plain(F.col("raw")))
             .select("row", "id", "at", F.xxhash64("words").alias("line"), F.xxhash64("raw").alias("raw"),
                     *[key.alias(k) for k, key in zip(halves, keys)]))
    place = F.struct(F.col("id").isNull().alias("none"), "id", "row", "at")
    distinct = lines.groupBy("line").agg(F.min(place).alias("first"), F.min("raw").alias("raw"), (F.count("*") > 1).alias("again"),
                                         *[F.min(k).alias(k) for k in halves]).filter("again OR half0 IS NOT NULL").checkpoint()
    half = distinct.select("line", F.explode(F.array(*halves)).alias("half")).dropna()
    shared = half.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a <> b").select("half")
    hopeful = distinct.select("line", "first", "raw").join(half.join(shared, "half").select("line").distinct(), "line")
    texts = (keyed.select(F.explode(F.split("text", "\n")).alias("text")).filter(_has_words(F.col("text"), NEAR_WORDS))
             .select("text", F.xxhash64("text").alias("raw")).join(hopeful, "raw").dropDuplicates(["line"]).orderBy("first")
             .select(F.monotonically_increasing_id().alias("rank"), "line",
                     F.split(_plain(F.col("text")), " ").alias("words")).checkpoint())
    near = texts.join(_earlier_neighbours(texts.select("rank", "words")), "rank").select("line").checkpoint()
    # Of a line that is near an earlier one no copy stays, of any other the first.
    marked = (distinct.filter("again").join(near, "line", "left_anti").select(
        "line", F.col("first.row").alias("first_row"), F.col("first.at").alias("first_at"))
              .unionByName(near, allowMissingColumns=True))
    return (lines.select("line", "row", "at").join(marked, "line")
            .filter(~(F.col("row").eqNullSafe(F.col("first_row")) & F.col("at").eqNullSafe(F.col("first_at"))))
            .select("row", "at").distinct())


def _earlier_neighbours(texts: DataFrame) -> DataFrame:
    """Ranks of the lines of ``(rank, words)`` that are one word edit from a line of smaller rank."""
    whole = Window.partitionBy("rank")
    before = whole.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    # A line's hash is the exclusive or of its words' hashes with their places, so a
    # deletion variant is what stands before the gap and what moves up behind it.
    # Lines are dealt out by rank before they are cut into words, which then stay in place.
    variants = (texts.repartition("rank").select("rank", F.posexplode("words").alias("i", "word"))
                .select("rank", "i", F.xxhash64("word", "i").alias("own"), F.xxhash64("word", F.col("i") - 1).alias("moved"))
                .select("rank", "i", F.bit_xor("own").over(whole).alias("all"),
                        F.bit_xor("own").over(before).bitwiseXOR(F.col("own")).bitwiseXOR(F.bit_xor("moved").over(whole))
                        .bitwiseXOR(F.bit_xor("moved").over(before)).alias("key")))
    whole_lines = variants.filter("i = 0").select(F.col("all").alias("key"), "rank")
    gaps = variants.select("key", "rank", "i")
    least = lambda rows, *by: rows.groupBy(*by).agg(F.min("rank").alias("partner"))
    replaced = gaps.join(least(gaps, "key", "i"), ["key", "i"])
    pairs = (replaced.select("rank", "partner")
             .union(whole_lines.join(least(gaps, "key"), "key").select("rank", "partner"))
             .union(gaps.join(least(whole_lines, "key"), "key").select("rank", "partner"))
             .filter("partner < rank").distinct())
    return (pairs.join(texts, "rank")
            .join(texts.select(F.col("rank").alias("partner"), F.col("words").alias("other")), "partner")
            .filter(_one_word_apart(F.col("words"), F.col("other"))).select("rank").distinct())


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two lines are equal around the first word in which they differ."""
    differ = F.filter(F.sequence(F.lit(0), F.least(F.size(a), F.size(b))), lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))
    first = F.coalesce(F.get(differ, F.lit(0)), F.least(F.size(a), F.size(b)))
    rest = lambda words, start: F.slice(words, start + 1, F.size(words))
    return (F.when(F.size(a) == F.size(b), rest(a, first + 1) == rest(b, first + 1))
            .when(F.size(a) == F.size(b) + 1, rest(a, first + 1) == rest(b, first))
            .when(F.size(a) + 1 == F.size(b), rest(a, first) == rest(b, first + 1)).otherwise(False))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the rows of ``docs`` with repeated lines taken out of the text, and their number as ``n_dropped``.

    Of lines that are equal, or one word apart if long, the earliest in the
    corpus stays. Blank lines all stay. White space between words does not count. Rows with equal id
    and text are one document, so repeated rows keep the same lines. Null texts
    stay null. An existing column named ``n_dropped`` is replaced.
    """
    gone = repeated_lines(docs, id_col, text_col).groupBy("row").agg(F.collect_list("at").alias("gone"))
    columns = [c for c in docs.columns if c != "n_dropped"]
    keyed = docs.select(F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).alias("row"),
                        F.struct(*columns).alias("doc"))
    left = F.array_join(F.filter(F.split(f"doc.{text_col}", "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    return keyed.join(gone, "row", "left").select(
        *[F.when(F.col("gone").isNull(), F.col(f"doc.{c}")).otherwise(left).alias(c) if c == text_col
          else F.col(f"doc.{c}").alias(c) for c in columns],
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated lines taken out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
