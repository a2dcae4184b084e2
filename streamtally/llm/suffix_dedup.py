"""Removal of long byte strings that occur more than once in a corpus.

Whether a string of ``length`` bytes recurs is seen in the order of all
suffixes, where equal beginnings are neighbours. Sorting every suffix of a
corpus in one place is out of the question, so the suffixes are dealt out by
anchors: the smallest hash of the half-length strings inside a string depends on
the string alone, so equal strings have equal anchors and meet. An anchor that
occurs once rules out all strings around it. Stretches that are equal as a
whole are settled by counting. Only the rest is sorted, deep-shallow (Manzini
and Ferragina, Algorithmica 2004): a multikey sort orders the suffixes by their
first bytes, and groups that still agree are ordered by blind tries, which look
at the positions where their members branch off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamtally.session import ensure_checkpoint_dir, run_folder, ship_package

LENGTH = 400
SHALLOW = 3          # 8-byte characters that the multikey sort looks at
CROWD = 2_000        # different stretches around one anchor that a task sorts; more are counted string by string
PIECE = 1 << 19      # bytes hashed at a time
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(PIECE + 4096, BASE, np.uint64))
UNPOWERS = np.cumprod(np.full(PIECE + 4096, pow(BASE, -1, 1 << 64), np.uint64))
BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _sums(text: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any substring follows."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODE[text] * POWERS[:len(text)], dtype=np.uint64)])


def _hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position."""
    return _mix((sums[size:] - sums[:-size]) * UNPOWERS[:len(sums) - size])


def _least(h: np.ndarray, width: int) -> np.ndarray:
    """Minimum over each window of ``width`` values."""
    blocks = np.concatenate([h, np.full(-len(h) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(h) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchors(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of string starts with one anchor: anchor, first and last start, hash of the whole stretch.

    The last value tells whether the anchor occurs in the stretch again, so
    that the stretch may repeat itself.
    """
    half = length // 2
    for offset in range(0, len(text) - length + 1, PIECE):
        part = np.frombuffer(text, np.uint8, min(PIECE + length - 1, len(text) - offset), offset)
        sums = _sums(part)
        halves = _hashes(sums, half)
        least = _least(halves, length - half + 1)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.append(first[1:], len(least)) - 1
        stretch = _mix((sums[last + length] - sums[first]) * UNPOWERS[first]) ^ _mix((last - first).astype(np.uint64) + np.uint64(1))
        # If the string behind the anchor still has that anchor, it is a second one.
        again = (halves[:len(least)] == least) & np.append(least[1:] == least[:-1], False)
        yield (least[first].view(np.int64), first + offset, last + offset, stretch.view(np.int64),
               np.logical_or.reduceat(again, first))


def recurring(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``length``-byte strings at ``starts`` occur there more than once, by deep-shallow sorting."""
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    chars = np.zeros(len(text), np.uint64)
    for i in range(8):
        chars = (chars << np.uint64(8)) | padded[i:i + len(text)]
    depths = [*range(0, length - 8, 8), length - 8]  # the last two characters may overlap
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in depths[:SHALLOW]:
        order, group = _split(order, group, [chars[starts[order] + depth]])
    found = np.zeros(len(starts), bool)
    while len(order):
        # Blind trie: the first member of a group is its spine; the others hang on
        # it where they branch off, and those that share a branch form the next groups.
        heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        spine = order[np.repeat(heads, np.diff(np.append(heads, len(order))))]
        branch = np.full(len(order), -1)
        along = np.flatnonzero(order != spine)
        for depth in depths:
            parts = chars[starts[order[along]] + depth] != chars[starts[spine[along]] + depth]
            branch[along[parts]] = depth
            along = along[~parts]
        found[order[along]] = found[spine[along]] = True
        left = branch >= 0
        order, group = _split(order[left], group[left], [chars[starts[order[left]] + branch[left]], branch[left]])
    return found


def _split(order: np.ndarray, group: np.ndarray, by: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort members within their groups and split the groups; members left alone are done."""
    if not len(order):
        return order, group
    place = np.lexsort([*by, group])
    changed = np.zeros(len(order), bool)
    for column in (group, *by):
        column = column[place]
        changed[1:] |= column[1:] != column[:-1]
    changed[0] = True
    alone = changed & np.append(changed[1:], True)
    return order[place][~alone], np.cumsum(changed)[~alone]


def _starts(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joined bytes of some stretches, the string starts in them, and the row of each start."""
    sizes = rows["bytes"].map(len).to_numpy()
    row = np.repeat(np.arange(len(rows)), sizes - length + 1)
    return np.frombuffer(b"".join(rows["bytes"]), np.uint8), np.arange(len(row)) + row * (length - 1), row


def _recurring_runs(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of recurring starts within different stretches."""
    text, starts, row = _starts(rows, length)
    marked = np.flatnonzero(recurring(text, starts, length))
    new = np.concatenate([[True], (np.diff(marked) > 1) | (np.diff(row[marked]) > 0)])[:len(marked)]
    heads = np.flatnonzero(new)
    first, last = marked[heads], marked[np.append(heads[1:], len(marked)) - 1] if len(marked) else marked
    own = row[first]
    begin = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(rows)))])[own]
    shift = rows["first"].to_numpy()[own] - begin
    return pd.DataFrame({"text": rows["text"].to_numpy()[own], "first": first + shift, "last": last + shift})


def remove(text: bytes, firsts: np.ndarray, lasts: np.ndarray, length: int) -> tuple[bytes, int]:
    """A text without the strings that start in the given runs, and the number of stretches taken out."""
    parts, end, taken = [], 0, 0
    for a, b in sorted(zip(firsts.tolist(), lasts.tolist())):
        if a > end or not taken:
            taken += 1
            parts.append(text[end:a])
        end = max(end, b + length)
    return b"".join([*parts, text[end:]]), taken


def recurring_runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Return ``(text, first, last)``: runs of starts of recurring strings in ``texts(text, bytes)``.

    ``text`` is a key of the content, so copies share it.
    """
    spark = texts.sparkSession

    def find(batches):
        for batch in batches:
            found = [(np.full(len(a[0]), text), *a) for text, data in zip(batch["text"], batch["bytes"])
                     for a in anchors(data, length)]
            if found:
                yield pd.DataFrame(dict(zip(("text", "anchor", "first", "last", "stretch", "again"), map(np.concatenate, zip(*found)))))

    folder = run_folder(spark, "suffix_dedup")
    (texts.filter(F.octet_length("bytes") >= length)
     .mapInPandas(find, "text long, anchor long, first long, last long, stretch long, again boolean")
     .select("text", "anchor", F.col("first").cast("int"), F.col("last").cast("int"), "stretch", "again").write.parquet(folder))
    spans = spark.read.parquet(folder)
    shared = spans.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again")).filter("n > 1 or again").select("anchor")
    spans = spans.join(shared, "anchor").checkpoint()

    stretches = spans.groupBy("anchor", "stretch").agg(
        F.count("*").alias("n"), F.max("again").alias("again"), F.min(F.struct("text", "first", "last")).alias("place")).checkpoint()
    settled = (spans.join(stretches.filter("n > 1").select("anchor", "stretch"), ["anchor", "stretch"])
               .select("text", "first", "last").distinct())
    open_anchors = stretches.groupBy("anchor").agg(
        F.count("*").alias("different"), F.max("again").alias("again")).filter("different > 1 or again").drop("again")
    wanted = (stretches.join(open_anchors, "anchor").select("anchor", "different", "place.*")
              .groupBy("text").agg(F.collect_list(F.struct("anchor", "different", "first", "last")).alias("wanted")))
    pieces = (texts.join(wanted, "text").select("text", "bytes", F.explode("wanted").alias("w"))
              .select("text", "w.anchor", "w.different", "w.first",
                      F.expr(f"substring(bytes, w.first + 1, w.last - w.first + {length})").alias("bytes"))
              .dropDuplicates(["text", "first"]).checkpoint())
    few, many = pieces.filter(F.col("different") <= CROWD), pieces.filter(F.col("different") > CROWD)
    buckets = 1 + few.count() // CROWD
    ordered = few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets))).applyInPandas(
        lambda rows: _recurring_runs(rows, length), "text long, first int, last int")

    def each(batches):
        for batch in batches:
            for at in range(0, len(batch), CROWD):
                rows = batch.iloc[at:at + CROWD]
                data, starts, row = _starts(rows, length)
                begin = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(rows)))])[row]
                strings = np.concatenate([_hashes(_sums(np.frombuffer(b, np.uint8)), length) for b in rows["bytes"]])
                yield pd.DataFrame({"text": rows["text"].to_numpy()[row], "string": strings.view(np.int64),
                                    "first": rows["first"].to_numpy()[row] + np.arange(len(row)) - begin})

    strings = many.mapInPandas(each, "text long, string long, first int")
    often = strings.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    crowded = strings.join(often, "string").select("text", "first", F.col("first").alias("last"))
    return settled.union(ordered).union(crowded)


def drop_recurring(docs: DataFrame, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Append ``kept`` (the remaining bytes), ``n_bytes`` and ``n_spans`` (stretches taken out) to every row of ``docs``.

    Every byte covered by a ``length``-byte string (8 or more) that also starts
    anywhere else in the corpus goes; all copies go, the first too, and repeated
    rows are copies. Strings never reach from one text into another. Null is an
    empty text. Existing columns of these names are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    runs = (recurring_runs(docs.select(F.xxhash64(data).alias("text"), data.alias("bytes")), length)
            .groupBy("text").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")))

    @F.pandas_udf("struct<kept: binary, n: long>")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if t is None else remove(t, a, b, length) for t, a, b in zip(texts, firsts, lasts)]
        return pd.DataFrame(rows, columns=["kept", "n"])

    columns = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_spans")]
    own = F.coalesce(F.col(f"doc.{text_col}"), F.lit("")).cast("binary")
    return (docs.select(F.struct(*columns).alias("doc"), F.xxhash64(data).alias("text")).join(runs, "text", "left")
            .select("doc", own.alias("own"), cut(F.when(F.col("firsts").isNotNull(), own), "firsts", "lasts").alias("cut"))
            .select("doc.*", F.coalesce("cut.kept", "own").alias("kept"),
                    F.octet_length("own").cast("long").alias("n_bytes"), F.col("cut.n").alias("n_spans")))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that lie in 400-byte strings found elsewhere too, and a digest of the rest."""
    docs = drop_recurring(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
