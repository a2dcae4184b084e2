"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: the encoding of a joined text follows from the
encodings of its halves. A piece is halved until a part is known, and halves
are joined by re-encoding a window around the boundary that grows until the
tokens outside it are settled. The proof of settling: a token sequence is the
encoding of its bytes exactly when every two neighbours are the encoding of
their own joined bytes, so only the pairs at the window's edges need a look.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import struct
from functools import lru_cache

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from streamtally.session import ship_package

#: The pattern that cuts a text into separately encoded pieces, with \s spelled as Unicode white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: White space as Unicode defines it; Python's own \\s also takes four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A space before a visible character always starts a new piece, so texts are first cut there.
WORD_START = f" (?=[^{SPACE}])"
KEPT = 500_000      # words or parts in one generation of a worker's memory
KEPT_BYTES = 64     # longer ones are encoded each time they occur
SHORT = 32          # bytes up to which a plain scan for the next merge is fastest
NONE = 1 << 32      # above every rank
LEAF_TOKENS = 1 << 15


class BytePairCodec:
    """Encoder and decoder for one table of mergeable ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.parts: dict[bytes, tuple[int, ...]] = {}
        self.settled: dict[tuple[int, int], bool] = {}
        self.words = _Words(self)
        self.cut = re.compile(WORD_START).split
        self.find = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        first, *rest = self.cut(text)
        return self.encode_word(first) + b"".join(map(self.words.__getitem__, rest))

    def encode_word(self, word: str) -> bytes:
        """Packed token ids of a stretch of text that no other piece reaches into."""
        pieces = [word] if word[1:].isalpha() and word[0] == " " else self.find(word)
        ids = [i for p in pieces for i in self.encode_piece(p.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: memoryview) -> bytes:
        """Bytes of a token sequence: halves are decoded and concatenated."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece, joined from its halves."""
        known = self.ranks.get(piece)
        if known is not None:
            return (known,)
        found = self.parts.get(piece)
        if found is None:
            middle = len(piece) // 2
            found = self.join(self.encode_piece(piece[:middle]), self.encode_piece(piece[middle:]))
            self._remember(piece, found)
        return found

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """Encoding of the joined bytes of two encodings."""
        if self._settles(left[-1], right[0]):
            return left + right
        i = j = 1
        while True:
            window = self._merge(b"".join(map(self.bytes_of.__getitem__, left[-i:] + right[:j])))
            open_left = i < len(left) and not self._settles(left[-i - 1], window[0])
            open_right = j < len(right) and not self._settles(window[-1], right[j])
            if not open_left and not open_right:
                return left[:-i] + window + right[j:]
            i = min(len(left), 2 * i) if open_left else i
            j = min(len(right), 2 * j) if open_right else j

    def _settles(self, a: int, b: int) -> bool:
        """Whether two neighbouring tokens are the encoding of their joined bytes."""
        found = self.settled.get((a, b))
        if found is None:
            found = self._merge(self.bytes_of[a] + self.bytes_of[b]) == (a, b)
            if len(self.settled) > KEPT:
                self.settled.clear()
            self.settled[a, b] = found
        return found

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        known = self.ranks.get(piece)
        if known is not None:
            return (known,)
        found = self.parts.get(piece)
        if found is not None:
            return found
        found = self._merge_short(piece) if len(piece) <= SHORT else self._merge_long(piece)
        self._remember(piece, found)
        return found

    def _merge_short(self, piece: bytes) -> tuple[int, ...]:
        rank_of = self.ranks.get
        parts = [piece[i:i + 1] for i in range(len(piece))]
        ranks = [rank_of(a + b, NONE) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NONE:
            i = ranks.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] + parts[i], NONE)
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] + parts[i + 1], NONE)
        return tuple([self.ranks[p] for p in parts])

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same with a queue of pairs, which keeps long runs from taking quadratic time."""
        ranks, n = self.ranks, len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, end = heapq.heappop(queue)
            middle = after[i]
            if middle < 0 or middle >= n or after[middle] != end:
                continue  # one of its halves has been merged since
            after[i], after[middle] = end, -1
            if end < n:
                before[end] = i
                if (r := ranks.get(piece[i:after[end]])) is not None:
                    heapq.heappush(queue, (r, i, after[end]))
            if i and (r := ranks.get(piece[before[i]:end])) is not None:
                heapq.heappush(queue, (r, before[i], end))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:after[i]]])
            i = after[i]
        return tuple(ids)

    def _remember(self, piece: bytes, ids: tuple[int, ...]) -> None:
        if len(piece) <= KEPT_BYTES:
            if len(self.parts) > KEPT:
                self.parts.clear()
            self.parts[piece] = ids


class _Words(dict):
    """Packed token ids of words with a space before them, encoded on first sight.

    Two generations bound the memory: when one is full, the one before it is
    forgotten, and words still in use have moved on by then.
    """

    def __init__(self, codec: BytePairCodec):
        super().__init__()
        self.codec, self.older = codec, {}

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            packed = self.codec.encode_word(" " + word)
        if len(word) <= KEPT_BYTES:
            if len(self) >= KEPT:
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed


def read_ranks(table: bytes) -> dict[bytes, int]:
    """Parse a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())}


@lru_cache(maxsize=1)
def _codec(table: bytes) -> BytePairCodec:
    return BytePairCodec(read_ranks(table))


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Send a rank file to the executors; its size is the vocabulary's, whatever the corpus."""
    ship_package(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, ranks: Broadcast) -> Column:
    """Token ids of a string column, packed as little-endian unsigned 32-bit integers; null is empty."""
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        codec = _codec(ranks.value)
        return pd.Series([codec.encode(t) if t else b"" for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, ranks: Broadcast) -> Column:
    """UTF-8 bytes of a column of packed token ids; null is empty."""
    @F.pandas_udf("binary")
    def text(packed: pd.Series) -> pd.Series:
        codec = _codec(ranks.value)
        return pd.Series([codec.decode(memoryview(p).cast("I")) if p else b"" for p in packed], dtype=object)

    return text(ids)


def default_ranks() -> str:
    """Path of the 50k rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenize(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Return ``(id_col, ids, decoded)`` for every row: packed token ids and the bytes they decode to.

    Null and empty texts have no ids. Rows are handled one by one, so
    repeated rows, ties and null ids come back as they are.
    """
    ranks = share_ranks(docs.sparkSession, ranks_path or default_ranks())
    return (docs.select(F.col(id_col), encode(F.col(text_col), ranks).alias("ids"))
            .withColumn("decoded", decode(F.col("ids"), ranks)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    docs = tokenize(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
