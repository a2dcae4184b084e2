"""Packs documents into training sequences of several lengths, without padding.

A document fills as many of the longest sequences as it can by itself. What is
left goes to the shortest tier that holds it, and each tier is packed for
itself: the room beside a document is filled with whole documents of shorter
tiers, the longest that fit first, and only the last few tokens are cut from
one that does not. Every task packs its own documents, a bounded number at a
time, so nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from streamtally.llm.bpe import BytePairCodec, default_ranks, read_ranks, share_ranks

#: The pattern that cuts a text into separately encoded pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the pattern's matcher; such texts take the library's own encoder.
LONG_SPACE = re.compile(r"\s{1000}")
END = 0                          # id that closes each document
TIERS = (128, 256, 512, 1024)    # lengths of sequences, in tokens
STEP_TOKENS = 1 << 16            # tokens of the sequences that are trained on together
HELD = 4096                      # rests of documents that a task packs at a time


class _Encoder:
    """Token ids of texts under one table of ranks."""

    def __init__(self, table: bytes):
        self.ranks = read_ranks(table)
        self.fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.careful: BytePairCodec | None = None

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text and the closing one."""
        if text and LONG_SPACE.search(text):
            self.careful = self.careful or BytePairCodec(self.ranks)
            return np.append(np.frombuffer(self.careful.encode(text), "<u4"), np.array([END], "<u4"))
        ids = self.fast.encode_ordinary(text) if text else []
        ids.append(END)
        return np.array(ids, "<u4")


@lru_cache(maxsize=1)
def _encoder(table: bytes) -> _Encoder:
    return _Encoder(table)


class Piece:
    """Consecutive tokens of one document."""

    __slots__ = ("doc", "start", "ids", "total")

    def __init__(self, doc, start: int, ids: np.ndarray, total: int):
        self.doc, self.start, self.ids, self.total = doc, start, ids, total

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[:at], self.total),
                Piece(self.doc, self.start + at, self.ids[at:], self.total))


class Packer:
    """Turns pieces into full sequences, and sequences into steps of equal size."""

    def __init__(self, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS, held: int = HELD):
        self.tiers, self.step_tokens, self.held = tiers, step_tokens, held
        self.waiting: list[Piece] = []
        self.ready: dict[int, list[list[Piece]]] = {}

    def add(self, doc, ids: np.ndarray) -> None:
        """Take one document: whole sequences at once, its rest for later."""
        rest, longest = Piece(doc, 0, ids, len(ids)), self.tiers[-1]
        while len(rest.ids) >= longest:
            full, rest = rest.cut(longest)
            self._close([full], longest)
        if len(rest.ids):
            self.waiting.append(rest)

    def pack(self, last: bool = False) -> None:
        """Pack the rests that wait; what cannot fill a sequence waits on unless this is the ``last`` call."""
        pool = sorted(self.waiting, key=lambda p: len(p.ids))
        sizes = [len(p.ids) for p in pool]
        self.waiting = []

        def take(at: int) -> Piece:
            del sizes[at]
            return pool.pop(at)

        while pool:
            pieces = [take(-1)]
            size = self.tiers[bisect_left(self.tiers, len(pieces[0].ids))]
            room = size - len(pieces[0].ids)
            while room and pool:
                fits = bisect_right(sizes, room) - 1
                if fits >= 0:
                    pieces.append(take(fits))
                else:
                    part, rest = take(0).cut(room)
                    pieces.append(part)
                    at = bisect_left(sizes, len(rest.ids))
                    sizes.insert(at, len(rest.ids))
                    pool.insert(at, rest)
                room -= len(pieces[-1].ids)
            if not room:
                self._close(pieces, size)
            elif last:
                self._close_rest(pieces)
            else:
                self.waiting = pieces

    def _close_rest(self, pieces: list[Piece]) -> None:
        """Deal the last tokens over sequences whose lengths are powers of two, so that none is padded."""
        left = sum(len(p.ids) for p in pieces)
        while left:
            size = room = 1 << (left.bit_length() - 1)
            sequence = []
            while room:
                piece = pieces.pop(0)
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    pieces.insert(0, rest)
                sequence.append(piece)
                room -= len(piece.ids)
            self._close(sequence, size)
            left -= size

    def _close(self, pieces: list[Piece], size: int) -> None:
        self.ready.setdefault(size, []).append(pieces)

    def steps(self, last: bool = False) -> Iterator[list[list[Piece]]]:
        """Groups of sequences with ``step_tokens`` tokens each, all of one length.

        In the end the groups left over are joined, longest sequences first, so
        all but one are full.
        """
        for size, sequences in self.ready.items():
            many = max(1, self.step_tokens // size)
            while len(sequences) >= many:
                yield sequences[:many]
                del sequences[:many]
        if last:
            step, room = [], self.step_tokens
            for size in sorted(self.ready, reverse=True):
                for sequence in self.ready[size]:
                    step.append(sequence)
                    room -= size
                    if room <= 0:
                        yield step
                        step, room = [], self.step_tokens
            if step:
                yield step


def _pack(ranks, doc_type: pa.DataType, tiers: tuple[int, ...], step_tokens: int):
    """Function that packs the documents of a partition."""
    def rows(steps: Iterator[list[list[Piece]]], numbers: list[int]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            out = []
            for sequence in step:
                length, offset = sum(len(p.ids) for p in sequence), 0
                for p in sequence:
                    out.append((p.doc, p.start, p.ids.tobytes(), p.total, numbers[0], offset, length, numbers[1]))
                    offset += len(p.ids)
                numbers[0] += 1
            numbers[1] += 1
            kinds = [doc_type, pa.int64(), pa.binary(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                             ["doc", "start", "ids", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_id"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(ranks.value), Packer(tiers, step_tokens)
        numbers = [TaskContext.get().partitionId() << 40] * 2  # so ids of different tasks never meet
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc, encoder.encode(text.as_py()))
                if len(packer.waiting) >= packer.held:
                    packer.pack()
                yield from rows(packer.steps(), numbers)
        packer.pack(last=True)
        yield from rows(packer.steps(last=True), numbers)

    return pack


def pack_documents(docs: DataFrame, ranks_path: str | None = None, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences; one row per piece of a document.

    Columns: ``id_col``; ``start``, the tokens of the document before the
    piece; ``ids``, packed as little-endian unsigned 32-bit integers;
    ``doc_tokens``, with the closing id; ``sequence_id`` and the piece's
    ``offset`` there; ``sequence_tokens``, the sequence's length; ``step_id``,
    which groups sequences of ``step_tokens`` tokens.

    ``tiers`` are ascending powers of two. Each token lies in exactly one piece
    and no sequence is padded: a few of each task are shorter than the
    shortest tier, again powers of two. Null and empty texts have the closing
    id alone; repeated rows are packed each for itself, null ids stay null.
    """
    ranks = share_ranks(docs.sparkSession, ranks_path or default_ranks())
    read = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = read.schema["doc"].dataType
    packed = read.mapInArrow(_pack(ranks, to_arrow_type(kind), tiers, step_tokens),
                             f"doc {kind.simpleString()}, start long, ids binary, doc_tokens long, sequence_id long, "
                             "offset long, sequence_tokens long, step_id long")
    return packed.withColumnRenamed("doc", id_col)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its tokens."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_id")
