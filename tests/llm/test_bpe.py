"""Tree-reduced BPE against tiktoken, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings, strategies as st

from streamtally.llm.bpe import BytePairCodec, default_ranks, read_ranks, tokenize

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
with open(default_ranks(), "rb") as file:
    RANKS = read_ranks(file.read())
CODEC = BytePairCodec(RANKS)
EXPECTED = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})


def ids(text: str) -> list[int]:
    packed = CODEC.encode(text)
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=80))
def test_any_text(text):
    assert ids(text) == EXPECTED.encode_ordinary(text)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="aehnortst ", max_size=300))
def test_word_like_text(text):
    assert ids(text) == EXPECTED.encode_ordinary(text)


@pytest.mark.parametrize("text", ["a" * 20_000, "ab" * 9_000, "=" * 5_001, " " * 3_000 + "x", "\n" * 777, "é" * 4_001])
def test_long_single_pieces(text):
    assert ids(text) == EXPECTED.encode_ordinary(text)


def test_every_character_splits_alike():
    for start in range(0, 0x3000, 64):
        text = " a".join(map(chr, range(start, start + 64)))
        assert ids(text) == EXPECTED.encode_ordinary(text), hex(start)


def test_table_with_odd_rows(spark):
    rng = random.Random(3)
    long = " ".join("".join(rng.choices("aeinorst", k=rng.randint(1, 12))) for _ in range(40_000))
    rows = [(1, None, "a"), (2, "", "b"), (3, "Hello, wörld!\n", None), (3, "Hello, wörld!\n", None), (None, long, "c")]
    got = tokenize(spark.createDataFrame(rows, "doc_id long, text string, ids string")).collect()
    assert sorted((r.doc_id or 0, hashlib.sha256(r.ids).hexdigest(), bytes(r.decoded)) for r in got) == sorted(
        (i or 0, hashlib.sha256(struct.pack(f"<{len(e)}I", *e)).hexdigest(), (t or "").encode())
        for i, t, _ in rows for e in [EXPECTED.encode_ordinary(t or "")])
    assert tokenize(spark.createDataFrame([], "doc_id long, text string")).count() == 0
