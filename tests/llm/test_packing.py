"""Packed documents read back whole, with the ids of an independent tokenizer."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtally.llm.packing import Packer, pack_documents

TIERS, STEP = (8, 16, 32), 64


def _check(rows, texts, tiers, step_tokens, parts):
    """Every document comes back whole, and every sequence and step is full."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs, sequences, steps = defaultdict(list), defaultdict(list), defaultdict(set)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        docs[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(ids), r.sequence_tokens))
        steps[r.step_id].add((r.sequence_id, r.sequence_tokens))
    assert docs.keys() == texts.keys()
    for doc, text in texts.items():
        whole = []
        for start, ids, total in sorted(docs[doc]):
            assert start == len(whole)
            whole += ids
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [0] and total == len(whole)
    short = 0
    for pieces in sequences.values():
        end = 0
        for offset, length, size in sorted(pieces):
            assert offset == end
            end += length
        assert end == size and size & (size - 1) == 0 and size <= tiers[-1]
        short += size < tiers[0]
    assert short <= parts * tiers[0].bit_length()
    assert sum(sum(size for _, size in step) != step_tokens for step in steps.values()) <= parts


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, ids string, start int")


def test_documents_come_back_whole(spark):
    rng = random.Random(10)
    words = ["tide", "Harbour", "it's", "1234", "été", "漢字", "😀", "  ", "\n\n", "<|endoftext|>", "#$%"]
    texts = {i: " ".join(rng.choices(words, k=rng.choice([0, 1, 3, 9, 30, 120]))) for i in range(300)}
    texts |= {300: None, 301: "", 302: " " * 5000 + "x", 303: "ab" * 20_000, 2**60 + 1: "big id", None: "no id"}
    got = pack_documents(_docs(spark, texts.items()).repartition(3), tiers=TIERS, step_tokens=STEP)
    _check(got.collect(), texts, TIERS, STEP, 3)


def test_repeated_rows_and_empty_table(spark):
    docs = _docs(spark, [(1, "same text"), (1, "same text")]).coalesce(1)
    rows = pack_documents(docs).collect()
    assert sum(len(r.ids) // 4 for r in rows) == 2 * rows[0].doc_tokens
    assert pack_documents(docs.filter(F.lit(False))).count() == 0


def test_rests_are_filled_with_whole_documents_first():
    packer = Packer(TIERS, STEP, held=100)
    for doc, size in enumerate([20, 9, 3, 12, 4, 70]):
        packer.add(doc, np.arange(size, dtype="<u4"))
    packer.pack(last=True)
    full = [[(p.doc, len(p.ids)) for p in sequence] for sequence in packer.ready[32]]
    assert full == [[(5, 32)], [(5, 32)], [(0, 20), (3, 12)]]
    assert [(p.doc, len(p.ids)) for p in packer.ready[16][0]] == [(1, 9), (5, 6), (2, 1)]
