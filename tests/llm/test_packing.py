"""Packing: every token has exactly one place, sequences have no gaps, and few are needed."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from quotelens.llm import packing
from quotelens.llm.tokens import tokenizer_text


def check_places(rows, capacity):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_close_to_the_lower_bound(spark, seed):
    rng = random.Random(seed)
    lengths = [min(100, int(rng.expovariate(1 / rng.choice([5, 30, 60]))) + 1) for _ in range(700)]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "k long, length long")
    packed = packing.pack(rows, 100).collect()
    assert sorted((r["k"], r["length"]) for r in packed) == sorted(enumerate(lengths))
    used = check_places(packed, 100)
    large = sum(n > 50 for n in lengths)
    assert used <= max(large, -(-sum(lengths) // 100)) * 1.03 + 1


def test_documents_are_cut_only_when_longer(spark):
    from tokenizers import Tokenizer

    definition = tokenizer_text("word_bpe_49k.json")
    reference = Tokenizer.from_str(definition)
    texts = [None, "", "  ", "a b. C'est l'été; it's 12,5 !!", "word " * 5000, "a b. C'est l'été; it's 12,5 !!", "é\tx  y\n\nz", "\x1f odd \x01"]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    rows = packing.packed_documents(spark, docs).collect()
    check_places(rows, 2048)
    for i, text in enumerate(texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == (i if i else None)), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 2048))
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(ids[a : a + 2048].tobytes()) for a in range(0, len(ids), 2048)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(spark, docs).count() == 0
