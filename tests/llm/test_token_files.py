"""Token files: exact round trips, document order and corruption checks."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelens.llm import token_files
from quotelens.llm.range_coder import CorruptBlock, decode_segment, encode_segment
from quotelens.llm.tables import read_corpus
from quotelens.llm.tokens import tokenizer_text


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 2**32 - 1)), max_size=400), st.integers(1, 9))
def test_segment_round_trip(ids, repeats):
    ids = np.array(ids * repeats, np.uint32)
    assert np.array_equal(decode_segment(encode_segment(ids)), ids)


def test_predictable_ids_take_little_space():
    assert len(encode_segment(np.tile(np.arange(40), 5000))["payload"]) < 200_000 * 2 // 4


def test_contexts_save_space_on_documents(spark, mid_dir):
    from tokenizers import Tokenizer

    texts = [r.text or "" for r in read_corpus(spark, mid_dir, "documents").select("text").collect()]
    found = Tokenizer.from_str(tokenizer_text("byte_bpe_50k.json")).encode_batch(texts, add_special_tokens=False)
    ids = np.concatenate([f.ids for f in found]).astype(np.uint32)
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    frequencies_alone = -(share * np.log2(share)).sum() * len(ids) / 8
    segment = encode_segment(ids)
    assert len(segment["payload"]) + len(segment["vocabulary"]) < 0.95 * frequencies_alone
    assert np.array_equal(decode_segment(segment), ids)


def test_very_many_different_ids():
    ids = np.random.default_rng(3).permutation(300_000)
    assert np.array_equal(decode_segment(encode_segment(ids)), ids)


def test_coded_size_is_close_to_the_entropy():
    """Ids without any order take what their frequencies need, and hardly more."""
    ids = np.random.default_rng(5).geometric(0.02, 400_000)
    segment = encode_segment(ids)
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    assert len(segment["payload"]) < 1.036 * -(share * np.log2(share)).sum() * len(ids) / 8
    assert np.array_equal(decode_segment(segment), ids)


def test_corruption_is_noticed():
    segment = encode_segment(np.arange(5000))
    damaged = bytearray(segment["payload"])
    damaged[100] ^= 1
    with pytest.raises(CorruptBlock):
        decode_segment(segment | {"payload": bytes(damaged)})


def test_documents_come_back_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    definition = tokenizer_text("byte_bpe_50k.json")
    reference = Tokenizer.from_str(definition)
    texts = {7: "it's  two   spaces \n x\n\n y", 3: None, -5: "", 9: "ab " * 9000, None: "Ärger, né? ", 12: "x\x1fy\t z", 11: "it's  two   spaces \n x\n\n y"}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, start int")
    token_files.write_token_files(docs, f"{tmp_path}/t", definition)
    rows = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{tmp_path}/t", with_ids=True).collect()}
    start = 0
    for doc_id in sorted(texts, key=lambda k: (k is not None, k or 0)):
        ids = [*reference.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        row = rows[doc_id]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{tmp_path}/t", tokenizer_text("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, f"{tmp_path}/t").count() == 0
