"""Decontamination against a brute-force search for every window in every document."""

from __future__ import annotations

import os
import random
import re

import pytest

from quotelens.llm.decontamination import contamination
from quotelens.llm.tables import read_corpus

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(docs, items, size=13):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        yield doc_id, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)


def compare(spark, docs, items):
    docs_df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, window string")
    items_df = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, hash int")
    rows = contamination(docs_df, items_df).collect()
    found = sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in rows), key=str)
    assert found == sorted(expected(docs, items), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_random_texts(spark, seed):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "é", "x1"] + [f"w{i}" for i in range(30)]
    some = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, some(rng.choice([1, 2, 4, 13, 20, 60]))) for i in range(2 + seed, 14)] + [(90, ""), (91, None), (92, "?!")]
    docs = [(i, some(50) + " " + " ".join(words(rng.choice(items)[1])[rng.randrange(5) :]).upper() + "." + some(rng.choice([0, 9, 400]))) for i in range(40)]
    compare(spark, docs + [(100, None), (101, ""), (None, items[0][1]), (7, docs[7][1]), (7, "other"), (102, items[1][1])], items)


def test_sample_tables(spark, small_dir):
    docs, items = read_corpus(spark, small_dir, "documents"), read_corpus(spark, small_dir, "benchmark")
    compare(spark, [tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(empty, no_items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert contamination(one, no_items).select("n_words", "n_hit", "contaminated").collect() == [(2, 0, False)]
