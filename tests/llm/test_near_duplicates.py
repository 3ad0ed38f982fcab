"""Near duplicates and components against brute force over all pairs."""

from __future__ import annotations

import random
import re

import pytest

from quotelens.llm.components import connected_components
from quotelens.llm.near_duplicates import comparison_groups, near_duplicates
from quotelens.llm.tables import read_corpus

LOWER = {c: c + 32 for c in range(65, 91)}


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def compare(spark, docs, size=3, percent=85):
    sets = {i: shingles(t, size) for i, t in docs}
    ids = sorted(sets)
    similar = lambda a, b: a and b and 100 * len(a & b) >= percent * len(a | b)
    links = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1 :] if similar(sets[a], sets[b])]
    expected = components(ids, links)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, node int")
    rows = near_duplicates(frame, size, percent).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in rows) == sorted((i, len(sets[i]), expected[i], expected[i] == i) for i, _ in docs)
    return len(links)


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(["", "new", f"n{rng.random()}"])
    return " ".join(words)


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_edited_copies(spark, size, percent):
    rng = random.Random(size)
    base = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice([4, 60, 150]))) for _ in range(12)]
    docs = [(i, edited(rng, rng.choice(base[:3] if i % 2 else base), rng.randrange(0, 9))) for i in range(5, 330)]
    docs += [(1000, None), (1001, ""), (1002, " \n"), (1003, "Two words"), (1004, "two  WORDS"), (1005, base[0].upper()), (-3, base[0]), (1006, "a " * 50000)]
    assert compare(spark, docs, size, percent) > 300


def test_sample_table(spark, small_dir):
    compare(spark, [tuple(r) for r in read_corpus(spark, small_dir, "documents").select("doc_id", "text").collect()])


def test_rows_without_id_and_empty_table(spark):
    rows = near_duplicates(spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c")], "doc_id long, text string")).collect()
    assert sorted(map(tuple, rows), key=str) == [(4, 1, 4, True), (4, 1, 4, True), (None, 1, None, True)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_many_short_documents_of_a_bucket_are_compared_in_small_groups(spark):
    members = spark.range(9000).selectExpr("id AS node", "7L AS bucket", "3L AS n_shingles", "id AS component")
    groups = {}
    for r in comparison_groups(members).collect():
        groups.setdefault((r["block_a"], r["block_b"]), set()).add(r["node"])
    assert max(map(len, groups.values())) < 3000
    blocks = {a: nodes for (a, b), nodes in groups.items() if a == b}
    assert sum(map(len, blocks.values())) == 9000
    assert all(groups[a, b] == blocks[a] | blocks[b] for a in blocks for b in blocks if a < b)


def test_components_of_long_paths(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 90)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(110)] + [(400, 500 + i) for i in range(50)]
    rng.shuffle(links)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert found == components(nodes, [x for x in links if x[0] != x[1]])
