"""Hard negatives against a brute-force search."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from quotelens.llm.hard_negatives import mine_hard_negatives
from quotelens.llm.tables import read_corpus

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, every):
    usable = []
    for vec_id, vector, label, *_ in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((vec_id, label, [math.floor(256 * x) for x in vector]))
    found = []
    for anchor in usable:
        if anchor[0] % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor[2], v)), i, label) for i, label, v in usable if len(v) == len(anchor[2]))
        for p, positive, _ in [s for s in scored if s[2] == anchor[1] and s[1] != anchor[0]][:5]:
            window = [(-n, i) for n, i, label in scored if label != anchor[1] and 50 * -p <= 100 * -n <= 95 * -p]
            found += [(anchor[0], positive, rank, i, -p, n) for rank, (n, i) in enumerate(window[:3], 1)]
    return sorted(found)


def test_sample_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        table = read_corpus(spark, folder, "embeddings")
        found = mine_hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0).collect()
        rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").distinct().collect()]
        assert sorted(set(map(tuple, found))) == brute_force(rows, 10)


def test_ties_odd_vectors_and_rounds(spark, monkeypatch):
    monkeypatch.setattr("quotelens.llm.hard_negatives.TREE_ANCHORS", 16)
    pick = random.Random(1)
    points = [[pick.uniform(-1, 1) for _ in range(6)] for _ in range(25)]
    rows = [(i, [x + pick.choice([0, 0, 0.01]) for x in pick.choice(points)], pick.randint(0, 2), "own") for i in range(400)]
    nan, inf = float("nan"), float("inf")
    rows += [(400, None, 1, ""), (404, [nan] * 6, 1, ""), (408, [1.0] * 5 + [None], 1, ""), (412, [inf] * 6, 1, ""), (416, points[0], None, ""), (None, points[0], 1, "")]
    rows += [(420, [], 1, ""), (421, [], 2, ""), (424, [0.5, 0.5], 1, ""), (425, [0.4, 0.6], 1, ""), (426, [0.3, 0.5], 2, ""), (428, [0.0] * 6, 0, "")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(7), F.col("vec_id") % 4 == 0, round_anchors=32)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 4)


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 4 == 0).isEmpty()
