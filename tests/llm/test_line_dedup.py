"""Line deduplication against a plain-Python version."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from quotelens.llm.line_dedup import without_repeated_lines
from quotelens.llm.tables import read_corpus

LOWER = {c: c + 32 for c in range(65, 91)}


def expected(docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(list)
    for doc_id, text in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(float("-inf") if doc_id is None else doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        rank = float("-inf") if doc_id is None else doc_id
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == rank]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


def compare(spark, docs):
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, line int")
    rows = [(r["doc_id"], r["kept_text"], r["n_lines"], r["n_dropped"]) for r in without_repeated_lines(frame).collect()]
    assert sorted(rows, key=str) == sorted(expected(docs), key=str)


@pytest.mark.parametrize("seed", range(2))
def test_random_lines(spark, seed):
    rng = random.Random(seed)
    lines = ["", "short", "É" * 19 + "x", "É" * 20, "a line that many documents share", " A LINE that many documents share\t\x0b", "\xa0a line that many documents share", "no-break"] + [f"rarely repeated line number {i}" for i in range(60)]
    docs = [(rng.randrange(-500, 500) * 7 + i % 7, "\n".join(rng.choices(lines, k=rng.randrange(0, 12)))) for i in range(120)]
    docs = list(dict(docs).items()) + [(9000, None), (None, lines[4]), (9001, ("\n" + lines[4]) * 3000), docs[0], docs[0]]
    compare(spark, docs)


def test_sample_table(spark, small_dir):
    compare(spark, [tuple(r) for r in read_corpus(spark, small_dir, "documents").select("doc_id", "text").collect()])


def test_empty_table_and_plan_without_python(spark):
    found = without_repeated_lines(spark.createDataFrame([], "doc_id long, text string"))
    assert found.count() == 0
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
