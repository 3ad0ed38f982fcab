"""Quality rules: figures against a plain-Python version, and verdicts on typical pages."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from quotelens.llm.quality_rules import judged_documents
from quotelens.llm.tables import read_corpus

FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
    n = len(words)
    return n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), n < 50 or 100 * len(repeated) > 50 * n


def compare(spark, texts):
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, _lines int")
    for r in judged_documents(docs).collect():
        assert tuple(r[c] for c in FIGURES) == figures(texts[r["doc_id"]])


def test_sample_table(spark, small_dir):
    compare(spark, [r[0] for r in read_corpus(spark, small_dir, "documents").select("text").collect()] + [None, "", " \n ", "a a a a", "a b c\na b c\n\x0b", "x " * 60000])


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(st.sampled_from("aab é\n\t\x0b#|\xa0"), max_size=80), min_size=30, max_size=60))
def test_any_text(spark, texts):
    compare(spark, texts)


def verdict(spark, text):
    row = judged_documents(spark.createDataFrame([(text,)], "text string")).first()
    return row["kept"], row["clean_text"]


def test_verdicts(spark):
    prose = "\n".join(f"Report{i} puts R&D costs{i} up {i}% in month{i} and sales{i} at {i + 7} million{i}." for i in range(9))
    navigation, footer = "Home | Products | About us | Contact", "All rights reserved. Privacy policy"
    assert verdict(spark, prose) == (True, prose)
    assert verdict(spark, f"{navigation}\n{prose}\n{footer}") == (True, prose)
    assert not verdict(spark, "\n".join(f"Item{i} | Offer{i} | Price{i} | Buy{i}" for i in range(40)))[0]
    assert not verdict(spark, " ".join(f"WIN{i}!!" for i in range(90)))[0]


def test_plan(spark):
    found = judged_documents(spark.createDataFrame([], "doc_id long, text string"))
    assert found.count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
