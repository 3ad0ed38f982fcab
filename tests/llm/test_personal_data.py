"""Personal data: strict spans against the plain patterns, and the trees' proposals. All
addresses and numbers here are made up."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelens.llm import personal_data
from quotelens.llm.boosting import BoostedTrees
from quotelens.llm.tables import read_corpus


def expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    spans = [(kind, *m.span()) for kind, (pattern, right) in tests.items() for m in re.finditer(pattern, text) if right(m)]
    return sorted(spans, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


@settings(max_examples=1500, deadline=None)
@given(st.text(st.sampled_from("a1é0. -+@()5%_\n"), max_size=60))
def test_strict_spans_follow_the_patterns(text):
    assert personal_data.strict_spans(text) == expected(text)


def test_sample_table(spark, small_dir):
    docs = read_corpus(spark, small_dir, "documents")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in personal_data.with_personal_data(docs, personal_data.fit_proposal_model(docs)).collect():
        strict = [f"{k}:{a}:{b}" for k, a, b in expected(texts[r["doc_id"]] or "")]
        assert r["strict"] == ",".join(strict) and set(strict) <= set(r["spans"].split(",")) | {""}


def test_learns_close_relatives(spark):
    rng = random.Random(2)
    some = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = [f"Call +1 ({some(3)}) {some(3)}-{some(4)} today" for _ in range(300)] + [f"Part {some(rng.choice([7, 8, 9, 12]))} is sold out" for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = personal_data.fit_proposal_model(docs)
    odd = spark.createDataFrame([(1, "Call 1 (555) 010-4477 today"), (2, "Part 55501044 is sold out"), (3, None), (4, ""), (None, "9" * 100000 + "@")], "doc_id long, text string")
    rows = [r["spans"] for r in personal_data.with_personal_data(odd, model).collect()]
    assert rows == ["phone:5:21", "", "", "", ""]
    assert personal_data.fit_proposal_model(odd.limit(0)) is None


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(1).uniform(-1, 1, (3000, 4))
    y = (x[:, 0] * x[:, 2] > 0).astype(float)
    assert ((BoostedTrees.fit(x[:2000], y[:2000]).predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))), st.tuples(st.integers(0, 40), st.integers(1, 6)))
def test_overlaps_are_those_of_all_pairs(places, place):
    spans = [("ip", at, at + n) for at, n in places]
    span = ("ip", place[0], sum(place))
    meets = lambda a, b: a[1] < b[2] and b[1] < a[2]
    assert personal_data._Covered(spans).overlap(span) == any(meets(span, s) for s in spans)
    apart, covered = [], personal_data._Covered()
    for s in spans:
        assert covered.overlap(s) == any(meets(s, other) for other in apart)
        if not covered.overlap(s):
            apart.append(s)
            covered.add(s)


def test_long_text_with_many_numbers(spark):
    line = "Call +1 (555) 010-4477 or 10.0.0.1, part 5550100, mail jo@example.org\n"  # made up
    docs = spark.createDataFrame([(i, line) for i in range(50)] + [(99, line * 20_000)], "doc_id long, text string")
    model = personal_data.fit_proposal_model(docs)
    row = personal_data.with_personal_data(docs.where("doc_id = 99"), model).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (20_000, 20_000, 0, 20_000)
    assert personal_data.with_personal_data(docs.limit(0), model).count() == 0
