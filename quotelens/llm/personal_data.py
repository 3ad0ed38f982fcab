"""Personal data in texts: strict patterns, and boosted trees for what they narrowly miss.

E-mail addresses, IP addresses, payment cards and phone numbers in their standard forms are always
reported. Wider generators also propose spans such as phone numbers without a country code, cards
with unusual separators or addresses with accents. Boosted trees judge those by format and context.
They learn from the corpus itself: proposals that a strict pattern confirms are the examples, and
what the pattern looks for last (the plus sign, the separators) is hidden from them. A proposal
counts from the score on at which nearly all others in a validation part were confirmed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm.boosting import BoostedTrees
from quotelens.llm.tables import read_corpus

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCUMENTS = 20_000  # texts whose proposals train the trees, about
SAMPLE_PROPOSALS = 50_000  # proposals used of them at most
PRECISION = 0.99

Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A digit run is taken whole: a match cannot begin or give up digits within it.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WIDE_EMAIL = re.compile(r"[\w.%+-]{1,64}@[\w-]{1,64}(?:\.[\w-]{1,64})+")
_WIDE_NUMBER = re.compile(r"(?<![\w.@])\(?[0-9](?:[ ()./_-]{0,2}[0-9]){6,18}(?![\w@])")
# Parts of at most five digits, also with dots in brackets or between spaces.
_WIDE_IP = re.compile(r"(?<![\w.])[0-9]{1,5}(?:(?: ?\[\.\] ?| ?\(\.\) ?| \. |\.)[0-9]{1,5}){3}(?![\w])")
_HINTS = tuple(re.compile(p, re.I) for p in (r"phone|tel|call|mobil|fax", r"card|visa|credit|master|amex", r"mail|contact|write", r"\bip\b|address|server|host|from", r"version|release|section|v$"))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Starting from the at-signs keeps long words without any from being tried letter by letter.
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        if found := _EMAIL.match(text, start):
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[Span]:
    """All spans in standard form, ordered by start and then kind."""
    spans: list[Span] = [("email", *s) for s in _emails(text)]
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def proposals(text: str) -> list[Span]:
    """Wider candidates, which may overlap each other and the strict spans."""
    found: list[Span] = [("email", *m.span()) for m in _WIDE_EMAIL.finditer(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _WIDE_IP.finditer(text)]
        for m in _WIDE_NUMBER.finditer(text):
            digits = len(_DIGIT.findall(m[0]))
            found += [(kind, *m.span()) for kind, low, high in (("card", 12, 19), ("phone", 7, 15)) if low <= digits <= high]
    return found


def proposal_features(text: str, span: Span) -> list[float]:
    """Format and context of a proposal."""
    kind, start, end = span
    own, before = text[start:end], text[max(0, start - 24) : start]
    digits = re.sub("[^0-9]", "", own)
    groups = re.findall("[0-9]+", own)
    return [
        float(KINDS.index(kind)), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0), own.count("("),
        own.count("."), max((int(g[:9]) for g in groups), default=0), len(own) - len(digits), float(kind == "card" and luhn(digits)), float(digits[:1] in ("3", "4", "5", "6")),
        *(float(bool(h.search(before))) for h in _HINTS), len(_DIGIT.findall(before)), float(text[end : end + 1].isspace()),
    ]


class _Covered:
    """Places covered by spans, kept in order so that an overlap is found by bisection."""

    def __init__(self, spans: Iterable[Span] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []  # the furthest end up to each start
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            self.starts.append(start)
            self.ends.append(max(end, self.ends[-1]) if self.ends else end)

    def overlap(self, span: Span) -> bool:
        before = bisect_left(self.starts, span[2])
        return before > 0 and self.ends[before - 1] > span[1]

    def add(self, span: Span) -> None:
        """Cover another span, which must not overlap any covered before."""
        at = bisect_left(self.starts, span[1])
        self.starts.insert(at, span[1])
        self.ends.insert(at, span[2])


@dataclass
class ProposalModel:
    trees: BoostedTrees
    thresholds: dict[str, float]

    def accepted(self, text: str, strict: list[Span]) -> list[Span]:
        """Proposals apart from the strict spans and each other that score high enough, best first."""
        covered = _Covered(strict)
        open_spans = [p for p in proposals(text) if not covered.overlap(p)]
        if not open_spans:
            return []
        scores = self.trees.predict(np.array([proposal_features(text, p) for p in open_spans]))
        chosen, taken = [], _Covered()
        for score, span in sorted(zip(scores.tolist(), open_spans), key=lambda s: (-s[0], s[1])):
            if score >= self.thresholds[span[0]] and not taken.overlap(span):
                chosen.append(span)
                taken.add(span)
        return chosen


def fit_proposal_model(docs: DataFrame) -> ProposalModel | None:
    """Fit on the proposals of a bounded sample of ``docs`` (doc_id, text), drawn by id. None when they hold no
    examples of both kinds."""
    drawn = F.xxhash64("doc_id")
    share = F.pmod(drawn, F.lit(1 << 40)) / float(1 << 40)
    sample = docs.where(F.col("text").rlike("[0-9@]") & (share * F.lit(float(max(1, docs.count()))) < SAMPLE_DOCUMENTS))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels, places = [], [], []
            for drawn, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                strict = strict_spans(text)
                confirmed = {kind: _Covered(s for s in strict if s[0] == kind) for kind in KINDS}
                for place, p in enumerate(proposals(text)):
                    places.append((drawn, place))
                    rows.append(proposal_features(text, p))
                    labels.append(float(confirmed[p[0]].overlap(p)))
            keys = [pa.array([p[i] for p in places], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.float64())], names=["drawn", "place", "x", "y"])

    rows = sample.select(drawn, "text").mapInArrow(features, "drawn long, place long, x array<double>, y double")
    # Which proposals are used depends on their places alone, not on the order in which tasks end.
    rows = rows.orderBy(F.xxhash64("drawn", "place"), "drawn", "place").select("x", "y").limit(SAMPLE_PROPOSALS).collect()
    y = np.array([r["y"] for r in rows])
    if not len(y) or y.min() == y.max():
        return None
    x = np.array([r["x"] for r in rows])
    order = np.lexsort(x.T)  # the same sample gives the same model, in whatever order it arrives
    x, y = x[order], y[order]
    check = np.arange(len(y)) % 4 == 3
    trees = BoostedTrees.fit(x[~check], y[~check])
    scores, thresholds = trees.predict(x[check]), {}
    for number, kind in enumerate(KINDS):
        own = x[check][:, 0] == number
        ranked = np.argsort(-scores[own], kind="stable")
        precise = np.flatnonzero(np.cumsum(y[check][own][ranked]) >= PRECISION * np.arange(1, own.sum() + 1))
        thresholds[kind] = max(0.5, float(scores[own][ranked][precise[-1]])) if len(precise) else np.inf
    return ProposalModel(trees, thresholds)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def with_personal_data(docs: DataFrame, model: ProposalModel | None) -> DataFrame:
    """doc_id, the number of strict spans per kind, ``strict`` and ``spans`` (all, with accepted
    proposals) as kind:start:end in code points. Null and empty texts have none.

    Each row is searched on its own and whole, however long, so repeated or null ids change nothing."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            candidates = np.asarray(pc.match_substring_regex(texts, "[0-9@]"))
            columns: list[list] = [[] for _ in range(6)]
            for text, candidate in zip(texts, candidates.tolist()):
                text = text.as_py() if candidate else ""
                strict = strict_spans(text)
                every = strict + (model.accepted(text, strict) if model else [])
                kinds = [s[0] for s in strict]
                for column, value in zip(columns, [*map(kinds.count, KINDS), _joined(strict), _joined(sorted(every, key=lambda s: (s[1], KINDS.index(s[0]))))]):
                    column.append(value)
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["doc_id", *(f"n_{k}" for k in KINDS), "strict", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, n_email long, n_ip long, n_card long, n_phone long, strict string, spans string")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find personal data in the whole ``documents`` table."""
    docs = read_corpus(spark, base_dir, "documents")
    found = with_personal_data(docs, fit_proposal_model(docs))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("strict", 256).alias("base_sha256"), "spans")
