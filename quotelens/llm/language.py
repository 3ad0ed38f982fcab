"""Hierarchical language identification.

Texts become hashed byte trigrams. One-versus-one linear support vector machines first choose the
language family; within it, a second set separates the closely related languages. The machines are
fitted where the job starts, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelens.llm.tables import is_held_out, read_corpus
from quotelens.llm.words import text_chunks

FEATURES = 2048
SAMPLE_PER_LANGUAGE = 400  # labelled texts of a language that are used at most
UNDETERMINED = "und"
# Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no is af",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Bytes of a trigram: letters in lower case, every other ASCII character as a space.
_LETTER = np.array([b if b >= 128 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256)], np.int64)


def trigram_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Unit vectors of hashed trigram counts, damped by a square root, for consecutive rows."""
    for start in range(0, len(column), 512):
        for _, data, offsets in text_chunks(column.slice(start, 512)):
            letters = _LETTER[data]
            counts = np.zeros((len(offsets) - 1, FEATURES), np.float32)
            if len(letters) > 2:
                hashed = (letters[:-2] * 961748927 + letters[1:-1] * 982451653 + letters[2:] * 1000003) >> 7 & FEATURES - 1
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                inside = row[:-2] == row[2:]
                cells = (row[:-2] * FEATURES + hashed)[inside]
                counts = np.sqrt(np.bincount(cells, minlength=counts.size).reshape(counts.shape)).astype(np.float32)
            yield counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights and bias of a linear SVM with squared hinge loss, by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        after = ahead - 0.25 * (penalty * ahead - 2 * x.T @ (share * y * slack))
        w, ahead = after, after + step / (step + 3) * (after - w)
    return w


@dataclass
class OneVersusOne:
    """A linear machine for every pair of classes; the class with most votes wins."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> OneVersusOne:
        classes = sorted(set(labels.tolist()))
        pairs = [np.isin(labels, pair) for pair in combinations(classes, 2)]
        weights = [fit_svm(x[own], labels[own] == pair[0]) for own, pair in zip(pairs, combinations(classes, 2))]
        return cls(classes, np.array(weights, np.float32).reshape(len(pairs), x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class number and confidence (0 to 1) of each row."""
        votes = np.zeros((len(x), len(self.classes)))
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), margins.T):
            sure = 1 / (1 + np.exp(-4 * margin.astype(float)))
            votes[:, a] += sure
            votes[:, b] += 1 - sure
        best = votes.argmax(axis=1)
        return best, votes[np.arange(len(x)), best] / max(1, len(self.classes) - 1) if len(self.classes) > 1 else np.ones(len(x))


@dataclass
class LanguageModel:
    families: OneVersusOne
    languages: dict[str, OneVersusOne]

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> LanguageModel:
        family = np.array([_FAMILY.get(code, code) for code in labels.tolist()])
        return cls(OneVersusOne.fit(x, family), {f: OneVersusOne.fit(x[family == f], labels[family == f]) for f in set(family.tolist())})

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(x)
        found = np.full(len(x), UNDETERMINED, object)
        for number in set(family.tolist()):
            own = np.flatnonzero(family == number)
            machine = self.languages[self.families.classes[number]]
            language, sure = machine.predict(x[own])
            found[own] = np.array(machine.classes, object)[language]
            score[own] *= sure
        return found, score


def labelled_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """doc_id, lang and text of at most ``per_language`` ids of each language.

    They are drawn from ids alone and sent to the tasks that read the texts, so no text is shuffled.
    """
    labelled = labelled.where("doc_id is not null and lang is not null and text is not null").select("doc_id", "lang", "text")
    ids, order = labelled.select("doc_id", "lang"), F.xxhash64("doc_id")
    counts = ids.groupBy("lang").agg(F.count("*").alias("n"))
    # First thinned out to about twice the number wanted, so that no language is ranked as a whole.
    share = F.pmod(order, F.lit(1 << 40)) / float(1 << 40)
    thinned = ids.join(F.broadcast(counts), "lang").where(share * F.col("n") < 2 * per_language + 20).select("doc_id", "lang").distinct()
    ranked = thinned.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id")))
    return labelled.join(F.broadcast(ranked.where(F.col("place") <= per_language).select("doc_id", "lang")), ["doc_id", "lang"], "left_semi")


def fit_language_model(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on a sample of ``labelled`` (doc_id, text, lang) of bounded size per language; rows without one of
    them are left out. None when nothing is labelled."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [row.astype(np.float16).tobytes() for part in trigram_features(batch.column(2)) for row in part]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(data, pa.binary())], names=["doc_id", "lang", "x"])

    id_type = labelled.schema["doc_id"].dataType.simpleString()
    found = labelled_sample(labelled, sample_per_language).mapInArrow(features, f"doc_id {id_type}, lang string, x binary")
    rows = found.groupBy("doc_id", "lang").agg(F.min("x").alias("x")).select("lang", "x").collect()  # one text of a repeated id
    if not rows:
        return None
    rows.sort()
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float16).reshape(len(rows), -1).astype(np.float32)
    return LanguageModel.fit(x, np.array([r["lang"] for r in rows]))


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, held_out, lang_pred and score (0 to 1) for each row of ``docs`` (doc_id, text).
    Texts that are null or have no letter are ``und`` with score 0."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(2), "")
            known = np.asarray(pc.match_substring_regex(texts, r"\pL")) & (model is not None)
            found = [model.predict(x) for x in trigram_features(texts)] if model else [(np.full(len(texts), UNDETERMINED), np.zeros(len(texts)))]
            language = np.where(known, np.concatenate([f[0] for f in found] or [np.zeros(0, object)]), UNDETERMINED)
            score = np.where(known, np.concatenate([f[1] for f in found] or [np.zeros(0)]), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(language.tolist(), pa.string()), pa.array(score, pa.float64())], names=["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(predict, f"doc_id {id_type}, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of the whole ``documents`` table from labels outside the held-out fold."""
    docs = read_corpus(spark, base_dir, "documents")
    return with_language(docs, fit_language_model(docs.where(~is_held_out(F.col("doc_id")))))
