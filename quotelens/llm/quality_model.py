"""Quality classification by regularised quadratic discriminant analysis.

Texts are described by a dozen transformed statistics. Each quality class is a normal distribution
over them, with a covariance shrunk towards its diagonal. The score compares the two log-densities
through Mahalanobis distances, which Cholesky factors computed once make cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm.tables import is_held_out, read_corpus, stored
from quotelens.llm.words import SPACE_SEPARATED, hashed_words, text_chunks

SHRINKAGE = 0.1

_KINDS = ("upper", "digit", "mark", "symbol", "exclamation", "line")
STATISTICS = (*_KINDS, "words", "word_length", "distinct", "repeated", "symbol_words", "long_words")


def _kind_table() -> np.ndarray:
    table = np.full(256, len(_KINDS), np.uint8)
    for kind, characters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"#*$%&|<>=_~^{}[]\\/@+", b"!", b"\n")):
        table[list(characters)] = kind
    return table


_KIND = _kind_table()


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, all finite; null counts as empty."""
    rows = [np.zeros((0, len(STATISTICS)))]
    for _, data, offsets in text_chunks(column):
        n = len(offsets) - 1
        sizes = np.diff(offsets)
        kinds = np.bincount(np.repeat(np.arange(n), sizes) * 7 + _KIND[data], minlength=7 * n).reshape(n, 7)[:, :6]
        words, starts, ends, counts = hashed_words(data, offsets, SPACE_SEPARATED)
        row = np.repeat(np.arange(n), counts)
        per_row = lambda values: np.bincount(row, values, minlength=n)
        total = np.maximum(counts, 1)
        again = np.zeros(len(words), bool)
        again[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
        order = np.lexsort((words, row))
        fresh = np.ones(len(words), bool)
        fresh[1:] = (words[order][1:] != words[order][:-1]) | (row[order][1:] != row[order][:-1])
        symbol = _KIND[data[ends - 1]] == 3 if len(words) else np.zeros(0, bool)
        length = ends - starts
        rows.append(np.column_stack([
            np.sqrt(kinds / np.maximum(sizes, 1)[:, None]), np.log1p(counts), np.log1p(per_row(length) / total),
            per_row(fresh[np.argsort(order)]) / total, np.sqrt(per_row(again) / total), np.sqrt(per_row(symbol) / total), np.sqrt(per_row(length > 20) / total),
        ]))
    return np.concatenate(rows)


@dataclass
class QuadraticDiscriminant:
    """Per class (0, 1) its mean, inverse Cholesky factor and log-density offset."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, moments: dict[int, np.ndarray], shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
        """From the summed outer products of (1, statistics) of each class."""
        total = sum(m[0, 0] for m in moments.values())
        means, factors, offsets = [], [], []
        for label in (0, 1):
            m = moments[label]
            mean = m[0, 1:] / m[0, 0]
            covariance = m[1:, 1:] / m[0, 0] - np.outer(mean, mean)
            spread = np.diag(np.maximum(np.diag(covariance), 1e-4))
            factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-5 * np.eye(len(mean)))
            means.append(mean)
            factors.append(np.linalg.inv(factor))
            offsets.append(np.log(m[0, 0] / total) - np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(factors), np.array(offsets))

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely class 1 is, 0 to 1. Log-density differences are divided by the number of
        statistics, which keeps clear cases apart from each other and 0.5 where it is."""
        zero, one = (o - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, o in zip(self.means, self.factors, self.offsets))
        return 1 / (1 + np.exp(np.clip((zero - one) / x.shape[1], -500, 500)))


def fit_quality_model(statistics: DataFrame, labels: DataFrame) -> QuadraticDiscriminant | None:
    """Fit on all rows of ``statistics`` (doc_id, x) with a quality in ``labels`` (doc_id, quality).
    None unless both qualities occur."""
    side = len(STATISTICS) + 1

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, side, side))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), np.array(batch.column(1).to_pylist()).reshape(len(batch), side - 1)])
            for label in (0, 1):
                own = x[np.asarray(batch.column(0)) == label]
                sums[label] += own.T @ own
        label, cell = np.divmod(np.arange(sums.size), side * side)
        yield pa.RecordBatch.from_arrays([pa.array(label, pa.int32()), pa.array(cell, pa.int32()), pa.array(sums.ravel())], names=["label", "cell", "total"])

    labelled = statistics.join(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")), "doc_id")
    cells = labelled.select("quality", "x").mapInArrow(moments, "label int, cell int, total double").groupBy("label", "cell").agg(F.sum("total").alias("total"))
    found = {label: np.zeros(side * side) for label in (0, 1)}
    for r in cells.collect():
        found[r["label"]][r["cell"]] = r["total"]
    if not (found[0][0] and found[1][0]):
        return None
    return QuadraticDiscriminant.fit({label: m.reshape(side, side) for label, m in found.items()})


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(text_statistics(batch.column(1))), pa.list_(pa.float64()))], names=["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {id_type}, x array<double>")


def with_quality(statistics: DataFrame, model: QuadraticDiscriminant | None) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5 on). Without a model every score is 0.5."""
    id_type = statistics.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(2).to_pylist()).reshape(len(batch), len(STATISTICS))
            score = model.score(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    columns = statistics.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "x")
    return columns.mapInArrow(work, f"doc_id {id_type}, held_out boolean, score double, predicted int")


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the whole ``documents`` table with a model of all labels outside the held-out fold."""
    statistics = stored(with_statistics(read_corpus(spark, base_dir, "documents")), "quality-statistics")
    labels = read_corpus(spark, base_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return with_quality(statistics, fit_quality_model(statistics, labels))
