"""Removal of lines that repeat across documents, with built-in functions only.

Documents are taken in batches, largest ids first. The index of lines seen so far is a set of
sorted runs in levels: each batch drops the keys that the runs already settle (an anti-join), adds
the rest as a run of its own, and a level that fills up is compacted into one run of the next.
A run holds 16-byte line hashes with the number of documents and the largest document id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm.tables import ASCII_SPACE, ascii_lower, other_columns, read_corpus, stored

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
RUNS_PER_LEVEL = 2

_KEY = ["key_a", "key_b"]


class LineRuns:
    """The levelled runs: per line key the documents that hold it and the largest of their ids.

    Batches must come in descending order of document id: a settled key then has its final
    ``keeper`` and need not be counted any further.
    """

    def __init__(self, min_documents: int = MIN_DOCUMENTS, runs_per_level: int = RUNS_PER_LEVEL):
        self.min_documents, self.runs_per_level = min_documents, runs_per_level
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        union = runs[0]
        for run in runs[1:]:
            union = union.unionByName(run)
        return union.groupBy(*_KEY).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch with one row per document and distinct line key (key_a, key_b, doc_id)."""
        # Counted before the joins, a line of very many documents travels as one row per task.
        run = lines.groupBy(*_KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        for settled in self._runs():
            run = run.join(settled.where(F.col("documents") >= self.min_documents), _KEY, "left_anti")
        level = 0
        while True:
            run = stored(run.sortWithinPartitions(*_KEY), f"line-runs-{level}")
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.runs_per_level:
                return
            run, self.levels[level] = self._merged(self.levels[level]), []
            level += 1

    def repeated(self) -> DataFrame:
        """Keys found in enough documents, each with its ``keeper``."""
        return self._merged(self._runs()).where(F.col("documents") >= self.min_documents).select(*_KEY, "keeper")


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Per document the key of each line, null where the line is too short to count."""
    trimmed = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: ascii_lower(F.btrim(line, F.lit(ASCII_SPACE))))
    keys = F.transform(
        trimmed,
        lambda key: F.when(F.char_length(key) >= min_chars, F.struct(F.xxhash64(key).alias("key_a"), F.xxhash64(F.lit(1), key).alias("key_b"))),
    )
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), keys.alias("keys"))


def without_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """``docs`` (doc_id long, text, any other columns) with ``kept_text``, ``n_lines`` and ``n_dropped``,
    which replace columns of the same names.

    Lines are compared without white space at their ends and without ASCII case. One of at least
    ``min_chars`` characters that is in ``min_documents`` documents stays only in the document with
    the largest id. Every row is a document of its own; rows that share the largest id all keep the
    line, and a null id is below all others. A null text is one empty line.
    """
    keys = stored(_line_keys(docs, min_chars), "line-keys")
    cuts = sorted({*(keys.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) or [])}, reverse=True)
    runs = LineRuns(min_documents)
    doc_id = F.col("doc_id")
    for upper, lower in zip([None, *cuts], [*cuts, None]):
        batch = keys
        if upper is not None:
            batch = batch.where((doc_id < upper) | doc_id.isNull() if lower is None else doc_id < upper)
        if lower is not None:
            batch = batch.where(doc_id >= lower)
        distinct = F.array_distinct(F.filter("keys", lambda k: k.isNotNull()))
        runs.add(batch.select("doc_id", F.explode(distinct).alias("k")).select("k.*", "doc_id"))

    lines = keys.select("doc_id", "text_hash", F.posexplode("keys").alias("line", "k")).where("k is not null")
    lines = lines.select("doc_id", "text_hash", "line", "k.*").join(stored(runs.repeated(), "repeated-lines"), _KEY)
    dropped = lines.where(~doc_id.eqNullSafe(F.col("keeper"))).groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("_dropped"))
    dropped = dropped.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    rows = docs.select(F.struct(*other_columns(docs, "kept_text", "n_lines", "n_dropped")).alias("_own"))
    matches = F.col("_own.doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("_own.text") == F.col("_text_hash"))
    found = rows.join(dropped, matches, "left")

    # Between two dropped lines stands a stretch that is kept; each is copied once.
    split = found.select("_own", F.split(F.coalesce("_own.text", F.lit("")), "\n").alias("_lines"), "_dropped")
    bounds = F.concat(F.array(F.lit(-1)), F.col("_dropped"), F.array(F.size("_lines")))
    stretches = F.zip_with(bounds, F.slice(bounds, 2, F.size(bounds) - 1), lambda a, b: F.struct(a.alias("after"), b.alias("until")))
    pieces = F.transform(F.filter(stretches, lambda s: s["until"] - s["after"] > 1), lambda s: F.slice("_lines", s["after"] + 2, s["until"] - s["after"] - 1))
    kept = F.when(F.col("_dropped").isNull(), F.array_join("_lines", "\n")).otherwise(F.array_join(F.flatten(pieces), "\n"))
    n_dropped = F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long")
    return split.select("_own.*", kept.alias("kept_text"), F.size("_lines").cast("long").alias("n_lines"), n_dropped.alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove repeated lines from the whole ``documents`` table and report each document."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    found = without_repeated_lines(docs)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
