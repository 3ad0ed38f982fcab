"""Turns a raw document table into packed training sequences.

Each stage takes and returns a DataFrame with the columns of ``documents`` and any others; the last one
returns the packed pieces. Rows are judged one by one by doc_id and text, so repeated ids, null ids and
texts of any length pass through; a null text counts as empty, and empty tables give empty results. Between stages the documents are written to the shared folder, so a stage is not
repeated when an executor is lost later on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm.decontamination import contamination
from quotelens.llm.line_dedup import without_repeated_lines
from quotelens.llm.near_duplicates import near_duplicates
from quotelens.llm.packing import packed_documents
from quotelens.llm.quality_rules import judged_documents
from quotelens.llm.tables import read_corpus, stored


def _bundled(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in one named ``others``, so that no name of theirs can clash."""
    return docs.select("doc_id", "text", F.struct(*(f"`{c}`" for c in docs.columns if c != "text")).alias("others"))


def _with_text(found: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from their bundle, with another text and its length."""
    changed = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    return found.select(*(changed.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns))


def clean(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove lines that fail the quality rules, and documents that the rules reject."""
    return _with_text(judged_documents(_bundled(docs)).where("kept"), docs, "clean_text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one copy of each line that repeats across documents. Every document stays, even without text."""
    return _with_text(without_repeated_lines(_bundled(docs)), docs, "kept_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove documents that repeat benchmark items."""
    found = contamination(docs, read_corpus(spark, base_dir, "benchmark")).where("contaminated")
    found = found.select(F.col("doc_id").alias("found_id"), "text_hash")
    rows = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return rows.join(found, same, "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into sequences."""
    return packed_documents(spark, docs)


STAGES = [
    ("quality rules", clean),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a table folder."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, base_dir)
