"""Line-first cleaning with quality rules, with built-in functions only.

Each line is judged on its own: by its punctuation, as navigation, and as boilerplate. Failing
lines are removed, and a document that loses too much of its text with them is rejected. A document
is also rejected when it is very short or mostly repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.functions.jsonx import with_computed
from quotelens.llm.tables import ASCII_SPACE, other_columns, read_corpus

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_LOST_SHARE = 0.5
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept")

_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_SHOUT = r"!{2,}"
_SEPARATOR = r"(?<=[\x20\x09])[|>/»›•·](?=[\x20\x09])"
# Phrases that mark site boilerplate when they stand in a short line.
BOILERPLATE = (
    r"(?i)\b(enable javascript|accept (all )?cookies|we use cookies|all rights reserved|terms of (use|service)|privacy policy|"
    r"click here|skip to (main )?content|log ?in|sign ?(in|up)|subscribe to our|share on|back to top|lorem ipsum)\b"
)
BOILERPLATE_WORDS = 15


def line_fails(line: Column) -> Column:
    """Whether a line is decoration, navigation or boilerplate rather than text."""
    words = F.regexp_count(line, F.lit(_WORD))
    marks = F.regexp_count(line, F.lit(_SYMBOL)) + F.regexp_count(line, F.lit(_SHOUT))
    separators = F.regexp_count(line, F.lit(_SEPARATOR))
    punctuation = (marks >= 3) & (4 * marks > words)
    navigation = (separators >= 2) & (words <= 5 * (separators + 1))
    return punctuation | navigation | ((words <= BOILERPLATE_WORDS) & F.regexp_like(line, F.lit(BOILERPLATE)))


def _windows(hashes: Column) -> Column:
    """Three-word windows as (hash, place)."""
    return F.transform(
        F.when(F.size(hashes) >= 3, F.sequence(F.lit(0), F.size(hashes) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i")),
    )


def judged_documents(docs: DataFrame, min_words: int = MIN_WORDS, max_repeated_share: float = MAX_REPEATED_SHARE,
                     max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """``docs`` (text, any other columns) with the figures and verdicts of the rules.

    Adds n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier one), n_repeat_words
    (words in three-word windows that occur again), base_failed (too short, or too much repeated),
    clean_text (without failing lines) and kept; they replace columns of the same names. A null text has
    no words and is not kept.
    """
    own = other_columns(docs, *FIGURES)
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(ASCII_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE))
    step = docs.select(F.struct(*own).alias("_own"), text.alias("_text"), words.alias("_words"), F.split(text, "\n").alias("_lines"))

    filled = F.filter("_lines", lambda line: F.btrim(line, F.lit(ASCII_SPACE)) != "")
    step = step.select(
        "_own", "_lines", F.size("_words").cast("long").alias("n_words"), F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(_SYMBOL)).cast("long").alias("n_symbols"), filled.alias("_filled"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"), F.filter("_lines", lambda line: ~line_fails(line)).alias("_good"),
    )
    step = step.withColumn("_windows", _windows(F.col("_hashes"))).drop("_hashes")
    # Sorting is only needed where some window does occur twice.
    repeats = F.size(F.array_distinct("_windows.h")) < F.size("_windows")
    step = step.withColumn("_sorted", F.when(repeats, F.sort_array("_windows"))).drop("_windows")
    same = lambda w, j: (w["h"] == F.get("_sorted", j - 1)["h"]) | (w["h"] == F.get("_sorted", j + 1)["h"])
    places = F.sort_array(F.transform(F.filter("_sorted", lambda w, j: F.coalesce(same(w, j), F.lit(False))), lambda w: w["i"]))
    step = step.withColumn("_places", places).drop("_sorted")
    gaps = F.zip_with(F.slice("_places", 2, F.greatest(F.size("_places"), F.lit(0))), F.slice("_places", 1, F.greatest(F.size("_places") - 1, F.lit(0))), lambda b, a: F.least(F.lit(3), b - a))
    n_repeat_words = F.when(F.size("_places") > 0, 3 + F.aggregate(gaps, F.lit(0), lambda n, gap: n + gap)).otherwise(0).cast("long")
    # A filter on the verdict must not copy all of the above into itself, so the figures are computed once.
    step = with_computed(step.select("_own", "n_words", "word_chars", "n_symbols", "_filled", "_places", "_good"), {
        "n_dup_lines": (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long"),
        "n_repeat_words": n_repeat_words,
        "clean_text": F.array_join("_good", "\n"),
        "_counted": F.struct("n_words", "word_chars", "n_symbols"),
    }).select("_own", "_counted.*", "n_dup_lines", "n_repeat_words", "clean_text")
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated_share * F.col("n_words"))
    left = F.char_length(F.regexp_replace("clean_text", _SPACE, ""))
    loses_little = left >= (1 - max_lost_share) * F.col("word_chars")
    return step.select("_own.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), "clean_text", (~base_failed & loses_little).alias("kept"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    return judged_documents(docs).drop("text", "clean_text")
