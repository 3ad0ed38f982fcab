"""The whole pipeline over the smallest tables: what each stage removes, and what survives."""

from __future__ import annotations

import corpus_pipeline
from quotelens.llm.tables import read_corpus, stored


def test_stages_keep_columns_and_drop_rows(spark, small_dir):
    docs = read_corpus(spark, small_dir, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small_dir), "pipeline-test")
        assert docs.columns == columns
        before, left = left, docs.count()
        assert 0 < left <= before and (left < before or name != "quality rules")
    packed = corpus_pipeline.pack_sequences(spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == left


def test_odd_rows_and_clashing_columns(spark, small_dir):
    text = " ".join(f"word{i}" for i in range(80)) + ".\n"
    extra = ["kept", "clean_text", "n_words", "kept_text", "n_lines", "_dropped", "_lines", "_doc_id", "_text_hash", "_own", "text_hash", "others", "row", "found_id"]
    shared = "a line that is repeated in all of these texts\n"
    rows = [(1, text), (1, text), (None, text + "and more"), (2, None), (3, ""), (4, shared + "x" * 200_000), *((10 + i, shared + text.replace("word", f"w{i}x")) for i in range(4))]
    schema = "doc_id long, text string, " + ", ".join(f"{name} string" for name in extra)
    docs = spark.createDataFrame([(*row, *extra) for row in rows], schema)
    for given in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, given, small_dir)
            assert found.columns == docs.columns
            assert all(list(r)[2:] == extra for r in found.collect())
        corpus_pipeline.pack_sequences(spark, given, small_dir).collect()
    cleaned = corpus_pipeline.clean(spark, docs, small_dir).collect()
    assert sorted(r.doc_id or 0 for r in cleaned) == [0, 1, 1, 10, 11, 12, 13]
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, small_dir).collect()}
    assert [i for i, t in kept.items() if t and shared[:-1] in t] == [13] and len(kept[4]) == 200_000
