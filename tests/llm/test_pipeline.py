"""The corpus pipeline on documents whose ids are no keys."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import words


def test_documents_that_share_an_id_or_have_none_stay(spark, tmp_path):
    # Made-up documents: two sources that both count from 1, and rows without id. Two texts are copies.
    texts = [words(i, 80 + i) for i in range(6)]
    rows = [(1, texts[0]), (2, texts[1]), (1, texts[2]), (2, texts[3]), (None, texts[4]), (None, texts[5]), (1, texts[1]), (None, texts[4])]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{at}")
        docs = spark.read.parquet(f"{tmp_path}/{at}")
        if "text" in docs.columns:
            assert {r.text for r in docs.collect()} == set(texts)
            assert docs.count() == (8 if at == 0 else 6)
    assert sorted(str(r.doc_id) for r in docs.collect())[-2:] == ["None", "None"]
    assert docs.count() == 6


def test_columns_named_like_the_pipelines_own_stay(spark, tmp_path):
    # Made-up documents of two sources, of which one is repeated to reach its weight.
    rows = [(i, words(i, 80 + i), "en", f"s{i % 2}", f"row {i}", i, "x") for i in range(12)]
    schema = "doc_id long, text string, lang string, source string, _row string, copies int, kept string"
    docs = spark.createDataFrame(rows, schema)
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{at}")
        docs = spark.read.parquet(f"{tmp_path}/{at}")
        assert docs.columns[:7] == ["doc_id", "text", "lang", "source", "_row", "copies", "kept"]
        assert {tuple(r)[:7] for r in docs.collect()} <= set(rows) and not docs.isEmpty()
    assert corpus_pipeline.pack(spark, docs, "").select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_table_goes_through_all_stages(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.isEmpty()
