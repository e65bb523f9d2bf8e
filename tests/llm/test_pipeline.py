"""The corpus pipeline from raw documents to packed sequences."""

import os

import corpus_pipeline
from pqrforge.llm import secrets


def test_stages_keep_the_columns_and_do_their_work(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = raw = spark.read.parquet(f"{data}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, data), "stage")
        assert docs.columns == raw.columns, name
        if name == "secret scan":
            assert secrets.secret_spans(docs).filter("size(spans) > 0").count() == 0
            assert docs.count() == before.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, data)
    assert packed.filter("size(ids) != length").count() == 0
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count() > 50


def test_documents_without_an_id_or_with_a_repeated_one_stay(spark):
    texts = ["green apples grow on old trees", "the ship left port before the storm began", "nobody reads long manuals at night"]
    rows = [(None, texts[0], "web"), (7, texts[1], "web"), (7, texts[2], "web"), (8, texts[2], "web"), (7, texts[2], "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == set(rows[:3]) and kept.count() == 3
