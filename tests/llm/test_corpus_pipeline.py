"""The stages one after another on rows with nulls, copies and benchmark passages."""

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        assert kept.columns == docs.columns and 0.9 * docs.count() < kept.count() < docs.count()
        docs = kept
    name, pack = corpus_pipeline.STAGES[-1]
    packed = pack(spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.count() < before


def test_language_stage_keeps_texts_it_cannot_judge(spark):
    schema = "doc_id bigint, text string, lang string"
    rows = [(i, "some words here", None) for i in range(20)] + [(20, "12 34", None), (21, None, None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, schema), "")
    assert {r.doc_id for r in kept.collect()} == set(range(20)), "no language to learn"
    books = [(i, "long words here " * 2_000, "en") for i in range(20)] + [(20, "неизвестное письмо", None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(books, schema), "")
    assert {r.doc_id for r in kept.collect()} == set(range(20)), "long texts teach, and an unknown script goes"
