"""The whole pipeline over a few made-up documents."""

from __future__ import annotations

import corpus_pipeline
from texts import SCHEMA, odd_documents, prose


def test_stages_keep_clean_documents(spark, out_dir):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).drop("score", "digest")
    docs.write.parquet(f"{out_dir}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, kept, out_dir))
        assert kept.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    # Without a letter: 0, 1, 2, 4.  Copies: 6 of 5, 9 of 8, 16 of 15.
    assert not {0, 1, 2, 4, 6, 9, 16} & set(texts)
    assert all(texts[i] == t for i, t, *_ in odd_documents() if i >= 18)
    packed = corpus_pipeline.run(spark, out_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(texts)


def test_copies_from_80_percent_on_are_dropped(spark, out_dir):
    words = prose(70, 400).split()
    # Seven changed words touch 35 of 396 shingles: 361 of 431 are shared, 83.8 %.
    near = [f"new{i}" if i % 50 == 25 and i < 350 else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words), "en"), (2, " ".join(near), "en"), (3, prose(71, 400), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, out_dir)
    assert {r["doc_id"] for r in kept.collect()} == {1, 3}


def test_a_repeated_row_keeps_its_text_once(spark, out_dir):
    rows = [(1, prose(72, 200), "en", 0), (1, prose(72, 200), "en", 0), (2, prose(73, 200), "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_passages):
        docs = corpus_pipeline.materialize(stage(spark, docs, out_dir))
    assert sorted((r["doc_id"], r["text"]) for r in docs.collect()) == [r[:2] for r in rows[1:]]


def test_two_texts_under_one_id_both_stay(spark, out_dir):
    texts = [prose(80 + i, 300) for i in range(4)]
    rows = [(1, texts[0], "en", "web", 0), (1, texts[1], "en", "web", 0), (1, texts[1], "en", "web", 0),
            (1, None, "en", "web", 0), (2, texts[2], "en", "web", 0), (3, texts[3], "en", "web", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{out_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, out_dir)
    assert {r["doc_id"] for r in packed.collect()} == {1, 2, 3, 4}


def test_documents_stay_when_none_has_a_language(spark, out_dir):
    rows = [(1, prose(74, 50), None), (2, "12 + 3", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, out_dir).collect()
    assert {(r["doc_id"], r["lang"]) for r in kept} == {(1, None), (4, None)}
