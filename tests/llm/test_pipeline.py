"""Each stage of the corpus pipeline on small documents; the personal data is made up."""

import os

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, leaks string"


@pytest.fixture()
def source(spark, words, scratch):
    item = " ".join(words(25))
    rows = [(i, " ".join(words(60)).capitalize() + ".") for i in range(200)]
    rows += [(i, " ".join(w.upper() + "!!" for w in words(60))) for i in range(200, 280)]
    rows += [(300, rows[3][1]), (300, rows[3][1]), (301, rows[4][1] + " " + item), (302, " ".join(words(60)) + " Jo: jo@mail.example.org"),
             (303, None), (304, ""), (None, rows[6][1])]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or ""), None) for i, t in rows], COLUMNS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(280)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_decisions_of_every_stage_take_effect(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, source)
    kept = {r.doc_id for r in good.collect()}
    assert good.columns == docs.columns and set(range(200)) <= kept and len(kept & set(range(200, 280))) <= 2
    single = corpus_pipeline.keep_distinct(spark, docs, source)
    ids = [r.doc_id for r in single.collect()]
    assert single.columns == docs.columns and 300 not in ids and 3 in ids and len(ids) == len(set(ids))
    clean = corpus_pipeline.keep_unleaked(spark, docs, source)
    assert clean.columns == docs.columns and {r.doc_id for r in docs.exceptAll(clean).collect()} == {301}
    hidden = {r.doc_id: r for r in corpus_pipeline.hide_personal_data(spark, docs, source).collect()}
    assert hidden[302].text.endswith("Jo: [EMAIL]") and hidden[302].n_chars == len(hidden[302].text)


def test_a_text_is_not_lost_with_a_copy_that_has_its_id(spark, words):
    copied, single = " ".join(words(60)), " ".join(words(60))
    docs = spark.createDataFrame([(1, copied), (5, copied), (5, single), (5, single)], "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.keep_distinct(spark, docs, "").collect())) == [(1, copied), (5, single)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_whole_run(spark, source):
    pieces = corpus_pipeline.run(spark, source).collect()
    packed = {r.doc_id for r in pieces}
    assert 302 in packed and not packed & {300, 301}
    assert all(len(r.ids) == 4 * r.length for r in pieces)
