"""Quality and language are judged by accuracy on documents kept out of the training."""

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from lakewright.llm import language
from lakewright.llm.language import fit_language, language_of
from lakewright.llm.quality import fit_quality, quality_score


def test_quality_of_held_out_documents(spark, documents, words):
    good = [(i, " ".join(words(80)).capitalize() + ".") for i in range(300)]
    bad = [(i, " ".join(w.upper() + "!!" for w in words(80))) for i in range(300, 400)]
    table = documents(good + bad + [(900, None), (901, ""), (902, "a" * 200_000)])
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(400)] + [(None, 1, 0), (5, None, 0)],
                                   "doc_id long, quality int, toxic int")
    model = fit_quality(table, labels.where("doc_id % 5 != 0 or doc_id is null"))
    scores = {r.doc_id: r.s for r in table.select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()}
    held_out = range(0, 400, 5)
    assert sum((scores[i] >= 0.3) == (i < 300) for i in held_out) >= 0.97 * len(held_out)
    assert scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values())


def test_quality_without_labels_is_a_constant(spark, documents):
    model = fit_quality(documents([(1, "a")]), spark.createDataFrame([], "doc_id long, quality int"))
    assert documents([(1, "a")]).select(quality_score(F.col("text"), model).alias("s")).first().s == 0.5


def test_language_of_held_out_documents(spark):
    parts = {"aa": "the and of ing tion er ly", "bb": "der die ung keit schen ich zu", "cc": "él ció que os ñar mente la"}
    rows = [(i, " ".join(s[(i * k + k // 3) % 7] + s[k % 7] for k in range(1, 15)), lang)
            for i in range(60) for lang, s in ((k, v.split()) for k, v in parts.items())]
    rows = [(n, text, lang) for n, (_, text, lang) in enumerate(rows)]
    odd = [(900, None, "aa"), (901, "", None), (902, "12 .. !", "bb"), (903, "der und", None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = fit_language(table.where("doc_id % 4 != 2"))
    got = {r.doc_id: r.p for r in table.select("doc_id", language_of(F.col("text"), model).alias("p")).collect()}
    assert all(got[i].lang == lang and 0 <= got[i].score <= 1 for i, _, lang in rows)
    assert [got[i].lang for i in (900, 901, 902)] == ["und"] * 3
    assert fit_language(table.where("lang = 'zz'")) is None
    assert table.select(language_of(F.col("text"), None).alias("p")).first().p.lang == "und"


def test_language_of_a_very_long_text_needs_little_memory():
    source = random.Random(3)
    model = language.LanguageModel(("a", "b"), np.zeros(2), np.log(np.random.default_rng(1).random((language.BUCKETS, 2), np.float32)))
    text = "".join(source.choices("abcdefg hijk é", k=300_000))
    whole = np.concatenate(list(language._buckets(text)))
    assert len(whole) == sum(len(text) + 3 - size for size in language.GRAMS)
    assert (language._counts(text) == np.bincount(whole, minlength=language.BUCKETS)).all()
    tracemalloc.start()
    assert language._counts(text * 66) @ model.log_grams is not None  # 20 million characters
    assert tracemalloc.get_traced_memory()[1] < 400 << 20
    tracemalloc.stop()
