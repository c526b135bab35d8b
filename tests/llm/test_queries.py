"""Every query over whole small tables, compared with plain Python. All rows are made up for the tests."""

import hashlib
import os
import zlib

import pytest

from lakewright.llm import queries

TOKENIZERS = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of tokenizer files")
TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture()
def folder(spark, scratch):
    def write(**tables):
        for name, schema in TABLES.items():
            spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


def documents(texts):
    return [(i, text, "en", "web", None) for i, text in enumerate(texts)]


def by_id(df):
    return {row[0]: row for row in df.collect()}


def test_digests_and_splits(spark, folder, words):
    item, other = " ".join(words(12)), " ".join(words(12))
    texts = [f"Intro {item} end {other}", f"only {other}", None, "", "Mail a.b@c.example or +49 (30) 1234567, 10.0.0.1 é 999.1.1.1"]
    texts += [" ".join(words(40)) for _ in range(40)]
    source = folder(documents=documents(texts), benchmark=[(10, item), (9, other)], labels=[(i, i % 2, 0) for i in range(45)])

    leaks = by_id(queries.document_leaks(spark, source))
    assert [leaks[i].items_sha256 for i in range(3)] == [sha("10,9"), sha("9"), sha("")]
    assert [leaks[i].contaminated for i in range(3)] == [True, True, False] and leaks[0].n_items == 2

    found = by_id(queries.document_personal_data(spark, source))
    spans = [("email", "a.b@c.example"), ("phone", "+49 (30) 1234567"), ("ip", "10.0.0.1")]
    listed = ",".join(f"{kind}:{texts[4].index(text)}:{texts[4].index(text) + len(text)}" for kind, text in spans)
    assert (found[4].base_sha256, found[4].spans) == (sha(listed), listed)
    assert (found[4].n_email, found[4].n_ip, found[4].n_card, found[4].n_phone) == (1, 1, 0, 1)
    assert (found[2].base_sha256, found[2].spans) == (sha(""), "")

    quality = by_id(queries.document_quality(spark, source))
    languages = by_id(queries.document_languages(spark, source))
    for i in range(len(texts)):
        assert quality[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert quality[i].predicted == int(quality[i].score >= 0.3)
        assert languages[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
    assert languages[2].lang_pred == languages[3].lang_pred == "und" and languages[5].lang_pred == "en"


@TOKENIZERS
def test_token_limit(spark, folder):
    found = by_id(queries.document_tokens(spark, folder(documents=documents(["the " * 4096, "the " * 4097, "é", None]))))
    assert [(r.n_tokens > 4096) == r.over_limit for r in found.values()] == [True] * 4
    assert found[1].over_limit and not found[3].over_limit and [found[i].n_bytes for i in (2, 3)] == [2, 0]


def test_archived_pages_and_vectors(spark, folder):
    html = "<p>é</p>" * 20
    source = folder(pages=[(3, "https://a.example/", html), (2, None, html), (5, "u", None)],
                    embeddings=[(100, [0.0, 1.0]), (1, [0.0, 2.0]), (2, [3.0, 1.0]), (3, [0.0, 0.0]), (4, None), (200, [0.0, 1.0])])
    pages = by_id(queries.archived_pages(spark, source))
    size = len(html.encode())
    assert tuple(pages[2])[1:] == (size, sha(html), "response", None)
    assert tuple(pages[3])[1:] == (size, sha(html), "revisit", 2)
    assert tuple(pages[5])[1:] == (0, sha(""), "response", None)
    near = queries.similar_vectors(spark, source).where("query_id = 100").orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in near] == [(1, 200, 0.0), (2, 1, 1.0), (3, 2, 3.0)]


def test_no_rows(spark, folder):
    source = folder()
    for query in (queries.document_quality, queries.document_groups, queries.document_leaks, queries.document_personal_data,
                  queries.document_languages, queries.document_rearrangements, queries.document_passages,
                  queries.document_manifest, queries.page_articles, queries.similar_vectors):
        assert query(spark, source).count() == 0
