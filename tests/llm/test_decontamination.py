import re
import time

from lakewright.llm import decontamination as module

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall((text or "").encode().lower())


def expected(text, items):
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        whole = split(item)
        size = min(10, len(whole))
        windows = {tuple(whole[i:i + size]) for i in range(len(whole) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(item_id)
    return len(words), len(hit), sorted(found)


def test_hits_equal_those_of_every_window(spark, documents, words, monkeypatch):
    items = [(i, " ".join(words(30))) for i in range(1, 6)]
    items += [(6, "alpha, beta gamma"), (7, "same " * 14), (8, None), (9, "?!"), (10, items[0][1]), (None, "lost item")]
    leak = items[0][1].split()
    rows = [(1, " ".join(words(50) + leak[5:15] + words(5))), (2, " ".join(leak[5:14])), (3, items[1][1].upper() + "!"),
            (4, "so ALPHA beta... gamma"), (5, "same-" * 40), (6, None), (7, ""), (8, " ".join(words(400))),
            (9, " ".join(leak[:12] + leak[8:20])), (10, "beta gamma alpha")]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = {i: expected(t, [x for x in items if x[0]]) for i, t in rows}
    for size in (1 << 24, 150):  # in one pass, and in several
        monkeypatch.setattr(module, "BLOCK_CHARS", size)
        got = module.find_leaks(documents(rows), table, "found").collect()
        assert {r.doc_id: (r.found.n_words, r.found.n_hit, r.found["items"]) for r in got} == want


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert module.find_leaks(documents([(1, "a b")]), none).first().leaks.n_hit == 0
    assert module.find_leaks(documents([]), none).count() == 0


def test_a_million_repeated_words_take_seconds(spark, documents):
    items = spark.createDataFrame([(1, "same " * 200), (2, "other " * 200)], "item_id long, text string")
    begin = time.monotonic()
    found = module.find_leaks(documents([(1, "same " * 1_000_000), (2, "x " * 20 + "same " * 9)]), items).orderBy("doc_id").collect()
    assert [(r.leaks.n_hit, r.leaks["items"]) for r in found] == [(1_000_000, [1]), (0, [])]
    assert time.monotonic() - begin < 60


def test_a_document_column_may_have_any_name(spark, documents, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_CHARS", 5)
    items = spark.createDataFrame([(1, "one two"), (2, "three four")], "item_id long, text string")
    table = documents([(1, "one two three")]).withColumnRenamed("n", "more")
    assert module.find_leaks(table, items).columns == table.columns
