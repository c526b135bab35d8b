import hashlib

import numpy as np
from pyspark.sql import functions as F

from lakewright.llm.fill_in_middle import ExceptionIndex, fill_in_middle, restored

TEXTS = ["", None, "a", "é", "plain ascii text", "naïve café 日本語 🙂 end", "🙂" * 7, "holds <M> a marker", "<S", "P><", "x" * 9_000 + "ü"]


def expected(doc_id, text):
    """Cut with Python's own code points."""
    text = text or ""
    drawn = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, other, share, kind = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or share % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted([one % (len(text) + 1), other % (len(text) + 1)])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if kind % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_cuts_by_code_point_and_gives_the_text_back(spark, documents):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(330)]
    found = fill_in_middle(documents(rows)).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    texts = dict(rows)
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")


def test_repeated_rows_missing_ids_and_no_rows(spark, documents):
    found = fill_in_middle(documents([(4, "one two"), (4, "one two"), (None, "three")])).collect()
    assert found[0] == found[1] and found[2].n == 5
    assert fill_in_middle(documents([])).count() == 0


def test_index_holds_only_characters_of_several_bytes():
    text = "ab" * 1000 + "é日🙂" + "c" * 1000
    index = ExceptionIndex(np.frombuffer(text.encode(), np.uint8))
    assert len(index._bytes) == 3
    points = np.arange(len(text) + 1)
    sizes = np.array([len(c.encode()) for c in text])
    assert (index.bytes(points) == np.append(0, np.cumsum(sizes))).all()
    assert (index.points(index.bytes(points)) == points).all()
