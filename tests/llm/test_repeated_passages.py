import numpy as np
import pytest

from lakewright.llm import repeated_passages
from lakewright.llm.repeated_passages import WINDOW, remove_repeats


def expected(rows):
    """Compare the words of every window with those of all documents."""
    first = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for i in range(len(words) - WINDOW + 1):
            key = tuple(words[i:i + WINDOW])
            first[key] = min(first.get(key, doc_id), doc_id)
    result = []
    for doc_id, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            if first[tuple(words[i:i + WINDOW])] < doc_id:
                gone.update(range(i, i + WINDOW))
        result.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(result, key=str)


@pytest.mark.parametrize("chars", [24_000_000, 3_000])
def test_equals_comparing_all_windows(spark, documents, words, monkeypatch, chars):
    monkeypatch.setattr(repeated_passages, "GROUP_CHARS", chars)
    shared, long, exact = words(60), words(130), " ".join(words(50))
    rows = [(i, " ".join(words(i % 40) + shared[:48 + i % 13] + words(5))) for i in range(40)]
    rows += [(100 + i, "\t".join(words(3) + long[i:] + words(i) + shared)) for i in range(20)]
    rows += [(200, exact), (201, exact), (202, exact + " one"), (203, exact.upper()), (204, exact[:-1]), (205, " ".join(long * 3)),
             (206, None), (207, ""), (208, " \n "), (209, "same " * 400), (210, "same " * 300), (5, "same " * 49)]
    found = remove_repeats(documents(rows).repartition(5)).collect()
    for r in found:
        assert r.n_words - len(r.kept_text.split()) == sum(s["last"] - s["first"] for s in r.removed)
        assert all(a["last"] < b["first"] for a, b in zip(r.removed, r.removed[1:]))
    got = [(r.doc_id, r.n_words, r.n_words - len(r.kept_text.split()), r.kept_text) for r in found]
    assert sorted(got, key=str) == expected(rows)


def test_rows_with_one_id_or_none(spark, documents, words):
    one, other = " ".join(words(70)), " ".join(words(70))
    rows = [(1, one), (1, one), (1, other), (2, other), (None, one), (None, other)]
    found = sorted((r.doc_id or 0, len(r.kept_text.split())) for r in remove_repeats(documents(rows)).collect())
    assert found == [(0, 70), (0, 70), (1, 70), (1, 70), (1, 70), (2, 0)]
    assert remove_repeats(documents([])).count() == 0


def test_a_task_sends_a_shared_window_once(words):
    """Ids and hashes of a passage in every document: all but the first are settled at once."""
    docs = np.arange(10_000)
    repeated = repeated_passages._repeats(np.full(10_000, 7, np.uint64), docs)
    assert repeated.sum() == 9_999 and not repeated[0]
