import pytest

from lakewright.llm import near_duplicates as module
from lakewright.llm.components import connected_components


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def expected(rows, percent):
    """Groups by comparing every pair."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("percent", [85, 80])
def test_groups_equal_those_of_all_pairs(documents, words, monkeypatch, percent):
    monkeypatch.setattr(module, "BLOCK", 4)  # so that a small group already takes several blocks
    base, rows = words(120), [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "One  TWO"), (6, "one two three")]
    for i in range(10, 60):  # a large group whose members differ from each other by one to three words
        copy = list(base)
        for at in words(1 + i % 3):
            copy[(hash_of(at) + i * 7) % 120] = at + "x"
        rows.append((i, " ".join(copy)))
    rows += [(i, " ".join(words(40))) for i in range(60, 80)]
    rows += [(80, rows[-1][1]), (81, " ".join(base).upper())]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in module.near_duplicates(documents(rows), percent / 100).collect()}
    assert got == expected(rows, percent)


def test_documents_that_share_eight_tenths_are_grouped_unless_more_is_asked(documents, words):
    base = words(204)  # 200 shingles
    rows = [(1, " ".join(base)), (2, " ".join([*base[:182], *(f"{w}x" for w in base[182:])]))]  # 178 of 222 shared
    assert {r.component_id for r in module.near_duplicates(documents(rows)).collect()} == {1}
    assert {r.component_id for r in module.near_duplicates(documents(rows), 0.85).collect()} == {1, 2}


def test_bands_find_nearly_every_pair():
    for similarity in (0.5, 0.7, 0.8, 0.85, 0.95):
        size = module.band_length(similarity)
        assert size == 1 or (1 - similarity ** size) ** (module.BINS // size) <= 1e-6

def hash_of(word):
    return sum(map(ord, word))


def test_no_documents(documents):
    assert module.near_duplicates(documents([])).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}, 200: 200, 300: 200}
