import re

import pyarrow as pa

from lakewright.llm import text as hashing

TEXTS = [None, "", " \n", "One  two\tone", "é É ë", "tail word", "word", "x" * 300 + " y", " lead"]


def test_words_hash_alike_when_equal_and_apart_otherwise(monkeypatch):
    separator = hashing.separators((0x20, 0x20), (0x09, 0x0D))
    for block in (1 << 20, 64, 7):
        monkeypatch.setattr(hashing, "BLOCK_BYTES", block)
        hashes, bounds = hashing.word_hashes(pa.array(TEXTS, pa.string()), separator)
        seen = {}
        for text, begin, end in zip(TEXTS, bounds, bounds[1:]):
            words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
            assert len(words) == end - begin
            for word, value in zip(words, hashes[begin:end].tolist()):
                assert seen.setdefault(word, value) == value
        assert len(set(seen.values())) == len(seen)


def test_a_slice_of_an_array_is_read_from_its_own_rows():
    separator = hashing.separators((0x20, 0x20))
    whole, _ = hashing.word_hashes(pa.array(["a", "b c", "d"]), separator)
    part, bounds = hashing.word_hashes(pa.array(["a", "b c", "d"]).slice(1, 1), separator)
    assert part.tolist() == whole[1:3].tolist() and bounds.tolist() == [0, 2]
