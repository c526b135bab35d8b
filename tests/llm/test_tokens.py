import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewright.llm import packing, queries, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizer files")

ODD = [None, "", " ", "\n\n", "a  b", "It's <|endoftext|> </s> fine,now...", "ΣΑΣ ǅ é  x\x1cy", "!?" * 30, "x" * 40_000]


def texts(words):
    return ODD + [" ".join(words(n)).capitalize() + ".\nEnd" for n in (1, 5, 300, 700, 9_000)]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_equal_those_of_whole_texts(documents, words, name):
    path = os.path.join(FOLDER, name)
    if name.endswith(".model"):
        import sentencepiece
        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        from tokenizers import Tokenizer
        encode = lambda t: Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids
    rows = list(enumerate(texts(words)))
    got = documents(rows).select("doc_id", token_counts.count_tokens(F.col("text"), path).alias("tokens")).collect()
    assert {r.doc_id: r.tokens for r in got} == {i: len(encode(t or "")) for i, t in rows}


def test_pieces_give_back_every_token(documents, words):
    from tokenizers import Tokenizer
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = list(enumerate(texts(words)))
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for piece in packing.pack_documents(documents(rows).repartition(3), path).collect():
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for i, text in rows:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for piece in sorted(by_document[i], key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids == ids[at:at + piece.length].tobytes()
            at += piece.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for piece in sorted(pieces, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= packing.CAPACITY


def test_digests_are_those_of_the_ids(spark, documents, words, scratch):
    documents(list(enumerate(texts(words)))).write.parquet(f"{scratch}/documents.parquet")
    ids = packing.pack_documents(spark.read.parquet(f"{scratch}/documents.parquet"), os.path.join(FOLDER, "word_bpe_49k.json"))
    digests = {(r.doc_id, r.start): r.ids_crc32 for r in queries.packed_documents(spark, scratch).collect()}
    assert digests == {(r.doc_id, r.start): zlib.crc32(r.ids) for r in ids.collect()}


def test_no_documents(documents):
    assert packing.pack_documents(documents([]), os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0


def test_words_are_dropped_from_the_cache_only_when_not_used(words, monkeypatch):
    monkeypatch.setattr(packing, "CACHE_BYTES", 60_000)
    tokenizer = packing.WordTokenizer(os.path.join(FOLDER, "word_bpe_49k.json"))
    learned, learn = [], tokenizer._learn
    monkeypatch.setattr(tokenizer, "_learn", lambda new: learned.append(new) or learn(new))
    for i in range(60):
        text = f"always {' '.join(w + 'x' * (i % 7) for w in words(30))}."
        ids = tokenizer._tokenizer.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode([text]) == [np.array(ids, "<u4").tobytes()]
    assert sum("always" in new for new in learned) == 1
    assert len(tokenizer._known) + len(tokenizer._older) < 600


def test_letters_that_are_normalised_to_a_mark_keep_their_stop():
    tokenizer = packing.WordTokenizer(os.path.join(FOLDER, "word_bpe_49k.json"))
    for text in ["İzmir İ, a.", "क़, b", "<|ENDOFTEXT|> Don't, 1.5 é.", "", "\n"]:
        ids = tokenizer._tokenizer.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode([text]) == [np.array(ids, "<u4").tobytes()]
