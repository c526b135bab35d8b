"""Token counts of texts, encoded in balanced batches without keeping the tokens."""

from __future__ import annotations

import functools
import os
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.llm.text import batched

#: Characters encoded in one piece; longer texts are split where no token can cross.
PIECE_CHARS = 1 << 14

#: One space between two characters that are no white space.
_SAFE = re.compile(r"(?<=\S) (?=\S)")


@functools.lru_cache(maxsize=2)
def _encoder(path: str):
    """A function from a list of texts to their token counts, and whether texts may be split."""
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
        # A space starts a token and is put before each text, so a text may be split at one.
        splits = (not any("▁" in p.lstrip("▁") for p in pieces)
                  and len(model.encode("a b")) == 2 * len(model.encode("a")))
        return (lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]), splits
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    return (lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]), False


def split_text(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a text at single spaces into pieces of about ``size`` characters.

    The space at a cut is dropped. Text without such a space stays in one piece.
    """
    pieces, begin = [], 0
    while len(text) - begin > size:
        cut = _SAFE.search(text, begin + size)
        if not cut:
            break
        pieces.append(text[begin:cut.start()])
        begin = cut.end()
    return [*pieces, text[begin:]]


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """Tokens of each whole text, without special tokens. A null or empty text has 0.

    ``tokenizer_path`` is a sentencepiece ``.model`` or a tokenizers ``.json`` file
    that every executor can open.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode, splits = _encoder(tokenizer_path)
        owners, pieces = [], []
        for row, text in enumerate(texts.to_pylist()):
            for piece in split_text(text) if text and splits else [text or ""]:
                owners.append(row)
                pieces.append(piece)
        counts, at = [0] * len(texts), 0
        for run in batched(pieces):
            for tokens in encode(run):
                counts[owners[at]] += tokens
                at += 1
        return pa.array(counts, pa.int64())
    return count(text)
