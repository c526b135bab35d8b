"""Harmonic packing of tokenised documents into training sequences.

Pieces fall into classes by the reciprocal part of a sequence that they fill: 1, 1/2,
1/4 and so on. A sequence of class k takes exactly k pieces, so workers fill theirs
without knowing of each other. Documents are cut so that pieces fill their part
exactly; only a tail of up to ``SMALLEST`` tokens may leave some of its part unused.
"""

from __future__ import annotations

import functools
import itertools
import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.llm.text import batched
from lakewright.session import new_workspace
from lakewright.sources.tables import write_layer

CAPACITY = 2048
#: Tokens in the smallest class.
SMALLEST = 8
#: Characters that a worker splits into words at once.
BATCH_CHARS = 1 << 22
#: Bytes of memory, about, that a worker spends on the ids of known words.
CACHE_BYTES = 160 << 20
#: Memory of a known word beyond its letters and ids, most of it while words are looked up.
ENTRY_BYTES = 100

#: A stop after a plain letter or digit, where a token ends in any case. Some other letters
#: are normalised to a letter and a mark, which forms a token with the stop.
_STOP = r"([A-Za-z0-9])([.,])"

_SCHEMA = """doc_id long, start long, length long, ids binary, doc_tokens long,
             task int, pieces int, bin long, rank int, offset long, full boolean"""


def _entries(words: pa.Array, ids: pa.Array) -> pa.RecordBatch:
    return pa.record_batch([words, ids], ["word", "ids"])


class WordTokenizer:
    """Ids of whole texts, for a tokenizer whose tokens never cross white space.

    Texts are split into words, and their ids joined, as Arrow arrays. Distinct words are encoded
    once and remembered, in two generations: when the newer one has used half of ``CACHE_BYTES``,
    the older one is dropped, with all words that no text has used since. ``encode`` gives the
    ids as little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._known = self._older = _entries(pa.array([], pa.large_string()), pa.array([], pa.large_binary()))
        self._plain = self._keeps_letters()

    def _keeps_letters(self) -> bool:
        """Whether a run of the letters A-Z reaches the model as one word, in lower case."""
        letters, steps = string.ascii_lowercase, self._tokenizer
        if not steps.normalizer or not steps.pre_tokenizer:
            return False
        return (steps.normalizer.normalize_str(string.ascii_uppercase + letters) == 2 * letters
                and [word for word, _ in steps.pre_tokenizer.pre_tokenize_str(letters)] == [letters]
                and not any(t.content.isalpha() for t in steps.get_added_tokens_decoder().values()))

    def _learn(self, words: list[str]) -> pa.Array:
        """The ids of words, each encoded by itself."""
        model, ids, rest = self._tokenizer.model, [], []
        for word in words:
            if self._plain and word.isascii() and word.isalpha():
                ids.append([token.id for token in model.tokenize(word.lower())])
            else:
                rest.append(len(ids))
                ids.append([])
        others = self._tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)
        for i, found in zip(rest, others):
            ids[i] = found.ids
        ends = np.cumsum([0, *map(len, ids)], dtype="<i8") * 4
        data = np.fromiter(itertools.chain.from_iterable(ids), "<u4", ends[-1] // 4)
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(data)])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words, which are all known afterwards."""
        if self._known.nbytes + ENTRY_BYTES * len(self._known) > CACHE_BYTES // 2:
            self._older, self._known = self._known, self._known.slice(0, 0)
        place = pc.index_in(words, value_set=self._known["word"])
        new = words.filter(place.is_null())
        before = pc.index_in(new, value_set=self._older["word"])
        used, unknown = self._older.take(before.drop_null()), new.filter(before.is_null())
        # Where the new words come to lie: those of the older generation first.
        old = before.is_valid().to_numpy(zero_copy_only=False)
        place = place.fill_null(-1).to_numpy().copy()
        place[place < 0] = len(self._known) + np.where(old, np.cumsum(old), len(used) + np.cumsum(~old)) - 1
        self._known = pa.concat_batches([self._known, used, _entries(unknown, self._learn(unknown.to_pylist()))])
        return self._known["ids"].take(pa.array(place))

    def encode(self, texts: list[str]) -> list[bytes]:
        spaced = pc.replace_substring_regex(pa.array(texts, pa.large_string()), _STOP, r"\1 \2")
        split = pc.split_pattern(pc.replace_substring(spaced, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, "<i8")[split.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in itertools.pairwise(ends)]


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def cut(tokens: int) -> Iterator[tuple[int, int]]:
    """Length and class of the pieces of a document, in order."""
    part = CAPACITY
    while tokens:
        while part > max(tokens, SMALLEST):
            part //= 2
        length = min(tokens, part)
        yield length, CAPACITY // part
        tokens -= length


def _pack(path: str, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, bins = TaskContext.get().partitionId(), itertools.count()
        open_bins: dict[int, list[tuple]] = {}
        names = [f.split()[0] for f in _SCHEMA.split(",")]
        end = np.array([end_id], "<u4").tobytes()

        def table(rows: list[tuple], full: bool) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 9
            kinds = [pa.int64()] * 3 + [pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            arrays.insert(5, pa.array([task] * len(rows), pa.int32()))
            return pa.record_batch([*arrays, pa.array([full] * len(rows), pa.bool_())], names)

        for batch in batches:
            ids = iter(batch.column("doc_id").to_pylist())
            for texts in batched([t or "" for t in batch.column("text").to_pylist()], BATCH_CHARS):
                rows: list[tuple] = []
                for data in _tokenizer(path).encode(texts):
                    data, doc_id, start = data + end, next(ids), 0
                    total = len(data) // 4
                    for length, pieces in cut(total):
                        piece = data[4 * start:4 * (start + length)]
                        filled = open_bins.setdefault(pieces, [])
                        offset = filled[-1][2] + filled[-1][8] if filled else 0
                        number = filled[0][6] if filled else next(bins)
                        filled.append((doc_id, start, length, piece, total, pieces, number, len(filled), offset))
                        start += length
                        if len(filled) == pieces:
                            rows += open_bins.pop(pieces)
                yield table(rows, True)
        yield table([row for filled in open_bins.values() for row in filled], False)
    return pack


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``CAPACITY`` tokens.

    ``tokenizer_path`` names a tokenizers ``.json`` file, that every executor can open,
    of a word-based vocabulary with ``</w>`` at word ends. ``end_id`` closes each
    document; a null text counts as empty and has that id alone. Returns one row per
    piece: doc_id, start (ids of the document before it), length, ids (as little-endian
    unsigned 32-bit integers), doc_tokens, sequence_id and offset. The ids of a sequence's
    pieces, joined by offset, are the training sequence.

    Each task fills its own sequences. What it has left over, fewer than k pieces of
    class k, is numbered across tasks and fills common ones. The last pieces of a class
    go to sequences of 1/2, 1/4 ... of a full count, which need no padding either.
    """
    pieces = write_layer(documents.select("doc_id", "text").mapInArrow(_pack(tokenizer_path, end_id), _SCHEMA),
                         f"{new_workspace(documents.sparkSession, 'packing')}/pieces")
    result = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    own = pieces.where("full").withColumn("sequence_id", F.expr("(task + 1L) * (1L << 32) + bin"))

    left = pieces.where("not full")
    earlier = Window.partitionBy("pieces").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (left.groupBy("pieces", "task").agg(F.count("*").alias("n"))
               .select("pieces", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                       F.sum("n").over(Window.partitionBy("pieces")).alias("total")))
    placed = (left.join(offsets, ["pieces", "task"])
              .withColumn("at", F.col("before") + F.col("rank"))
              .withColumn("rest", F.expr("total % pieces"))
              .withColumn("last", F.expr("at >= total - rest"))
              # In the last, broken group the highest bit that differs names the power of two.
              .withColumn("part", F.expr("if(last, floor(log2((at % pieces) ^ rest)), 0)"))
              .withColumn("sequence_id", F.expr("(pieces * (1L << 40) + at div pieces) * 16 + part") * -1))
    order = Window.partitionBy("sequence_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    common = placed.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)))
    return own.select(result).union(common.select(result))
