"""Benchmark decontamination by winnowing.

Texts are compared by fingerprints: of every run of consecutive word k-grams, the
one with the smallest hash is kept. Two texts that share ``WINDOW`` words in a row
keep the same fingerprint inside them, so looking up a document's fingerprints
among those of the benchmark finds every document with a shared span. Its hits are then
extended: each window of the document that an item has too belongs to a span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm.text import separators, sequence_hashes, word_hashes
from lakewright.session import new_workspace
from lakewright.sources.tables import write_layer

#: Consecutive words of a benchmark item that count as a leak.
WINDOW = 10
#: Words in a fingerprint; WINDOW - GRAM + 1 fingerprints compete in a window.
GRAM = 5
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 16_000_000

#: Everything in ASCII but digits and letters.
SEPARATORS = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def _fingerprints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-grams that are smallest in some window."""
    grams = sequence_hashes(words, GRAM)
    span = WINDOW - GRAM + 1
    if len(grams) < span:
        return np.zeros(0, np.int64), grams[:0]
    windows = np.lib.stride_tricks.sliding_window_view(grams, span)
    smallest = windows[:, 0].copy()
    for at in range(1, span):
        np.minimum(smallest, windows[:, at], out=smallest)
    kept = np.zeros(len(grams), bool)
    for at in range(span):
        kept[at:at + len(smallest)] |= grams[at:at + len(smallest)] == smallest
    at = np.flatnonzero(kept)
    return at, grams[at]


class _Table:
    """Hashes of runs of words, each with the items that have it."""

    def __init__(self, hashes: list[np.ndarray], items: list[int]):
        owners = np.repeat(np.array(items, np.int64), [len(h) for h in hashes])
        every = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.lexsort((owners, every))
        every, owners = every[order], owners[order]
        new = np.append(True, (every[1:] != every[:-1]) | (owners[1:] != owners[:-1]))[:len(every)]
        self._items = owners[new]
        self.hashes, first = np.unique(every[new], return_index=True)
        self._first = np.append(first, len(self._items))

    def items(self, place: int) -> list[int]:
        return self._items[self._first[place]:self._first[place + 1]].tolist()

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these hashes are in the table, and where."""
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = np.flatnonzero(self.hashes[at] == hashes)
        return known, at[known]


class _Benchmark:
    """Fingerprints and windows of a bounded block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]):
        words, bounds = word_hashes(pa.array(texts, pa.string()), SEPARATORS)
        items = [(i, words[a:b]) for i, a, b in zip(ids, bounds, bounds[1:])]
        long = [(i, w) for i, w in items if len(w) >= WINDOW]
        self.fingerprints = np.unique(np.concatenate([np.zeros(0, np.uint64), *[_fingerprints(w)[1] for _, w in long]]))
        # A shorter item is a window as a whole.
        self.tables = {length: _Table([sequence_hashes(w, length) for _, w in some], [i for i, _ in some])
                       for length in range(1, WINDOW + 1)
                       if (some := long if length == WINDOW else [(i, w) for i, w in items if len(w) == length])}

    def spans(self, words: np.ndarray, bounds: np.ndarray) -> dict[int, tuple[list[dict], set[int]]]:
        """For each text that shares a window: its shared spans in order, and the items they are of."""
        found: dict[int, tuple[list[np.ndarray], set[int]]] = {}

        def add(text: int, starts: np.ndarray, length: int, table: _Table, places: np.ndarray) -> None:
            spans, items = found.setdefault(text, ([], set()))
            spans.append(np.c_[starts, starts + length])
            for place in np.unique(places):
                items.update(table.items(place))

        for length, table in self.tables.items():
            if length == WINDOW:
                at, hashes = _fingerprints(words)
                texts = np.unique(np.searchsorted(bounds, at[np.isin(hashes, self.fingerprints)], "right") - 1).tolist()
                for text in texts:
                    starts, places = table.places(sequence_hashes(words[bounds[text]:bounds[text + 1]], length))
                    if len(starts):
                        add(text, starts, length, table, places)
                continue
            starts, places = table.places(sequence_hashes(words, length))
            texts = np.searchsorted(bounds, starts, "right") - 1
            whole = starts + length <= bounds[texts + 1]
            starts, places, texts = starts[whole], places[whole], texts[whole]
            for text in np.unique(texts).tolist():
                own = texts == text
                add(text, starts[own] - bounds[text], length, table, places[own])
        return {text: (_merged(np.concatenate(spans)), items) for text, (spans, items) in found.items()}


def _merged(spans: np.ndarray) -> list[dict]:
    """Spans that overlap or touch, joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    begins = np.append(True, spans[1:, 0] > reach[:-1])
    return [{"first": a, "last": b} for a, b in zip(spans[begins, 0].tolist(), reach[np.append(begins[1:], True)].tolist())]


def _find(text: Column, ids: list[int], texts: list[str]) -> Column:
    """Per text the number of its words, the shared spans and the items they are of."""
    benchmark = _Benchmark(ids, texts)

    @F.arrow_udf("struct<n_words long, spans array<struct<first long, last long>>, items array<long>>")
    def find(texts: pa.Array) -> pa.Array:
        words, bounds = word_hashes(texts, SEPARATORS)
        found = benchmark.spans(words, bounds)
        spans, items = zip(*[found.get(text, ((), ())) for text in range(len(texts))]) if len(texts) else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(bounds)), pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
             pa.array(map(sorted, items), pa.list_(pa.int64()))], ["n_words", "spans", "items"])
    return find(text)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """Benchmark items in blocks of about ``BLOCK_CHARS`` characters."""
    ids, texts, chars = [], [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        chars += len(row.text)
        if chars >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, chars = [], [], 0
    if ids or not chars:
        yield ids, texts


#: Words of a document covered by spans sorted by their first word.
_COVERED = """aggregate({spans}, named_struct('n', 0L, 'upto', 0L),
    (a, s) -> named_struct('n', a.n + greatest(0L, s.last - greatest(s.first, a.upto)),
                           'upto', greatest(a.upto, s.last)), a -> a.n)"""


def find_leaks(documents: DataFrame, benchmark: DataFrame, column: str = "leaks") -> DataFrame:
    """Add to each document a struct of what it shares with benchmark items.

    The struct has n_words, spans (first and last word, end exclusive, sorted), items
    (ids, sorted) and n_hit, the number of words inside a span. A span is shared if it
    has ``WINDOW`` words, or is a whole shorter item. A null text has no words; items
    with a null id or text are left out. The benchmark is searched for in blocks of
    bounded size, one pass over the documents for each.
    """
    found, more = None, "more"
    while more in [column, *documents.columns]:
        more = f"_{more}"
    for block in _blocks(benchmark):
        if found is None:
            found = documents.withColumn(column, _find(F.col("text"), *block))
            continue
        found = write_layer(found, f"{new_workspace(documents.sparkSession, 'leaks')}/found")
        found = found.withColumn(more, _find(F.col("text"), *block)).withColumn(column, F.struct(
            F.col(f"{column}.n_words"),
            F.array_sort(F.array_union(f"{column}.spans", f"{more}.spans")).alias("spans"),
            F.array_sort(F.array_union(f"{column}.items", f"{more}.items")).alias("items"))).drop(more)
    return found.withColumn(column, F.col(column).withField(
        "n_hit", F.expr(_COVERED.format(spans=f"`{column}`.spans"))))
