"""Repeated passages across documents, by counting all windows of ``WINDOW`` words.

Every window gets a Rabin-Karp hash. Hashes are dealt over groups by their value, so that
equal windows meet, and all but those of the smallest document are repeats. Each task
settles the windows of its own documents first and sends only one document a hash, so a
passage that half of all documents share adds one entry a task to its group. Repeated
windows of a document are merged into maximal intervals, which are removed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm.near_duplicates import SEPARATORS
from lakewright.llm.text import buffers, rolling_hashes, word_hashes
from lakewright.session import new_workspace
from lakewright.sources.tables import write_layer

WINDOW = 50
#: Characters of text whose windows one task compares, and settles among themselves first.
GROUP_CHARS, BATCH_CHARS = 12_000_000, 8_000_000

_SENT = "bucket int, docs binary, versions binary, counts binary, places binary, hashes binary"
_HITS = "doc_id long, version long, place int"


def _packed(values: np.ndarray) -> bytes:
    """Differences of neighbours, first all their first bytes, then all second ones: small ones compress well."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(len(steps), -1).T.tobytes()


def _unpacked(parts: list[bytes], kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.zeros(0, kind)] + [
        np.cumsum(np.ascontiguousarray(np.frombuffer(part, np.uint8).reshape(size, -1).T).view(kind).ravel(), dtype=kind)
        for part in parts])


def _repeats(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each window also occurs in a document with a smaller id."""
    order = np.argsort(hashes)
    hashes, docs = hashes[order], docs[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    found = np.zeros(len(hashes), bool)
    if len(first):
        smallest = np.minimum.reduceat(docs, first)
        found[order] = docs > np.repeat(smallest, np.diff(np.append(first, len(docs))))
    return found


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, row and first word of every window of the texts, ``BATCH_CHARS`` windows at most at once."""
    words, bounds = word_hashes(texts, SEPARATORS, fold_case=False)
    hashes = rolling_hashes(words, WINDOW)
    upto = np.cumsum(np.maximum(np.diff(bounds) - WINDOW + 1, 0))
    for begin in range(0, int(upto[-1]) if len(upto) else 0, BATCH_CHARS):
        window = np.arange(begin, min(begin + BATCH_CHARS, upto[-1]))
        rows = np.searchsorted(upto, window, "right")
        places = window - np.append(0, upto)[rows]
        yield hashes[bounds[rows] + places], rows.astype(np.int32), places.astype(np.uint32)


def _send(groups: int):
    def rows_of(ids, versions, hashes, rows, places) -> Iterator[tuple]:
        repeated = _repeats(hashes, ids[rows])
        # The high half of a hash names its group; what is settled may go anywhere.
        group = ((hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)
        for settled in (True, False):
            chosen = np.flatnonzero(repeated == settled)
            if settled:
                group[chosen] = rows[chosen] % groups
            chosen = chosen[np.argsort(group[chosen], kind="stable")]
            cuts = np.flatnonzero(np.diff(group[chosen])) + 1
            for part in np.split(chosen, cuts) if len(chosen) else ():
                begin = np.flatnonzero(np.append(True, np.diff(rows[part]) != 0))
                owners = rows[part][begin]
                counts = np.diff(np.append(begin, len(part))).astype(np.uint32)
                yield (int(group[part[0]]), _packed(ids[owners]), versions[owners].tobytes(), _packed(counts),
                       _packed(places[part]), None if settled else hashes[part].tobytes())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = buffers(batch.column("text"))[1]
            cuts = np.searchsorted(bounds, np.arange(0, bounds[-1], BATCH_CHARS)).tolist()
            for begin, end in itertools.pairwise(sorted({*cuts, len(batch)})):
                part = batch.slice(begin, end - begin)
                ids, versions = part.column("doc_id").to_numpy(), part.column("version").to_numpy()
                found = itertools.chain.from_iterable(rows_of(ids, versions, *w) for w in _windows(part.column("text")))
                columns = list(zip(*found)) or [()] * 6
                yield pa.record_batch([pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(columns)],
                                      [f.split()[0] for f in _SENT.split(",")])
    return send


def _compare(table: pa.Table) -> pa.Table:
    """The repeated windows of a group, each as one row."""
    docs, versions, counts, places, hashes = [table.column(c).to_pylist() for c in table.column_names[1:]]
    settled = np.repeat([x is None for x in hashes], [len(x) // 4 for x in places])
    docs, counts, places = _unpacked(docs, np.int64), _unpacked(counts, np.uint32), _unpacked(places, np.uint32)
    versions = np.frombuffer(b"".join(versions), np.int64)
    hashes = np.frombuffer(b"".join(x for x in hashes if x is not None), np.uint64)
    owners = np.repeat(np.arange(len(docs), dtype=np.int32), counts)
    hit = settled.copy()
    hit[~settled] = _repeats(hashes, docs[owners[~settled]])
    found = owners[hit]
    return pa.table({"doc_id": docs[found], "version": versions[found], "place": places[hit].view(np.int32)})


def repeated_windows(documents: DataFrame) -> DataFrame:
    """Where windows begin that also occur in a document with a smaller id.

    Needs doc_id, text and version, which tells rows with the same id apart. Returns one
    row for each document with such windows: doc_id, version and places, the numbers of
    their first words in no order.
    """
    chars = documents.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    sent = (documents.where("doc_id is not null and text is not null").select("doc_id", "version", "text")
            .mapInArrow(_send(1 + chars // GROUP_CHARS), _SENT))
    hits = write_layer(sent.groupBy("bucket").applyInArrow(_compare, _HITS),
                       f"{new_workspace(documents.sparkSession, 'passages')}/hits")
    return hits.groupBy("doc_id", "version").agg(F.collect_list("place").alias("places"))


def _removed(text: Column, places: Column) -> Column:
    @F.arrow_udf("struct<n_words long, removed array<struct<first long, last long>>, kept_text string>")
    def remove(texts: pa.Array, places: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        bounds, places = places.offsets.to_numpy(), places.values.to_numpy()
        for text, begin, end in zip(texts.to_pylist(), bounds, bounds[1:]):
            words = (text or "").encode().split()
            begins = np.sort(places[begin:end])
            apart = np.diff(begins) > WINDOW
            first = begins[np.append(True, apart)[:len(begins)]].tolist()
            last = (begins[np.append(apart, True)[:len(begins)]] + WINDOW).tolist()
            counts.append(len(words))
            removed.append([{"first": a, "last": b} for a, b in zip(first, last)])
            rest = itertools.chain.from_iterable(words[a:b] for a, b in zip([0, *last], [*first, len(words)]))
            kept.append(b" ".join(rest if first else words))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
             pa.array(kept, pa.string())], ["n_words", "removed", "kept_text"])
    return remove(text, places)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every passage of ``WINDOW`` words or more that a document with a smaller id holds too.

    Words are runs without ASCII white space and are compared as they are. Needs doc_id
    and text. Returns doc_id, n_words, removed (first and last word of each removed
    interval, end exclusive, in order) and kept_text, the other words joined by one space.
    Windows are judged on the texts as given. A null text has no words; a document without
    an id keeps all its words and takes none from others. Rows that share an id, repeated
    ones included, take nothing from each other.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    hits = repeated_windows(documents)
    return (documents.join(hits, ["doc_id", "version"], "left")
            .select("doc_id", _removed(F.col("text"), F.col("places")).alias("found")).select("doc_id", "found.*"))
