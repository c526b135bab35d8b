"""Near-duplicate documents by one-permutation MinHash.

One hash of each word shingle gives a document's whole signature: the hash range is
cut into bins, and each bin keeps its smallest value. Empty bins borrow from others
by a fixed random order (optimal densification). Runs of bins form band keys, and
documents that share a key are candidates. Within a bucket every member is compared
with one centre only, so pairs grow with the members and not with their square.
What a star leaves apart is settled in blocks, see ``_settle``. All links are
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.components import connected_components
from lakewright.llm.text import POSITIONS, mix, separators, sequence_hashes, word_hashes
from lakewright.session import new_workspace
from lakewright.sources.tables import write_layer

SHINGLE = 5
#: Least similarity of a link, as a share of the union.
SIMILARITY = 0.8
BINS = 128
#: Most pairs at the least similarity that may miss all bands, as a share.
MISSED = 1e-6
#: Members of a bucket that are compared at once.
BLOCK = 256

#: ASCII white space.
SEPARATORS = separators((0x20, 0x20), (0x09, 0x0D))

_EDGES = (np.arange(BINS + 1, dtype=object) * (1 << 64) // BINS)[:-1].astype(np.uint64)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``SHINGLE`` words, but not none, has its whole sequence.
    """
    words, bounds = word_hashes(texts, SEPARATORS)
    shingles = sequence_hashes(words, SHINGLE)
    return [np.unique(shingles[a:b - SHINGLE + 1]) if b - a >= SHINGLE
            else sequence_hashes(words[a:b], int(b - a)) if b > a else words[:0]
            for a, b in zip(bounds, bounds[1:])]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each set; the sets are not empty."""
    values = np.zeros((len(sets), BINS), np.uint64)
    filled = np.zeros((len(sets), BINS), bool)
    for row, found in enumerate(sets):
        first = np.searchsorted(found, _EDGES)
        last = np.append(first[1:], len(found))
        filled[row] = first < last
        values[row, filled[row]] = found[first[filled[row]]]
    rows, bins = np.nonzero(~filled)
    attempt, result = 0, values.copy()
    while len(rows):
        attempt += 1
        lender = (mix((bins * 1_000_003 + attempt).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        lends = filled[rows, lender]
        result[rows[lends], bins[lends]] = values[rows[lends], lender[lends]]
        rows, bins = rows[~lends], bins[~lends]
    return result


def band_length(similarity: float) -> int:
    """The most bins in a band with which pairs of this similarity rarely miss all bands."""
    return next((size for size in range(8, 1, -1) if (1 - similarity ** size) ** (BINS // size) <= MISSED), 1)


def _bands(sets: list[np.ndarray], size: int) -> np.ndarray:
    signatures = _signatures(sets)
    keys = []
    for band, at in enumerate(range(0, BINS - size + 1, size)):
        keys.append(mix((signatures[:, at:at + size] * POSITIONS[:size]).sum(1, dtype=np.uint64)
                        + np.uint64(band + 1) * POSITIONS[size]))
    return np.stack(keys, 1).view(np.int64)


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"))
            full = [i for i, s in enumerate(sets) if len(s)]
            bands: list = [None] * len(sets)
            if full:
                for i, keys in zip(full, _bands([sets[i] for i in full], size)):
                    bands[i] = keys
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64()))})
    return sign


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({
            "id": batch.column("doc_id"),
            "grams": pa.array([s.view(np.int64) for s in shingle_sets(batch.column("text"))], pa.list_(pa.int64()))})


def _linked(shared, one, other, least: int):
    """Whether sets of these sizes share enough elements; ``least`` is in millionths of the union."""
    return 1_000_000 * shared >= least * (one + other - shared)


def _compare(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """Links between the outsiders of a block and members of other components."""
    outsiders = rows[rows["outsider"]]
    sizes = outsiders["grams"].map(len).to_numpy()
    ids, groups = outsiders["id"].to_numpy(), outsiders["component"].to_numpy()
    elements = np.concatenate(outsiders["grams"].to_list())
    order = np.argsort(elements, kind="stable")
    elements, owners = elements[order], np.repeat(np.arange(len(ids)), sizes)[order]
    links = []
    for row in rows[~rows["outsider"]].itertuples():
        first, last = np.searchsorted(elements, row.grams), np.searchsorted(elements, row.grams, "right")
        count = last - first
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(owners[at], minlength=len(ids))
        for i in np.flatnonzero(_linked(shared, sizes, len(row.grams), least) & (groups != row.component)):
            links.append((int(ids[i]), row.id))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _settle(members: DataFrame, components: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """Links that the stars missed: between members of a bucket in different components.

    Only buckets count in which members other than the centre are still apart. There,
    the members outside the centre's component meet all others, ``BLOCK`` at a time.
    """
    of = components.select(F.col("node").alias("id"), "component")
    centres = components.select(F.col("node").alias("centre"), F.col("component").alias("main"))
    placed = (members.join(of, "id", "left").join(centres, "centre", "left")
              .select("key", "id", "centre", F.coalesce("component", "id").alias("component"),
                      F.coalesce("main", "centre").alias("main")))
    rest = F.when(F.col("id") != F.col("centre"), F.col("component"))
    outside = F.col("component") != F.col("main")
    apart = (placed.groupBy("key").agg(F.min(rest).alias("low"), F.max(rest).alias("high"),
                                       F.count("*").alias("size"), F.count_if(outside).alias("outsiders"))
             .where("low < high")
             .select("key", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"),
                     F.ceil(F.col("outsiders") / BLOCK).cast("int").alias("outsider_blocks")))
    open_rows = placed.join(apart, "key")

    def dealt(count: str, other: str):
        own = F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
        return own, F.explode(F.sequence(F.lit(0), F.col(other) - 1))
    own, every = dealt("outsider_blocks", "blocks")
    seekers = open_rows.where(outside).select("key", "id", "component", F.lit(True).alias("outsider"),
                                              own.alias("row"), every.alias("col"))
    own, every = dealt("blocks", "outsider_blocks")
    others = open_rows.select("key", "id", "component", F.lit(False).alias("outsider"),
                              every.alias("row"), own.alias("col"))
    return (seekers.unionByName(others).join(sets, "id").groupBy("key", "row", "col")
            .applyInPandas(lambda rows: _compare(rows, least) if rows["outsider"].any() else
                           pd.DataFrame({"a": [], "b": []}, dtype="int64"), "a long, b long").distinct())


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose shingle sets are linked, directly or through others.

    Two sets are linked if they share at least ``similarity`` of their union.
    Needs doc_id and text; other columns are ignored. Returns for each document doc_id,
    n_shingles and component_id, the smallest doc_id of its group. A text that is null
    or has no words has no shingles and is a group of its own.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "near-duplicates")
    least = round(similarity * 1_000_000)
    signed = write_layer(documents.select("doc_id", "text").mapInArrow(
        _sign(band_length(similarity)), "doc_id long, n long, digest binary, bands array<long>"), f"{folder}/signed")

    # Equal sets are one node: the copy with the smallest id stands for all.
    equal = write_layer(signed.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("id")), f"{folder}/equal")
    keys = (signed.select(F.col("doc_id").alias("id"), "bands").join(equal, "id", "left_semi")
            .select("id", F.explode("bands").alias("key")))
    centres = (keys.groupBy("key").agg(F.min("id").alias("centre"), F.count("*").alias("size"))
               .where("size > 1").drop("size"))
    members = write_layer(keys.join(centres, "key"), f"{folder}/members")

    sets = write_layer(documents.select("doc_id", "text")
                       .join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                       .mapInArrow(_grams, "id long, grams array<long>"), f"{folder}/sets")
    shared = F.size(F.array_intersect("grams", "centre_grams")).cast("long")
    links = write_layer(
        members.where("id <> centre").select("id", "centre").distinct().join(sets, "id")
        .join(sets.select(F.col("id").alias("centre"), F.col("grams").alias("centre_grams")), "centre")
        .where(_linked(shared, F.size("grams"), F.size("centre_grams"), least))
        .select(F.col("centre").alias("a"), F.col("id").alias("b")), f"{folder}/links")
    components = connected_components(links)
    more = write_layer(_settle(members, components, sets, least), f"{folder}/more")
    if not more.isEmpty():
        components = connected_components(links.union(more))

    return (signed.select("doc_id", "n", "digest").join(equal, "digest", "left")
            .join(components.select(F.col("node").alias("id"), "component"), "id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id", "doc_id").alias("component_id")))
