"""Vectorised word and character hashing shared by the text operators."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; bounds the working memory whatever a text's length.
BLOCK_BYTES = 1 << 20

#: Odd 64-bit multipliers, one per position of a word in a sequence.
POSITIONS = np.random.default_rng(11).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for the bytes inside any of the ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@functools.cache
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = _LETTERS.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins (and the last ends)."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, separator: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text, by default with A-Z lower-cased.

    Returns the hashes of all words in order, and the index of each text's first
    word (with one more entry for the end). A null text has no words.
    """
    data, offsets = buffers(texts)
    found, starts_at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    begin = 0
    while begin < len(data):
        end = min(begin + BLOCK_BYTES, len(data))
        while end < len(data):  # move on to the end of the word that is cut
            gap = np.flatnonzero(separator[data[end:end + BLOCK_BYTES]])
            cut = offsets[np.searchsorted(offsets, end)]
            stop = end + (gap[0] if len(gap) else BLOCK_BYTES)
            end = min(stop, cut, len(data))
            if len(gap) or end == cut:
                break
        block = data[begin:end]
        inside = ~separator[block]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        first[edges] = inside[edges]
        edges = edges[edges > 0] - 1
        last[edges] = inside[edges]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers(1 << max(21, int(len(block)).bit_length()))
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_byte_codes(fold_case)[block] * up[:len(block)], out=total[1:])
        found.append(mix((total[last] - total[first]) * down[first]))
        starts_at.append(first + begin)
        begin = end
    return np.concatenate(found), np.searchsorted(np.concatenate(starts_at), offsets)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash each run of ``length`` consecutive words; entry i begins at word i."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, length, np.uint64)
    for at in range(length):
        total += words[at:at + count] * POSITIONS[at]
    return mix(total)


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``length`` consecutive words; entry i begins at word i.

    The cost does not depend on ``length``: a run is the difference of two prefix sums.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(21, len(words).bit_length()))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=total[1:])
    return mix((total[length:] - total[:count]) * down[:count])


def batched(texts: list, size: int = 1 << 20):
    """Split a list of strings into runs of about ``size`` characters."""
    run, chars = [], 0
    for text in texts:
        run.append(text)
        chars += len(text)
        if chars >= size:
            yield run
            run, chars = [], 0
    if run:
        yield run
