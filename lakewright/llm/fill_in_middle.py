"""Fill-in-the-middle training texts: a text's middle moves to its end, behind markers.

Texts are cut between code points but copied as UTF-8 bytes. The two are converted by a
sparse index that records exceptions only: where a character of several bytes stands and
how many bytes it has too many. ASCII spans need no entry, since there the two counts
run alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm.text import buffers

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class ExceptionIndex:
    """Converts between byte and code-point positions of UTF-8 text."""

    def __init__(self, data: np.ndarray):
        self._bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self._bytes]
        self._excess = np.zeros(len(lead) + 1, np.int64)
        np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), out=self._excess[1:])
        self._points = self._bytes - self._excess[:-1]

    def points(self, at: np.ndarray) -> np.ndarray:
        """Code points before each byte position that begins a character."""
        return at - self._excess[np.searchsorted(self._bytes, at)]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """Bytes before each code point."""
        return at + self._excess[np.searchsorted(self._points, at)]


def _rearranged(text: Column, form: Column, one: Column, other: Column) -> Column:
    @F.arrow_udf("struct<n long, prefix_chars long, middle_chars long, output string>")
    def rearrange(texts: pa.Array, forms: pa.Array, ones: pa.Array, others: pa.Array) -> pa.Array:
        data, bounds = buffers(texts)
        index = ExceptionIndex(data)
        first = index.points(bounds)
        sizes = np.diff(first)
        cuts = np.sort([ones.to_numpy() % (sizes + 1), others.to_numpy() % (sizes + 1)], axis=0)
        raw, outputs = memoryview(np.ascontiguousarray(data)), []
        for form, begin, left, right, end in zip(
                forms.to_pylist(), bounds.tolist(), *index.bytes(first[:-1] + cuts).tolist(), bounds[1:].tolist()):
            prefix, middle, suffix = raw[begin:left], raw[left:right], raw[right:end]
            if form == "psm":
                outputs.append(b"".join([b"<P>", prefix, b"<S>", suffix, b"<M>", middle]))
            elif form == "spm":
                outputs.append(b"".join([b"<S>", suffix, b"<P>", prefix, b"<M>", middle]))
            else:
                outputs.append(bytes(raw[begin:end]))
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(cuts[0]), pa.array(cuts[1] - cuts[0]), pa.array(outputs, pa.string())],
            ["n", "prefix_chars", "middle_chars", "output"])
    return rearrange(text, form, one, other)


def fill_in_middle(documents: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rearrange ``percent`` of the documents (doc_id, text), ``suffix_first`` percent of these as ``spm``.

    Returns doc_id, n (code points), form, prefix_chars, middle_chars and output. The
    forms are psm (prefix, suffix, middle), spm (suffix, prefix, middle) and plain: the
    text as it is, with null for both lengths. Empty texts and texts that hold a marker
    stay plain. A null text counts as empty. Form and cuts are drawn from ``seed`` and
    doc_id alone, so a repeated row has the same result; rows without an id share one draw.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    moved = F.col("form") != "plain"
    return (documents.select("doc_id", form.alias("form"), _rearranged(text, form, *draws[:2]).alias("found"))
            .select("doc_id", "found.n", "form", F.when(moved, F.col("found.prefix_chars")).alias("prefix_chars"),
                    F.when(moved, F.col("found.middle_chars")).alias("middle_chars"), "found.output"))


def restored(output: Column, form: Column) -> Column:
    """The original text of an output of ``fill_in_middle``."""
    def part(begin: str, end: str) -> Column:
        first = F.instr(output, begin) + len(begin)
        return F.substring(output, first, F.instr(output, end) - first)
    middle = F.substring(output, F.instr(output, MIDDLE) + len(MIDDLE), F.length(output))
    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX))).otherwise(output))
