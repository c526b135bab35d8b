"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm.text import batched

BUCKETS = 1 << 15
#: Lengths of the character sequences counted.
GRAMS = (2, 3)
#: Expected training documents per language, where there are more.
SAMPLE_PER_LANGUAGE = 2_000
UNKNOWN = "und"
#: Characters whose n-grams are held at once; longer texts are counted first.
BLOCK_CHARS = 1 << 17

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the log-probability of each bucket (rows) in each of them (columns)."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_grams: np.ndarray


def _buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a text, lower-cased and framed by spaces, ``BLOCK_CHARS`` characters at once."""
    text = f" {text.lower()} "
    for begin in range(0, len(text), BLOCK_CHARS):
        codes = np.frombuffer(text[begin:begin + BLOCK_CHARS + max(GRAMS) - 1].encode("utf-32-le", "replace"), np.uint32)
        found = []
        for size in GRAMS:
            count = max(0, min(len(codes) - size + 1, BLOCK_CHARS))
            mixed = np.full(count, size, np.uint32)
            for at in range(size):
                mixed = (mixed ^ codes[at:at + count]) * _FACTORS[at]
                mixed ^= mixed >> np.uint32(15)
            found.append(mixed % np.uint32(BUCKETS))
        yield np.concatenate(found)


def _counts(text: str) -> np.ndarray:
    """How often each bucket occurs in a text."""
    return sum(np.bincount(found, minlength=BUCKETS) for found in _buckets(text))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            total += _counts(text)
    for lang, total in counts.items():
        at = np.flatnonzero(total)
        yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()),
                               "bucket": at.astype(np.int32), "n": total[at]})


def fit_language(documents: DataFrame) -> LanguageModel | None:
    """Learn from doc_id, text and lang; rows with a null among them are left out.

    About ``SAMPLE_PER_LANGUAGE`` documents of each language are read, chosen by a hash of
    their id. Without any training text the result is None, and every prediction is ``und``.
    """
    known = documents.where("doc_id is not null and lang is not null and text is not null")
    shares = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not shares:
        return None
    part = F.create_map(*[F.lit(x) for lang, n in shares.items() for x in (lang, SAMPLE_PER_LANGUAGE / n)])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < part[F.col("lang")] * (1 << 30)
    counted = (known.where(chosen).select("lang", "text").mapInArrow(_count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(set(counted["lang"])))
    grams = np.full((BUCKETS, len(languages)), 0.1)
    np.add.at(grams, (counted["bucket"], counted["lang"].map(languages.index)), counted["n"])
    prior = np.array([shares[x] for x in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()),
                         np.log(grams / grams.sum(0)).astype(np.float32))


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """A struct of lang and its probability, ``score``.

    A text that is null or has no letter is ``und`` with score 0.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for run in batched([t if _has_letter(t) else "" for t in texts.to_pylist()]):
            grams = [next(_buckets(t if len(t) + 2 <= BLOCK_CHARS else "")) for t in run]
            starts = np.cumsum([0, *map(len, grams[:-1])])
            total = np.add.reduceat(model.log_grams[np.concatenate(grams)], starts, dtype=np.float64)
            for i, t in enumerate(run):
                if len(t) + 2 > BLOCK_CHARS:
                    total[i] = _counts(t) @ model.log_grams.astype(np.float64)
            total += model.log_prior
            best = total.argmax(1)
            chance = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            for t, b, c in zip(run, best, chance):
                langs.append(model.languages[b] if t else UNKNOWN)
                scores.append(float(c) if t else 0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])
    return predict(text)

