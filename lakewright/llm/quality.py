"""Compression classifier for text quality.

Two zstandard dictionaries are built from passages of good and of bad labelled
documents. A text is compressed piece by piece with each; the dictionary that
knows its style compresses it further. The difference of the two sizes, per byte
of text, is calibrated to a probability together with the compressed rate itself.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.session import new_workspace
from lakewright.sources.tables import write_layer

#: Bytes compressed at once, so that a long text does not become its own dictionary.
PIECE_BYTES = 2048
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
#: Labelled documents that the classifier is fitted on, at most.
SAMPLE_DOCUMENTS = 24_000
#: Passages behind each dictionary, at most.
SAMPLE_PASSAGES = 6_000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and calibration; without dictionaries every score is ``prior``."""

    prior: float
    good: bytes = b""
    bad: bytes = b""
    weights: tuple[float, ...] = ()


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def _features(text: str | None, good, bad) -> tuple[float, float, float]:
    """Size difference by compressed size and by length, and the compressed rate."""
    data = (text or "").encode()
    if not data:
        return 0.0, 0.0, 0.0
    pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    as_good = sum(len(good.compress(p)) for p in pieces)
    as_bad = sum(len(bad.compress(p)) for p in pieces)
    return ((as_bad - as_good) / (as_bad + as_good), (as_bad - as_good) / len(data),
            (as_bad + as_good) / len(data) / 2)


def _features_column(text: Column, good: bytes, bad: bytes) -> Column:
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        a, b = _compressor(good), _compressor(bad)
        return pa.array([_features(t.as_py(), a, b) for t in texts], pa.list_(pa.float64()))
    return features(text)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small ridge; the constant comes last."""
    spread = x.std(0) + 1e-9
    z = np.c_[(x - x.mean(0)) / spread, np.ones(len(x))]
    w, ridge = np.zeros(z.shape[1]), 1e-2
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w)),
                               z.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    scaled = w[:-1] / spread
    return tuple(float(v) for v in (*scaled, w[-1] - scaled @ x.mean(0)))


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most ``SAMPLE_DOCUMENTS`` labelled documents.

    ``documents`` has doc_id and text, ``labels`` doc_id and quality (0 or 1). Rows
    with a null id or label are left out. One half of the sample feeds the
    dictionaries, the other the calibration. With one class only, or too little
    text for a dictionary, the model gives every text the share of good labels.
    """
    spark = documents.sparkSession
    order = F.xxhash64(F.col("doc_id"))
    chosen = (labels.where("doc_id is not null and quality in (0, 1)")
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(order, "quality").limit(SAMPLE_DOCUMENTS).dropDuplicates(["doc_id"]))
    sample = write_layer(
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .withColumn("half", F.pmod(F.xxhash64(F.col("doc_id"), F.lit(1)), F.lit(2))),
        f"{new_workspace(spark, 'quality')}/sample")

    counts = {r.quality: r["count"] for r in sample.groupBy("quality").count().collect()}
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    if len(counts) < 2:
        return QualityModel(prior)

    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(PIECE_BYTES))
    passages = (sample.where("half = 0").select("quality", "doc_id", "text", F.explode(starts).alias("start"))
                .select("quality", F.xxhash64("doc_id", "start").alias("at"),
                        F.expr(f"substring(text, start, {PIECE_BYTES})").alias("passage")))
    dictionaries = []
    for quality in (1, 0):
        rows = passages.where(F.col("quality") == quality).orderBy("at").limit(SAMPLE_PASSAGES).collect()
        try:
            dictionaries.append(zstandard.train_dictionary(
                DICTIONARY_BYTES, [r.passage.encode() for r in rows], level=LEVEL).as_bytes())
        except zstandard.ZstdError:
            return QualityModel(prior)
    rows = (sample.where("half = 1")
            .select("quality", _features_column(F.col("text"), *dictionaries).alias("x")).collect())
    y = np.array([r.quality for r in rows], float)
    if len(set(y)) < 2:
        return QualityModel(prior)
    return QualityModel(prior, *dictionaries, _logistic(np.array([r.x for r in rows]), y))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good. A null text counts as empty."""
    if not model.weights:
        return F.lit(float(model.prior))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        good, bad = _compressor(model.good), _compressor(model.bad)
        x = np.array([_features(t.as_py(), good, bad) for t in texts]).reshape(-1, 3)
        value = x @ np.array(model.weights[:3]) + model.weights[3]
        return pa.array(1 / (1 + np.exp(-np.clip(value, -500, 500))))
    return score(text)
