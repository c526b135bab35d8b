"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact, pack.

Each stage takes the documents that its predecessor kept and, but for the last, returns
the same columns. ``run`` writes every stage's result to shared storage as Parquet, so a
lost executor costs a stage's tasks and not the whole run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm.decontamination import find_leaks
from lakewright.llm.near_duplicates import near_duplicates
from lakewright.llm.packing import pack_documents
from lakewright.llm.personal_data import fit_secrets, redact
from lakewright.llm.quality import fit_quality, quality_score
from lakewright.session import new_workspace
from lakewright.sources.tables import read_source, write_layer

#: Quality score below which a document is rejected.
GOOD = 0.3


def _spare_name(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name = f"_{name}"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    A null text is judged like an empty one, and repeated rows are judged alike.
    """
    model = fit_quality(docs, read_source(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= GOOD)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of repeated rows.

    Documents without an id are only compared as repeated rows. Different texts that share
    an id are documents of their own.
    """
    text = F.xxhash64("text")
    shared = write_layer(docs.groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high"))
                         .where("low < high").select("doc_id", F.lit(True).alias("shared")),
                         f"{new_workspace(spark, 'distinct')}/shared")
    key, flag = _spare_name(docs, "key"), _spare_name(docs, "shared")
    # Keys of shared ids lie above all usual ids, so that a group keeps its smallest usual id.
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = (docs.join(shared.withColumnRenamed("shared", flag), "doc_id", "left")
             .withColumn(key, F.when(F.col(flag), own).otherwise(F.col("doc_id"))))
    copies = (near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
              .where("component_id < doc_id").select(F.col("doc_id").alias(key)).distinct())
    return keyed.join(copies, key, "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. A null text holds none."""
    column = _spare_name(docs, "leaks")
    found = find_leaks(docs, read_source(spark, sf_dir, "benchmark"), column)
    return found.where(F.col(f"{column}.n_hit") == 0).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew. A null text stays null."""
    docs = docs.withColumn("text", redact(F.col("text"), fit_secrets(docs)))
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token ids and place every piece in a training sequence.

    A null text counts as empty, and leaves only the id that ends a document.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_distinct),
    ("decontamination", keep_unleaked),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces with their ids."""
    folder = new_workspace(spark, "corpus")
    docs = read_source(spark, sf_dir, "documents")
    for at, (_, stage) in enumerate(STAGES):
        docs = write_layer(stage(spark, docs, sf_dir), f"{folder}/{at}")
    return docs
