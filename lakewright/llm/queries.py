"""Each operator applied to its whole table, with a compact result per row."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm.decontamination import find_leaks
from lakewright.llm.fill_in_middle import fill_in_middle, restored
from lakewright.llm.language import fit_language, language_of
from lakewright.llm.manifest import build_manifest, folded, proof_digest, row_digest
from lakewright.llm.near_duplicates import near_duplicates
from lakewright.llm.neighbours import nearest_neighbours
from lakewright.llm.packing import pack_documents
from lakewright.llm.personal_data import KINDS, fit_secrets, personal_data
from lakewright.llm.quality import fit_quality, quality_score
from lakewright.llm.repeated_passages import remove_repeats
from lakewright.llm.templates import extract_articles
from lakewright.llm.token_counts import count_tokens
from lakewright.llm.warc import assemble_captures, read_records, write_captures
from lakewright.session import new_workspace
from lakewright.sources.tables import read_source, write_layer

#: Score from which a document counts as good.
GOOD = 0.3
#: Least similarity of the documents in a group.
ALIKE = 0.85
#: Tokens that fit in a model's context.
CONTEXT_TOKENS = 4096


def _fold(parts: int):
    """A document's part in a fixed split of all documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; one fold in five is kept out of the training."""
    documents = read_source(spark, source_dir, "documents")
    labels = read_source(spark, source_dir, "labels").where(_fold(5) != 0)
    model = fit_quality(documents, labels)
    return (documents.select("doc_id", (_fold(5) == 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return (extract_articles(read_source(spark, source_dir, "pages"))
            .select("page_id", "url", F.col("article_text").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near-duplicates of every document; the one with the smallest id is kept."""
    return (near_duplicates(read_source(spark, source_dir, "documents"), ALIKE)
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark item, and a digest of the items."""
    documents = read_source(spark, source_dir, "documents").select("doc_id", "text")
    items = F.array_join(F.array_sort(F.col("leaks.items").cast("array<string>")), ",")
    return (find_leaks(documents, read_source(spark, source_dir, "benchmark"))
            .select("doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("long").alias("n_items"),
                    F.sha2(items.cast("binary"), 256).alias("items_sha256"),
                    (F.col("leaks.n_hit") > 0).alias("contaminated")))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = read_source(spark, source_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", personal_data(F.col("text"), fit_secrets(documents)).alias("found"))
    fixed = F.filter("found", lambda s: s.kind != "secret")

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s["first"], s["last"])), ",")
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS if kind != "secret"],
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every piece of every tokenised document in the training sequences, and a digest of its ids."""
    return (pack_documents(read_source(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten nearest neighbours, among all vectors, of each vector with an id divisible by 100."""
    vectors = read_source(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and digest each capture."""
    folder = new_workspace(spark, "warc")
    write_captures(read_source(spark, source_dir, "pages"), f"{folder}/archives")
    field = F.when(F.col("record_type") == "metadata", F.col("payload").cast("string"))
    stored = F.col("record_type") == "response"
    records = write_layer(
        read_records(spark, f"{folder}/archives").select(
            "record_id", "record_type", "concurrent_to",
            F.when(stored, F.octet_length("payload")).otherwise(F.col("content_length")).cast("long").alias("bytes"),
            F.when(stored, F.sha2("payload", 256))
            .otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("digest"),
            *[F.regexp_extract(field, rf"(?m)^{name}: (-?\d+)", 1).try_cast("long").alias(name)
              for name in ("page_id", "refers_to")]), f"{folder}/records")
    return assemble_captures(records).select(
        "metadata.page_id", F.col("response.bytes").alias("payload_bytes"), F.col("response.digest").alias("payload_digest"),
        "response.record_type", "metadata.refers_to")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds a context."""
    tokens = count_tokens(F.col("text"), _tokenizer("piece_bpe_32k.model"))
    return (read_source(spark, source_dir, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; one fold in four is kept out of the training."""
    documents = read_source(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    model = fit_language(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_rearrangements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the output and of the text restored from it."""
    found = fill_in_middle(read_source(spark, source_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier one, and a digest of the rest."""
    words = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return (remove_repeats(read_source(spark, source_dir, "documents"))
            .select("doc_id", "n_words", words.alias("n_removed"),
                    F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against a copy in which one text in five lost its capitals."""
    def digest(text):
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    text = F.col("text")
    capitals = string.ascii_uppercase
    shown = F.when(_fold(5) == 0, F.translate(text, capitals, capitals.lower())).otherwise(text)
    rows = read_source(spark, source_dir, "documents").select(
        "doc_id", "source", digest(text).alias("leaf"), digest(shown).alias("shown"))
    return (build_manifest(rows, "source", "doc_id")
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("siblings")).alias("proof_sha256"),
                    folded(F.col("shown"), F.col("siblings")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
