"""Social posts: flattening, labels and deduplication on the post id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.coerce import alias_coalesce
from lakewright.functions.text import (aspect_english, clean_text, normalize_label,
                                       sentiment_score)

POST_COLUMNS = ["tweet_id", "created_at", "event_date", "lang", "source", "screen_name",
                "user_name", "followers_count", "verified", "favorite_count", "retweet_count",
                "engagement_total", "sentiment", "sentiment_score", "aspect", "aspect_en",
                "product_name", "category", "subcategory", "product_bias", "is_spike", "text",
                "clean_text"]

_CREATED_AT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def created_instant(c) -> F.Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text as a UTC instant; other text gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(_CREATED_AT),
                  F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def event_day() -> F.Column:
    """The UTC day of ``created_at`` (the text's own date, since it is written in UTC)."""
    return F.when(created_instant("created_at").isNotNull(), F.substring("created_at", 1, 10).cast("date")) \
        .alias("event_date")


def flatten_posts(posts: DataFrame, keep_source_file: bool = False) -> DataFrame:
    """One flat row of 23 columns per nested post record.

    Missing counts are 0 and missing flags false.
    """
    ts = created_instant("created_at")
    fav = F.coalesce(F.col("favorite_count"), F.lit(0)).cast("bigint")
    rt = F.coalesce(F.col("retweet_count"), F.lit(0)).cast("bigint")
    sentiment = normalize_label(F.col("_meta.sentiment"))
    aspect = normalize_label(F.col("_meta.aspect"))
    cols = [
        F.coalesce(F.col("id_str"), F.lit("")).alias("tweet_id"),
        ts.alias("created_at"),
        event_day(),
        F.col("lang"), F.col("source"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.name").alias("user_name"),
        F.coalesce(F.col("user.followers_count"), F.lit(0)).cast("bigint").alias("followers_count"),
        F.coalesce(F.col("user.verified"), F.lit(False)).alias("verified"),
        fav.alias("favorite_count"), rt.alias("retweet_count"),
        (fav + rt).alias("engagement_total"),
        sentiment.alias("sentiment"), sentiment_score(sentiment).alias("sentiment_score"),
        aspect.alias("aspect"), aspect_english(aspect).alias("aspect_en"),
        F.col("_meta.product").alias("product_name"),
        F.col("_meta.category").alias("category"),
        F.col("_meta.subcategory").alias("subcategory"),
        F.col("_meta.product_bias").alias("product_bias"),
        F.coalesce(F.col("_meta.spike"), F.lit(False)).alias("is_spike"),
        F.col("text"),
        clean_text(F.col("text")).alias("clean_text"),
    ]
    if keep_source_file:
        cols.append(F.col("source_file"))
    return posts.select(*cols)


def first_fetch(posts: DataFrame) -> DataFrame:
    """Per post id, the raw row from the daily file that sorts first.

    Rows without an id are left out. A hash aggregate with ``min`` over
    ``(source_file, row)`` keeps the choice independent of partitioning and
    combines a prolific account's posts map-side.
    """
    rest = [c for c in posts.columns if c not in ("id_str", "source_file")]
    # Struct ordering needs orderable fields; the nested structs are.
    first = posts.where(F.col("id_str").isNotNull() & (F.trim("id_str") != "")) \
        .groupBy("id_str").agg(F.min(F.struct("source_file", *rest)).alias("_r"))
    return first.select("id_str", *[F.col(f"_r.{c}").alias(c) for c in ["source_file", *rest]])


def social_silver(posts: DataFrame) -> DataFrame:
    """One flattened row per post id, with its daily file kept for ordering."""
    return flatten_posts(first_fetch(posts), keep_source_file=True)


def post_days(posts: DataFrame) -> DataFrame:
    """The ``event_date`` of every row of ``social_silver``, without building these rows.

    ``first_fetch`` compares columns in order, so those after ``created_at`` never decide
    which time a post has, and are not read.
    """
    decisive = posts.columns[:posts.columns.index("created_at") + 1]
    return first_fetch(posts.select(*{"id_str": None, "source_file": None, **dict.fromkeys(decisive)})).select(event_day())


class NoPostsError(RuntimeError):
    """Raised when the export holds no post at all."""


def rejected_posts(posts: DataFrame) -> DataFrame:
    """Posts with a NULL or blank id, which silver rejects and counts."""
    return posts.where(F.col("id_str").isNull() | (F.trim("id_str") == ""))


def sentiment_distribution(silver: DataFrame) -> DataFrame:
    return silver.groupBy("sentiment").agg(F.count(F.lit(1)).alias("tweets"))


def author_labels(posts: DataFrame) -> DataFrame:
    """Rows per author label: the first non-blank of screen name, name, id."""
    label = alias_coalesce(F.col("user.screen_name"), F.col("user.name"), F.col("user.id_str"),
                           default="unknown")
    return posts.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def label_counts(posts: DataFrame) -> DataFrame:
    """Rows per raw sentiment and aspect label with their normalised values."""
    s = posts.groupBy(F.col("_meta.sentiment").alias("raw")).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("sentiment").alias("label_kind"), "raw",
                normalize_label(F.col("raw")).alias("normalized"),
                sentiment_score(normalize_label(F.col("raw"))).alias("score"),
                F.lit(None).cast("string").alias("aspect_en"), "rows")
    a = posts.groupBy(F.col("_meta.aspect").alias("raw")).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("aspect").alias("label_kind"), "raw",
                normalize_label(F.col("raw")).alias("normalized"),
                F.lit(None).cast("bigint").alias("score"),
                aspect_english(normalize_label(F.col("raw"))).alias("aspect_en"), "rows")
    return s.unionByName(a)
