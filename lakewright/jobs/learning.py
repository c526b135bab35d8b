"""Jobs that learn from the past: sentiment of posts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.jobs.common import lakehouse
from lakewright.plans import sentiment as S

#: Posts from this day on are kept out of the training.
LEARN_BEFORE = dt.date(2024, 1, 1)


def sentiment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn sentiment from earlier posts and label all others: later, undated and unlabelled ones.

    The model is stored under ``models/sentiment`` of the build and loaded from there.
    Without any training post, every post is neutral.
    """
    lh = lakehouse(spark, source_dir, "sentiment")
    posts = lh.posts()
    known, path = S.training_posts(posts, LEARN_BEFORE), f"{lh.workspace}/models/sentiment"
    others = S.known_label(posts).join(known.select("tweet_id"), "tweet_id", "left_anti").select("tweet_id", "text", "label")
    if known.isEmpty():
        return others.select("tweet_id", "label", F.lit("neutral").alias("predicted"))
    S.fit_sentiment(known).write().save(path)
    return S.predict_sentiment(PipelineModel.load(path), others).select("tweet_id", "label", "predicted")
