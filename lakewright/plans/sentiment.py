"""Sentiment of posts, learned from the text of labelled ones.

The model is a Spark ML pipeline over hashed words and word pairs. Training is one
aggregate over the posts, and a stored model labels later posts without training anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.text import SENTIMENT_SCORES

#: Hash buckets for words and for word pairs.
BUCKETS = 1 << 16


def known_label(posts: DataFrame) -> DataFrame:
    """Add ``label``: the sentiment that came with a post if it is a usable one, else NULL."""
    return posts.withColumn("label", F.when(F.col("sentiment").isin(*SENTIMENT_SCORES), F.col("sentiment")))


def training_posts(posts: DataFrame, before: dt.date) -> DataFrame:
    """Posts with a usable label from the days before ``before``."""
    return known_label(posts).where(F.col("label").isNotNull() & (F.col("event_date") < F.lit(before)))


def fit_sentiment(posts: DataFrame) -> PipelineModel:
    """Learn the ``label`` of posts from their ``text`` alone. There has to be a labelled post."""
    posts = posts.select("text", "label")
    labels = StringIndexer(inputCol="label", outputCol="labelIndex", stringOrderType="alphabetAsc").fit(posts)
    pipeline = Pipeline(stages=[
        SQLTransformer(statement="SELECT *, coalesce(text, '') AS _text FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+"),
        NGram(inputCol="_words", outputCol="_pairs", n=2),
        HashingTF(inputCol="_words", outputCol="_one", numFeatures=BUCKETS, binary=True),
        HashingTF(inputCol="_pairs", outputCol="_two", numFeatures=BUCKETS, binary=True),
        VectorAssembler(inputCols=["_one", "_two"], outputCol="_features"),
        NaiveBayes(featuresCol="_features", labelCol="labelIndex", predictionCol="_prediction", probabilityCol="_probability",
                   rawPredictionCol="_raw", smoothing=0.1),
        IndexToString(inputCol="_prediction", outputCol="predicted", labels=labels.labels)])
    return pipeline.fit(labels.transform(posts))


def predict_sentiment(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add ``predicted`` to posts. Equal texts get equal predictions."""
    return model.transform(posts).select(*posts.columns, "predicted")
