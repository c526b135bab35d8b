import datetime as dt
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lakewright.jobs.learning import sentiment_model
from lakewright.plans.sentiment import fit_sentiment, known_label, predict_sentiment, training_posts

# Phrases and product names are made up for the test.
PHRASES = {"positive": ["love my {}", "{} is great"], "negative": ["{} broke", "bad {}, never again"], "neutral": ["anyone tried {}?"]}


def posts(count, seed):
    source = random.Random(seed)
    for i in range(count):
        label = source.choice(list(PHRASES))
        yield f"{seed}-{i}", source.choice(PHRASES[label]).format("Bike " + str(source.randint(1, 50))), label, dt.date(2023, 5, 1)


def test_a_stored_model_labels_later_posts(spark, scratch):
    schema = "tweet_id string, text string, sentiment string, event_date date"
    odd = [("late", "love my Bike", "positive", dt.date(2024, 1, 1)), ("undated", "x", "positive", None),
           ("other", "x", "mixed", dt.date(2023, 1, 1)), ("none", None, "", dt.date(2023, 1, 1))]
    early = training_posts(spark.createDataFrame([*posts(300, 1), *odd], schema), dt.date(2024, 1, 1))
    assert early.count() == 300
    fit_sentiment(early).write().save(f"{scratch}/model")
    later = known_label(spark.createDataFrame([*posts(200, 2), *odd], schema))
    found = predict_sentiment(PipelineModel.load(f"{scratch}/model"), later)
    assert found.where("tweet_id like '2-%' and predicted = label").count() >= 190
    assert found.where(F.col("predicted").isin(*PHRASES)).count() == 204
    changed = predict_sentiment(PipelineModel.load(f"{scratch}/model"), later.withColumn("label", F.lit("negative")))
    assert found.select("tweet_id", "predicted").exceptAll(changed.select("tweet_id", "predicted")).isEmpty()


def test_later_posts_of_the_export_are_labelled(spark, sf001):
    found = sentiment_model(spark, sf001).where("label is not null")
    right, all_rows = found.agg(F.count_if(F.expr("label = predicted")), F.count("*")).first()
    assert right >= 0.9 * all_rows > 0
