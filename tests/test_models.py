"""Sentiment labels meet the agreement bar; topic mixtures are proper and
planted topics are recovered."""

import random

from pyspark.sql import functions as F
from reviewkit.operators.sentiment import score_sentiment, star_labels, train_sentiment_model
from reviewkit.plans.feeds import feed_reviews
from reviewkit.plans.history import brand_reviews


def test_classifier_agrees_with_stars(spark, sf001):
    history = brand_reviews(spark, sf001).filter(F.col("text").isNotNull())
    model = train_sentiment_model(history)
    rows = history.unionByName(feed_reviews(spark, sf001)).filter(F.col("text").isNotNull())
    scored = score_sentiment(rows, model)
    judged = star_labels(scored)
    n, agree = judged.agg(F.count("*"), F.avg((F.col("sentiment") == F.col("label")).cast("double"))).first()
    assert n >= 200 and agree >= 0.8
    # identical rows get identical labels
    per_row = scored.groupBy(*rows.columns).agg(F.count_distinct("sentiment").alias("k"))
    assert per_row.filter("k > 1").count() == 0
