"""Training jobs. Each writes its model or results to the warehouse, along with an evaluation report."""

import logging
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.models import aspects, effects, segments, sentiment, subjects, topics
from platewise.models.text_classifier import TextClassifier
from platewise.operators.staging import valid_reviews
from platewise.sources.storage import checkpoint
from platewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def _is_held_out(epoch_seconds_column: str) -> Column:
    """Flag holdout rows by review time in epoch seconds, which gives a uniform, deterministic split."""
    return F.col(epoch_seconds_column) % HOLDOUT_MODULUS == 0


def train_sentiment(raw_reviews: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train and save a text sentiment classifier, then reload it and return its holdout predictions.

    Per-label recall and the model path are written to `sentiment_recall`.
    """
    labelled_reviews = sentiment.label_reviews(raw_reviews)
    is_held_out = _is_held_out("time")
    model_path = warehouse.folder(f"models/sentiment-{uuid4().hex}")
    sentiment.fit_sentiment(labelled_reviews.filter(~is_held_out)).save(
        warehouse.spark, model_path
    )

    predictions = sentiment.predict_sentiment(
        TextClassifier.load(warehouse.spark, model_path),
        labelled_reviews.filter(is_held_out),
    )
    predictions = warehouse.replace("sentiment_held_out", predictions)
    recall = sentiment.recall_by_label(predictions).withColumn(
        "model", F.lit(model_path)
    )
    recall = warehouse.replace("sentiment_recall", recall)
    log.info("Held-out recall: %s", dict(recall.select("label", "recall").collect()))
    return predictions


def train_rating_predictor(
    raw_reviews: DataFrame, warehouse: Warehouse, passes: int = 3
) -> DataFrame:
    """Train and save a rating model, and return its predictions for the held-out author-place pairs.

    The `rating_error` table compares its RMSE with a baseline that always predicts the mean.
    """
    ratings = checkpoint(
        effects.aggregate_author_place_ratings(
            valid_reviews(raw_reviews).filter(F.col("time") > 0)
        )
    )
    is_held_out = _is_held_out("first_time")
    effects.RatingEffects.fit(ratings.filter(~is_held_out), passes).save(warehouse)

    model = effects.RatingEffects.load(warehouse)
    held_out = ratings.filter(is_held_out).select(
        "author_url", "place_id", F.col("stars").alias("actual")
    )
    predictions = warehouse.replace("rating_held_out", model.predict(held_out))
    error_metrics = warehouse.replace(
        "rating_error", effects.compute_rmse(predictions, model.mean)
    )
    log.info("Held-out error: %s", error_metrics.first().asDict())
    return predictions


def segment_restaurants(
    mart: DataFrame, warehouse: Warehouse, count: int = 5
) -> DataFrame:
    """Store each restaurant's segment, and write segment sizes and centroids to `segment_profiles`."""
    assignments = warehouse.replace(
        "restaurant_segments", segments.restaurant_segments(mart, count)
    )
    warehouse.replace("segment_profiles", segments.segment_profiles(assignments))
    return assignments


def discover_topics(
    raw_reviews: DataFrame, warehouse: Warehouse, count: int = 16
) -> DataFrame:
    """Store each restaurant's distribution over `count` topics, and write word weights to `topic_words`."""
    reviews = subjects.filter_reviews_with_text(raw_reviews)
    documents = checkpoint(topics.extract_content_words(reviews))
    model = topics.fit_topics(documents, count)
    word_weights = warehouse.replace(
        "topic_words", topics.topic_words(documents, model)
    )
    distributions = topics.compute_topic_distributions(
        checkpoint(topics.with_topics(documents, model)), word_weights, count
    )
    return warehouse.replace(
        "restaurant_topics", subjects.with_restaurant(distributions, reviews)
    )


def rate_aspects(raw_reviews: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store each restaurant's sentiment for every aspect mentioned in its reviews."""
    reviews = subjects.filter_reviews_with_text(raw_reviews)
    aspect_sentiment = aspects.aggregate_aspect_sentiment(
        aspects.extract_clause_opinions(reviews)
    )
    return warehouse.replace(
        "aspect_sentiment", subjects.with_restaurant(aspect_sentiment, reviews)
    )
