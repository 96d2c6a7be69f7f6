"""Sentiment classification from review text alone, trained on labels derived from star ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.labels import SENTIMENTS, sentiment_simple
from platewise.functions.language import terms
from platewise.models.text_classifier import TextClassifier
from platewise.operators.keyed import ensure_min_partitions
from platewise.operators.staging import valid_reviews
from platewise.sources.storage import checkpoint


def label_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return valid reviews that have text and a timestamp, with their rating-based sentiment as `label`."""
    return (
        valid_reviews(raw_reviews)
        .filter((F.col("text") != "") & (F.col("time") > 0))
        .select(
            "place_id", "time", "text", sentiment_simple(F.col("rating")).alias("label")
        )
    )


def _with_terms(reviews: DataFrame) -> DataFrame:
    return ensure_min_partitions(reviews).withColumn("terms", terms(F.lower("text")))


def fit_sentiment(labelled_reviews: DataFrame) -> TextClassifier:
    """Fit a three-class sentiment classifier on `text` and `label`."""
    return TextClassifier.fit(
        checkpoint(_with_terms(labelled_reviews).select("terms", "label")), SENTIMENTS
    )


def predict_sentiment(classifier: TextClassifier, reviews: DataFrame) -> DataFrame:
    """Add the `predicted` sentiment of each `text`, and its `confidence`."""
    return classifier.predict(_with_terms(reviews)).drop("terms")


def recall_by_label(predictions: DataFrame) -> DataFrame:
    """Return the review count and recall for each true label."""
    is_correct = (F.col("predicted") == F.col("label")).cast("int")
    return predictions.groupBy("label").agg(
        F.count("*").alias("reviews"), F.avg(is_correct).alias("recall")
    )
