"""Machine learning models trained on reviews and the scorecard."""

from pyspark.sql import DataFrame, SparkSession

from platewise.models import effects
from platewise.operators import mart, staging
from platewise.plans import learn
from platewise.sources.tables import read_table, read_tables
from platewise.sources.warehouse import Warehouse


def reviewer_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's mean review rating, adjusted for reviewer bias and small sample size."""
    return effects.compute_adjusted_ratings(
        staging.valid_reviews(read_table(spark, data_dir, "raw_reviews"))
    )


def learned_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on review text and return its predictions for held-out reviews."""
    return learn.train_sentiment(
        read_table(spark, data_dir, "raw_reviews"), Warehouse(spark)
    )


def predict_reviewer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ratings for held-out reviewer-restaurant pairs."""
    return learn.train_rating_predictor(
        read_table(spark, data_dir, "raw_reviews"), Warehouse(spark)
    )


def restaurant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into five segments by rating, sentiment and popularity."""
    scorecard = mart.build_scorecard(
        *read_tables(spark, data_dir, "raw_restaurants", "raw_reviews")
    )
    return learn.segment_restaurants(scorecard, Warehouse(spark))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the reviews and return each restaurant's topic distribution."""
    return learn.discover_topics(
        read_table(spark, data_dir, "raw_reviews"), Warehouse(spark)
    )


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's sentiment by aspect, such as food, service and price."""
    return learn.rate_aspects(
        read_table(spark, data_dir, "raw_reviews"), Warehouse(spark)
    )
