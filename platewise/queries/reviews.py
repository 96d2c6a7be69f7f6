"""Review analytics queries: sentiment, trends, length and keywords."""

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.labels import KEYWORDS, WordLists
from platewise.operators import review_reports, sketches, staging
from platewise.sources.tables import read_table


def _read_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_reviews")


def _read_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.valid_reviews(_read_raw_reviews(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of positive, neutral and negative reviews."""
    return review_reports.sentiment_distribution(
        staging.stg_reviews(_read_raw_reviews(spark, data_dir))
    )


def review_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of valid reviews by star rating."""
    return review_reports.review_rating_distribution(
        _read_valid_reviews(spark, data_dir)
    )


def sentiment_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by city and month."""
    return review_reports.sentiment_trend_monthly(
        staging.dated_reviews(_read_raw_reviews(spark, data_dir))
    )


def review_length_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the relationship between review length and sentiment."""
    return review_reports.review_length_analysis(
        staging.stg_reviews(_read_raw_reviews(spark, data_dir))
    )


def keyword_sentiment(
    spark: SparkSession, data_dir: str, keywords: WordLists = KEYWORDS
) -> DataFrame:
    """Return each keyword's frequency and its agreement with star ratings."""
    return review_reports.keyword_sentiment(
        _read_valid_reviews(spark, data_dir), keywords
    )


def restaurant_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most distinctive words in each restaurant's reviews."""
    return review_reports.restaurant_keywords(_read_valid_reviews(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of reviewers and places, per city and overall."""
    return sketches.distinct_reviewers(_read_valid_reviews(spark, data_dir))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of review length by star rating."""
    return sketches.review_length_quantiles(_read_valid_reviews(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words per sentiment, as candidates for the keyword lists."""
    return sketches.frequent_words(_read_valid_reviews(spark, data_dir))
