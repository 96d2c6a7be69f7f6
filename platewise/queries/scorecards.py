"""Staging model and scorecard queries."""

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import fallback, mart, staging
from platewise.operators.staging import LENIENT, STRICT, StagingProfile
from platewise.plans.build import MART_TABLE, build_models
from platewise.sources.tables import read_table, read_tables
from platewise.sources.warehouse import Warehouse

_RAW_TABLES = ("raw_restaurants", "raw_reviews")
_FALLBACK_METRICS = (
    "rating",
    "reviews_collected",
    "positive_sentiment_pct",
    "quality_score",
    "restaurant_tier",
    "recommendation",
)


def stg_restaurants(
    spark: SparkSession, data_dir: str, profile: StagingProfile = LENIENT
) -> DataFrame:
    """Stage listings that have a name, adding rating, price, type and popularity labels."""
    return staging.stg_restaurants(
        read_table(spark, data_dir, "raw_restaurants"), profile
    )


def stg_reviews(
    spark: SparkSession, data_dir: str, profile: StagingProfile = LENIENT
) -> DataFrame:
    """Stage reviews rated 1 to 5, adding sentiment, length, recency and keyword labels."""
    return staging.stg_reviews(read_table(spark, data_dir, "raw_reviews"), profile)


def stg_restaurants_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage listings that have an ID, including contact details and opening hours."""
    return stg_restaurants(spark, data_dir, STRICT)


def stg_reviews_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage reviews that have an ID, parsing relative times in French and English."""
    return stg_reviews(spark, data_dir, STRICT)


def restaurant_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review volume, sentiment shares, level of detail and topic mentions per distinct listing."""
    return mart.review_metrics(
        stg_restaurants(spark, data_dir), stg_reviews(spark, data_dir)
    )


def mart_top_restaurants(
    spark: SparkSession, data_dir: str, profile: StagingProfile = LENIENT
) -> DataFrame:
    """Build and write the scorecard, register all three models as views, and return the stored rows."""
    return build_models(Warehouse(spark, data_dir=data_dir), profile)[MART_TABLE]


def mart_top_restaurants_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the scorecard, with contact details, using only listings and reviews that have an ID."""
    return mart_top_restaurants(spark, data_dir, STRICT)


def two_source_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a scorecard that combines listings from both sources."""
    raw_tables = read_tables(
        spark, data_dir, *_RAW_TABLES, "raw_businesses", "raw_business_reviews"
    )
    return Warehouse(spark).replace(
        "mart_two_sources", mart.two_source_scorecard(*raw_tables)
    )


def fallback_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw listings directly from raw reviews, as the dashboard does when the mart is missing."""
    scorecard = fallback.fallback_scorecard(*read_tables(spark, data_dir, *_RAW_TABLES))
    return scorecard.select("city", "place_id", "name", *_FALLBACK_METRICS)


def fallback_scorecard_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw listings using city and name as the join key, for snapshots without usable IDs."""
    scorecard = fallback.fallback_scorecard(
        *read_tables(spark, data_dir, *_RAW_TABLES), by_name=True
    )
    return scorecard.select("city", "name", *_FALLBACK_METRICS)
