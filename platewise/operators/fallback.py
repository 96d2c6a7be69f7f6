"""Fallback scorecard used by the dashboard when only raw tables exist.

It uses the mart's formulas with some intentional differences: listings are not deduplicated, ratings outside
1 to 5 are included, rounding is half-even, unrated listings get no score, and the join is null-safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.labels import is_positive
from platewise.functions.numeric import nan_to_null, round_half_even, safe_percent
from platewise.functions.scoring import score_columns
from platewise.operators.keyed import skew_safe_join

SCORED_COLUMNS = {
    "quality_score",
    "positive_sentiment_pct",
    "reviews_collected",
    "recommendation",
}
_JOIN_KEY = ("match_value", "match_city")


def find_name_column(df: DataFrame) -> str | None:
    """Return the restaurant name column, which differs between staged and raw listings, or None if absent."""
    return next(
        (name for name in ("restaurant_name", "name") if name in df.columns), None
    )


def _with_join_key(df: DataFrame, key_column: str, by_city: bool) -> DataFrame:
    """Add the join key columns. Ids match globally; names and null ids are scoped to the city if `by_city` is set."""
    city = F.col("city") if by_city else F.lit("")
    match_city = (
        F.when(F.isnull(key_column), city) if key_column == "place_id" else city
    )
    return df.withColumns({"match_value": F.col(key_column), "match_city": match_city})


def raw_review_stats(reviews: DataFrame, *keys: str) -> DataFrame:
    """Compute the rated review count and the percentage rated 4 or higher per key, including null keys."""
    rated_count = F.count("rating")
    positive_pct = safe_percent(F.count_if(is_positive(F.col("rating"))), rated_count)
    return reviews.groupBy(*keys).agg(
        rated_count.alias("reviews_collected"),
        round_half_even(positive_pct, 1).alias("positive_sentiment_pct"),
    )


def attach_review_stats(
    restaurants: DataFrame, reviews: DataFrame, listing_key: str, review_key: str
) -> DataFrame:
    """Left join review statistics to the listings, defaulting to zero where no reviews match."""
    by_city = "city" in restaurants.columns and "city" in reviews.columns
    stats = raw_review_stats(_with_join_key(reviews, review_key, by_city), *_JOIN_KEY)
    listings = _with_join_key(restaurants.drop(*SCORED_COLUMNS), listing_key, by_city)
    joined = skew_safe_join(listings, stats, _JOIN_KEY, nulls_match=True).drop(
        *_JOIN_KEY
    )
    return joined.fillna({"reviews_collected": 0, "positive_sentiment_pct": 0.0})


def fallback_scorecard(
    restaurants: DataFrame, reviews: DataFrame, by_name: bool = False
) -> DataFrame:
    """Score raw listings from raw reviews.

    Reviews are joined by id, or by name if `by_name` is set or either input has no id column. The listings
    are returned unchanged if they are already scored or no join key is available.
    """
    by_id = (
        not by_name
        and "place_id" in restaurants.columns
        and "place_id" in reviews.columns
    )
    keys = (
        ("place_id", "place_id")
        if by_id
        else (find_name_column(restaurants), find_name_column(reviews))
    )
    if SCORED_COLUMNS <= set(restaurants.columns) or None in keys:
        return restaurants
    with_stats = attach_review_stats(restaurants, reviews, *keys)
    if "rating" not in restaurants.columns:
        return with_stats
    cleaned = with_stats.withColumn("rating", nan_to_null(F.col("rating")))
    return cleaned.withColumns(score_columns(round_half_even))
