"""Scorecard mart: one row per distinct listing with its review metrics, score, tier and recommendation.

Reviews match listings on id, or on city and name when both ids are null. This rule is encoded in one
composite key, so the join is an equi-join. Reviews are pre-aggregated to one row per key, so review text
is never shuffled and a heavily reviewed place does not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.labels import is_valid_stars
from platewise.functions.numeric import round_half_away, safe_percent
from platewise.functions.scoring import score_columns
from platewise.functions.text import or_default
from platewise.operators import staging
from platewise.operators.keyed import skew_safe_join, union_batches

# Grain of the scorecard: staged listings are deduplicated on these columns.
LISTING_COLUMNS = (
    "city",
    "place_id",
    "restaurant_name",
    "rating",
    "total_reviews_count",
    "rating_category",
    "price_category",
    "formatted_address",
    "latitude",
    "longitude",
    "website",
    "formatted_phone_number",
    "business_category",
    "popularity_level",
    "is_highly_rated",
)
MATCH_KEY = ("place_id", "match_city", "match_name")

# Maps each scorecard count column to the review flag it counts.
FLAG_COUNTS = {
    "service_mentions": "mentions_service",
    "food_mentions": "mentions_food",
    "positive_keywords_count": "contains_positive_keywords",
    "negative_keywords_count": "contains_negative_keywords",
}

TWO_SOURCE_COLUMNS = (
    "city",
    "place_id",
    "restaurant_name",
    "rating",
    "total_reviews_count",
    "price_category",
    "reviews_collected",
    "avg_review_rating",
    "positive_sentiment_pct",
    "quality_score",
    "restaurant_tier",
    "recommendation",
)


def with_match_key(df: DataFrame, name_column: str = "restaurant_name") -> DataFrame:
    """Add the city and name columns of the match key, populated only where `place_id` is null."""
    no_id = F.isnull("place_id")
    return df.withColumns(
        {
            "match_city": F.when(no_id, F.col("city")),
            "match_name": F.when(no_id, F.col(name_column)),
        }
    )


def distinct_listings(restaurants: DataFrame) -> DataFrame:
    """Deduplicate staged listings, adding the source row count (`copies`) and the match key."""
    return with_match_key(
        restaurants.groupBy(*LISTING_COLUMNS).agg(F.count("*").alias("copies"))
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate staged reviews into counts and a rating sum per match key. Supports streaming input."""
    sentiment = F.col("sentiment_simple")
    return (
        with_match_key(reviews)
        .groupBy(*MATCH_KEY)
        .agg(
            F.count("*").alias("reviews"),
            F.sum("rating").alias("stars"),
            F.count_if(sentiment == "Positive").alias("positive"),
            F.count_if(sentiment == "Negative").alias("negative"),
            F.count_if("is_detailed_review").alias("detailed"),
            *(F.count_if(flag).alias(name) for name, flag in FLAG_COUNTS.items()),
        )
    )


def review_metric_columns(multiplier: Column | int = 1) -> list[Column]:
    """Build the volume, sentiment, detail and topic metrics from the `review_totals` columns, which may be null."""
    review_count = F.col("reviews")

    def percent_of_reviews(name: str) -> Column:
        return round_half_away(safe_percent(F.col(name), review_count), 1)

    return [
        or_default(review_count * multiplier, 0).alias("reviews_collected"),
        round_half_away(F.col("stars") / review_count, 2).alias("avg_review_rating"),
        percent_of_reviews("positive").alias("positive_sentiment_pct"),
        percent_of_reviews("negative").alias("negative_sentiment_pct"),
        percent_of_reviews("detailed").alias("detailed_reviews_pct"),
        *(or_default(F.col(name) * multiplier, 0).alias(name) for name in FLAG_COUNTS),
    ]


def join_review_metrics(
    listings: DataFrame, totals: DataFrame, how: str = "left"
) -> DataFrame:
    """Join review metrics to deduplicated listings.

    Each review counts once per source listing row, so a listing's counts are multiplied by `copies`.
    """
    joined = skew_safe_join(listings, totals, MATCH_KEY, how, nulls_match=True)
    return joined.select(*LISTING_COLUMNS, *review_metric_columns(F.col("copies")))


def review_metrics(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute review metrics for each distinct listing from the two staging models."""
    return join_review_metrics(distinct_listings(restaurants), review_totals(reviews))


def mart_top_restaurants(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build the scorecard from the two staging models. No ordering or row limit is applied."""
    return review_metrics(restaurants, reviews).withColumns(score_columns())


def build_scorecard(
    raw_restaurants: DataFrame,
    raw_reviews: DataFrame,
    profile: staging.StagingProfile = staging.LENIENT,
) -> DataFrame:
    """Stage both raw tables and build the scorecard."""
    return mart_top_restaurants(
        staging.stg_restaurants(raw_restaurants, profile),
        staging.stg_reviews(raw_reviews, profile),
    )


def two_source_scorecard(
    raw_restaurants: DataFrame,
    raw_reviews: DataFrame,
    businesses: DataFrame,
    business_reviews: DataFrame,
) -> DataFrame:
    """Score each source's listings from its own reviews using the same rules, and union the results."""
    scorecards = {
        "places": build_scorecard(raw_restaurants, raw_reviews),
        "business": build_scorecard(
            staging.businesses_as_restaurants(businesses),
            staging.business_reviews_as_reviews(business_reviews),
        ),
    }
    return union_batches(
        df.select(F.lit(source).alias("source"), *TWO_SOURCE_COLUMNS)
        for source, df in scorecards.items()
    )


def unused_reviews(raw_restaurants: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Return the raw reviews excluded from the lenient scorecard, each with its exclusion `reason`."""
    has_id = F.isnotnull("place_id")
    has_name = F.isnotnull("name")
    listing_keys = (
        with_match_key(raw_restaurants.filter(has_id | has_name), "name")
        .groupBy(*MATCH_KEY)
        .agg(F.bool_or(has_name).alias("is_staged"))
    )
    is_staged = F.col("is_staged")
    reason = (
        F.when(~or_default(is_valid_stars(F.col("rating")), False), "invalid_rating")
        .when(is_staged, None)
        .when(~has_id, "no_name_match")
        .when(~is_staged, "nameless_listing")
        .otherwise("unknown_id")
    )
    return (
        skew_safe_join(
            with_match_key(raw_reviews), listing_keys, MATCH_KEY, nulls_match=True
        )
        .select(*raw_reviews.columns, reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )
