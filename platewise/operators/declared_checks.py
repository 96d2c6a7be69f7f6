"""Built-in data quality check suites."""

from platewise.functions.labels import SENTIMENT_CATEGORIES, SENTIMENTS
from platewise.functions.scoring import (
    LOWEST_RECOMMENDATION,
    LOWEST_TIER,
    RECOMMENDATIONS,
    TIERS,
)
from platewise.operators.suites import Check

VALID_STAR_RATINGS = (1, 2, 3, 4, 5)

# Checks for both staging models and the mart. The lenient profile keeps rows without an id, so
# with that profile the id checks report how many such rows there are.
WAREHOUSE_CHECKS = (
    Check("stg_restaurants", "not_null", "place_id"),
    Check("stg_restaurants", "not_null", "restaurant_name"),
    Check("stg_restaurants", "not_null", "rating"),
    Check("stg_restaurants", "not_null", "total_reviews_count"),
    Check("stg_restaurants", "unique", "place_id"),
    Check("stg_restaurants", "unique_combination", "place_id+data_source"),
    Check("stg_restaurants", "integer_type", "total_reviews_count"),
    Check("stg_restaurants", "between", "latitude", (-90, 90)),
    Check("stg_restaurants", "between", "longitude", (-180, 180)),
    Check("stg_reviews", "not_null", "place_id"),
    Check("stg_reviews", "not_null", "rating"),
    Check("stg_reviews", "not_null", "sentiment_category"),
    Check("stg_reviews", "not_null", "sentiment_simple"),
    Check("stg_reviews", "not_null", "review_length"),
    Check(
        "stg_reviews",
        "unique_combination",
        "place_id+author_name+review_text+review_timestamp",
    ),
    Check("stg_reviews", "relationship", "place_id", ("stg_restaurants", "place_id")),
    Check("stg_reviews", "accepted_values", "rating", VALID_STAR_RATINGS),
    Check(
        "stg_reviews",
        "accepted_values",
        "sentiment_category",
        tuple(SENTIMENT_CATEGORIES),
    ),
    Check("stg_reviews", "accepted_values", "sentiment_simple", SENTIMENTS),
    Check("stg_reviews", "integer_type", "review_length"),
    Check("mart_top_restaurants", "not_null", "place_id"),
    Check("mart_top_restaurants", "not_null", "restaurant_name"),
    Check("mart_top_restaurants", "not_null", "rating"),
    Check("mart_top_restaurants", "not_null", "quality_score"),
    Check("mart_top_restaurants", "not_null", "positive_sentiment_pct"),
    Check("mart_top_restaurants", "not_null", "negative_sentiment_pct"),
    Check("mart_top_restaurants", "not_null", "restaurant_tier"),
    Check("mart_top_restaurants", "not_null", "recommendation"),
    Check("mart_top_restaurants", "unique", "place_id"),
    Check("mart_top_restaurants", "unique_combination", "place_id"),
    Check("mart_top_restaurants", "between", "rating", (0, 5)),
    Check("mart_top_restaurants", "between", "quality_score", (0, 100)),
    Check("mart_top_restaurants", "between", "positive_sentiment_pct", (0, 100)),
    Check("mart_top_restaurants", "between", "negative_sentiment_pct", (0, 100)),
    Check(
        "mart_top_restaurants",
        "accepted_values",
        "restaurant_tier",
        (*TIERS, LOWEST_TIER),
    ),
    Check(
        "mart_top_restaurants",
        "accepted_values",
        "recommendation",
        (*RECOMMENDATIONS, LOWEST_RECOMMENDATION),
    ),
)

# Checks for the raw tables of both sources, to catch data quality issues that staging would mask.
RAW_CHECKS = (
    Check("raw_restaurants", "not_null", "name"),
    Check("raw_restaurants", "unique", "place_id"),
    Check("raw_restaurants", "between", "rating", (0, 5)),
    Check("raw_restaurants", "accepted_values", "price_level", (0, 1, 2, 3, 4)),
    Check("raw_restaurants", "integer_type", "user_ratings_total"),
    Check("raw_reviews", "not_null", "rating"),
    Check("raw_reviews", "accepted_values", "rating", VALID_STAR_RATINGS),
    Check("raw_reviews", "accepted_values", "language", ("en", "fr")),
    Check("raw_reviews", "relationship", "place_id", ("raw_restaurants", "place_id")),
    Check("raw_businesses", "not_null", "id"),
    Check("raw_businesses", "unique", "id"),
    Check("raw_businesses", "between", "rating", (0, 5)),
    Check("raw_business_reviews", "unique", "review_id"),
    Check(
        "raw_business_reviews", "unique_combination", "business_id+user_id+time_created"
    ),
    Check("raw_business_reviews", "accepted_values", "rating", VALID_STAR_RATINGS),
    Check(
        "raw_business_reviews", "relationship", "business_id", ("raw_businesses", "id")
    ),
)
