"""Match reviews to restaurants using the mart's join key: the id, falling back to city and name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.keyed import latest_per_key, skew_safe_join
from platewise.operators.mart import MATCH_KEY, with_match_key
from platewise.operators.staging import valid_reviews


def filter_reviews_with_text(raw_reviews: DataFrame) -> DataFrame:
    """Return valid reviews that have text and a restaurant id or name, with the match key added."""
    has_restaurant = F.isnotnull("place_id") | F.isnotnull("restaurant_name")
    return with_match_key(
        valid_reviews(raw_reviews).filter(has_restaurant & (F.col("text") != ""))
    )


def with_restaurant(results: DataFrame, reviews: DataFrame) -> DataFrame:
    """Replace the match key in `results` with the restaurant's id and its most frequent city and name."""
    name_counts = reviews.groupBy(*MATCH_KEY, "city", "restaurant_name").agg(
        F.count("restaurant_name").alias("uses")
    )
    canonical_names = latest_per_key(
        name_counts, MATCH_KEY, "uses", "restaurant_name", "city"
    )
    value_columns = [name for name in results.columns if name not in MATCH_KEY]
    return skew_safe_join(results, canonical_names, MATCH_KEY, nulls_match=True).select(
        "place_id", "city", "restaurant_name", *value_columns
    )
