"""Flatten nested place and business records into snapshot rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise import schemas
from platewise.functions.text import (
    first_element,
    join_array,
    list_text,
    or_default,
    extract_titles,
)
from platewise.functions.times import format_timestamp
from platewise.sources.responses import explode_with_position

# Value of the `data_source` column for each layout.
STANDARD_SOURCE = "places"
DIVERSE_SOURCE = "places_diverse"

# Default value per data type, for the layouts that fill nulls.
DEFAULTS_BY_TYPE = {
    schemas.TEXT: "",
    schemas.INT: 0,
    schemas.LONG: 0,
    schemas.DOUBLE: 0.0,
    schemas.BOOLEAN: False,
}


def _fields_with_defaults(parent: str, schema: StructType, *names: str) -> list[Column]:
    """Select the named fields of the `parent` struct, replacing nulls with the default for their type."""
    return [
        or_default(f"{parent}.{name}", DEFAULTS_BY_TYPE[schema[name].dataType]).alias(
            name
        )
        for name in names
    ]


def _collected_at(separator: str) -> Column:
    return format_timestamp(F.col("snapshot_ts"), separator).alias("collected_at")


def coordinates(place_column: str) -> list[Column]:
    """Extract `latitude` and `longitude` from a place struct column."""
    location = F.col(f"{place_column}.geometry.location")
    return [location["lat"].alias("latitude"), location["lng"].alias("longitude")]


def flatten_places(places: DataFrame) -> DataFrame:
    """Flatten places into the standard restaurant layout. Only price level and coordinates remain nullable."""
    types = F.col("place.types")
    return places.select(
        "city",
        "snapshot_ts",
        "seq",
        *_fields_with_defaults(
            "place", schemas.PLACE, "place_id", "name", "rating", "user_ratings_total"
        ),
        "place.price_level",
        *_fields_with_defaults(
            "place",
            schemas.PLACE,
            "formatted_address",
            "formatted_phone_number",
            "website",
        ),
        join_array(types).alias("types"),
        first_element(types).alias("primary_type"),
        *coordinates("place"),
        list_text(F.col("place.opening_hours.weekday_text")).alias("opening_hours"),
        _collected_at("T"),
        F.lit(STANDARD_SOURCE).alias("data_source"),
    )


def explode_place_reviews(places: DataFrame) -> DataFrame:
    """Explode nested reviews into the standard review layout, filling nulls with defaults."""
    return explode_with_position(
        places, "place.reviews", "review_pos", "review"
    ).select(
        "city",
        "snapshot_ts",
        "seq",
        "review_pos",
        "place.place_id",
        or_default("place.name", "").alias("restaurant_name"),
        *_fields_with_defaults(
            "review", schemas.PLACE_REVIEW, *schemas.PLACE_REVIEW.names
        ),
        _collected_at("T"),
        F.lit(STANDARD_SOURCE).alias("data_source"),
    )


def flatten_diverse_places(places: DataFrame) -> DataFrame:
    """Flatten places into the diverse restaurant layout, preserving nulls except in the rating count and types."""
    return places.select(
        "city",
        "snapshot_ts",
        "query_idx",
        "pos",
        "place.place_id",
        "place.name",
        "place.rating",
        *_fields_with_defaults("place", schemas.PLACE, "user_ratings_total"),
        "place.formatted_address",
        *coordinates("place"),
        join_array(F.col("place.types")).alias("types"),
        "place.price_level",
        "place.formatted_phone_number",
        "place.website",
        "search_strategy",
        "expected_rating_range",
        _collected_at(" "),
        F.lit(DIVERSE_SOURCE).alias("data_source"),
    )


def explode_diverse_reviews(places: DataFrame) -> DataFrame:
    """Explode nested reviews into the diverse review layout, preserving nulls."""
    return explode_with_position(
        places, "place.reviews", "review_pos", "review"
    ).select(
        "city",
        "snapshot_ts",
        "query_idx",
        "pos",
        "review_pos",
        "place.place_id",
        F.col("place.name").alias("restaurant_name"),
        "review.author_name",
        "review.rating",
        "review.text",
        "review.time",
        "review.relative_time_description",
        F.lit(DIVERSE_SOURCE).alias("data_source"),
        _collected_at(" "),
    )


def flatten_businesses(businesses: DataFrame) -> DataFrame:
    """Flatten businesses into listing rows. `city` is the business's city and `run_city` is the city searched."""
    titles = extract_titles(F.col("business.categories"))
    location_schema = schemas.BUSINESS["location"].dataType
    return businesses.select(
        F.col("city").alias("run_city"),
        "snapshot_ts",
        "seq",
        *_fields_with_defaults(
            "business", schemas.BUSINESS, "id", "name", "rating", "review_count"
        ),
        *_fields_with_defaults(
            "business", schemas.BUSINESS, "price", "phone", "is_closed"
        ),
        join_array(titles).alias("categories"),
        first_element(titles).alias("primary_category"),
        join_array(F.col("business.location.display_address")).alias("address"),
        *_fields_with_defaults(
            "business.location", location_schema, "city", "state", "zip_code", "country"
        ),
        "business.coordinates.latitude",
        "business.coordinates.longitude",
        _collected_at("T"),
    )


def flatten_business_reviews(businesses: DataFrame) -> DataFrame:
    """Explode each business's `reviews` array into flat review rows."""
    return explode_with_position(businesses, "reviews", "review_pos", "review").select(
        F.col("city").alias("run_city"),
        "snapshot_ts",
        "seq",
        "review_pos",
        or_default("review.id", "").alias("review_id"),
        F.col("business.id").alias("business_id"),
        or_default("business.name", "").alias("business_name"),
        *_fields_with_defaults(
            "review", schemas.BUSINESS_REVIEW, "text", "rating", "time_created", "url"
        ),
        or_default("review.user.id", "").alias("user_id"),
        or_default("review.user.name", "").alias("user_name"),
        or_default("review.user.review_count", 0).alias("user_review_count"),
        _collected_at("T"),
    )
