"""Row-level cleaning and labelling of raw listings and reviews. Supports batch and streaming DataFrames."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions import labels
from platewise.functions.numeric import nan_to_null
from platewise.functions.text import or_default
from platewise.functions.times import from_epoch, is_valid_epoch, parse_timestamp


@dataclass(frozen=True)
class StagingProfile:
    """Validation and labelling settings for the staging models.

    `full_details` indicates that listings include phone, website, primary type and opening hours. `suffix`
    is appended to the names of the views and tables built with the profile.
    """

    suffix: str
    require_id: bool
    full_details: bool
    age_words: labels.WordLists
    keywords: labels.WordLists = field(default_factory=lambda: labels.KEYWORDS)


LENIENT = StagingProfile(
    suffix="",
    require_id=False,
    full_details=False,
    age_words=labels.ENGLISH_RECENCY_KEYWORDS,
)
STRICT = StagingProfile(
    suffix="_strict",
    require_id=True,
    full_details=True,
    age_words=labels.BILINGUAL_RECENCY_KEYWORDS,
)
PROFILES = {"lenient": LENIENT, "strict": STRICT}


def _filter_required_id(df: DataFrame, profile: StagingProfile) -> DataFrame:
    return df.filter(F.isnotnull("place_id")) if profile.require_id else df


def valid_restaurants(raw: DataFrame, profile: StagingProfile = LENIENT) -> DataFrame:
    """Return listings with a non-null name, and a non-null `place_id` if the profile requires one."""
    return _filter_required_id(raw.filter(F.isnotnull("name")), profile)


def valid_reviews(raw: DataFrame, profile: StagingProfile = LENIENT) -> DataFrame:
    """Return reviews rated 1 to 5, with a non-null `place_id` if the profile requires one."""
    return _filter_required_id(
        raw.filter(labels.is_valid_stars(F.col("rating"))), profile
    )


def dated_reviews(raw: DataFrame) -> DataFrame:
    """Return valid reviews that have a valid epoch `time`, adding it as the timestamp `reviewed_at`."""
    epoch = F.col("time")
    return (
        valid_reviews(raw)
        .filter(is_valid_epoch(epoch))
        .withColumn("reviewed_at", from_epoch(epoch))
    )


def undated_reviews(raw: DataFrame) -> DataFrame:
    """Return the valid reviews excluded by `dated_reviews`, with a `reason` column."""
    epoch = F.col("time")
    reason = F.when(epoch > 0, "time_out_of_range").otherwise("unknown_time")
    return (
        valid_reviews(raw)
        .filter(~or_default(is_valid_epoch(epoch), False))
        .withColumn("reason", reason)
    )


def stg_restaurants(raw: DataFrame, profile: StagingProfile = LENIENT) -> DataFrame:
    """Stage valid listings with rating, price, business and popularity categories. Does not deduplicate."""
    rating = or_default(nan_to_null(F.col("rating")), 0.0)
    rating_count = or_default("user_ratings_total", 0)
    if profile.full_details:
        phone, website, primary_type = map(
            F.col, ("formatted_phone_number", "website", "primary_type")
        )
        has_hours = labels.has_opening_hours(F.col("opening_hours"))
    else:
        phone = website = F.lit(None).cast("string")
        primary_type = F.col("types")
        has_hours = F.lit(False)
    return valid_restaurants(raw, profile).select(
        "city",
        "place_id",
        F.col("name").alias("restaurant_name"),
        rating.alias("rating"),
        rating_count.alias("total_reviews_count"),
        labels.rating_category(rating).alias("rating_category"),
        labels.price_category(F.col("price_level")).alias("price_category"),
        "price_level",
        "formatted_address",
        "latitude",
        "longitude",
        phone.alias("formatted_phone_number"),
        website.alias("website"),
        "types",
        primary_type.alias("primary_type"),
        labels.business_category(primary_type).alias("business_category"),
        has_hours.alias("has_opening_hours"),
        parse_timestamp(F.col("collected_at")).alias("collected_at"),
        "data_source",
        labels.is_highly_rated(rating, rating_count).alias("is_highly_rated"),
        labels.popularity_level(rating_count).alias("popularity_level"),
    )


def stg_reviews(raw: DataFrame, profile: StagingProfile = LENIENT) -> DataFrame:
    """Stage valid reviews with sentiment, length and age categories and keyword flags. Does not deduplicate."""
    rating, text, age = map(F.col, ("rating", "text", "relative_time_description"))
    length = labels.review_length(text)
    flags = labels.keyword_flags(F.col("lower_text"), profile.keywords)
    return (
        valid_reviews(raw, profile)
        .withColumn("lower_text", F.lower(text))
        .select(
            "city",
            "place_id",
            "restaurant_name",
            or_default("author_name", "Anonymous").alias("author_name"),
            rating,
            labels.sentiment_category(rating).alias("sentiment_category"),
            labels.sentiment_simple(rating).alias("sentiment_simple"),
            or_default(text, "").alias("review_text"),
            length.alias("review_length"),
            labels.review_length_category(length).alias("review_length_category"),
            F.col("time").alias("review_timestamp"),
            age,
            labels.review_age_category(age, profile.age_words).alias(
                "review_age_category"
            ),
            labels.is_detailed_review(text, rating).alias("is_detailed_review"),
            labels.is_extreme_rating(rating).alias("is_extreme_rating"),
            parse_timestamp(F.col("collected_at")).alias("collected_at"),
            "data_source",
            *(flag.alias(name) for name, flag in flags.items()),
        )
    )


def businesses_as_restaurants(businesses: DataFrame) -> DataFrame:
    """Map business listings with a non-empty id to the places source's schema for staging."""
    return businesses.filter(F.col("id") != "").select(
        F.col("id").alias("place_id"),
        "city",
        "name",
        "rating",
        F.col("review_count").alias("user_ratings_total"),
        F.length("price").alias("price_level"),
        F.col("address").alias("formatted_address"),
        F.lit("restaurant").alias("types"),
        "latitude",
        "longitude",
        "collected_at",
        F.lit("business").alias("data_source"),
    )


def business_reviews_as_reviews(reviews: DataFrame) -> DataFrame:
    """Map business reviews to the places source's schema for staging."""
    null_string = F.lit(None).cast("string")
    created_epoch = F.timestamp_diff(
        "SECOND", from_epoch(F.lit(0)), parse_timestamp(F.col("time_created"))
    )
    return reviews.select(
        F.col("business_id").alias("place_id"),
        null_string.alias("city"),
        F.col("business_name").alias("restaurant_name"),
        F.col("user_name").alias("author_name"),
        "rating",
        null_string.alias("relative_time_description"),
        "text",
        created_epoch.alias("time"),
        "collected_at",
        F.lit("business").alias("data_source"),
    )
