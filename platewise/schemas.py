"""Schemas for the input tables, API response bodies and snapshot files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Input tables. Timestamps are timezone-naive and represent UTC.

RAW_RESTAURANTS = struct_of(
    place_id=TEXT,
    city=TEXT,
    name=TEXT,
    rating=DOUBLE,
    user_ratings_total=INT,
    price_level=INT,
    formatted_address=TEXT,
    formatted_phone_number=TEXT,
    website=TEXT,
    types=TEXT,
    primary_type=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    opening_hours=TEXT,
    search_strategy=TEXT,
    expected_rating_range=TEXT,
    collected_at=TEXT,
    data_source=TEXT,
)
RAW_REVIEWS = struct_of(
    place_id=TEXT,
    city=TEXT,
    restaurant_name=TEXT,
    author_name=TEXT,
    author_url=TEXT,
    language=TEXT,
    profile_photo_url=TEXT,
    rating=INT,
    relative_time_description=TEXT,
    text=TEXT,
    time=LONG,
    collected_at=TEXT,
    data_source=TEXT,
)
RAW_BUSINESSES = struct_of(
    id=TEXT,
    name=TEXT,
    rating=DOUBLE,
    review_count=INT,
    price=TEXT,
    phone=TEXT,
    is_closed=BOOLEAN,
    categories=TEXT,
    primary_category=TEXT,
    address=TEXT,
    city=TEXT,
    state=TEXT,
    zip_code=TEXT,
    country=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    collected_at=TEXT,
)
RAW_BUSINESS_REVIEWS = struct_of(
    review_id=TEXT,
    business_id=TEXT,
    business_name=TEXT,
    text=TEXT,
    rating=INT,
    time_created=TEXT,
    url=TEXT,
    user_id=TEXT,
    user_name=TEXT,
    user_review_count=INT,
    collected_at=TEXT,
)
RESTAURANT_SNAPSHOTS = struct_of(
    observation_id=LONG,
    city=TEXT,
    snapshot_ts=TIMESTAMP,
    place_id=TEXT,
    name=TEXT,
    rating=DOUBLE,
    user_ratings_total=INT,
    price_level=INT,
    formatted_address=TEXT,
    arrived_at=TIMESTAMP,
)
API_RESPONSES = struct_of(
    response_id=LONG,
    collector=TEXT,
    city=TEXT,
    country=TEXT,
    snapshot_ts=TIMESTAMP,
    endpoint=TEXT,
    query_idx=LONG,
    page=INT,
    request_id=TEXT,
    http_status=INT,
    body=TEXT,
    received_at=TIMESTAMP,
)
SNAPSHOT_FILES = struct_of(
    path=TEXT,
    city=TEXT,
    file_name=TEXT,
    modified_at=TIMESTAMP,
    size_bytes=LONG,
    content=TEXT,
)
FUNCTION_INVOCATIONS = struct_of(
    invocation_id=LONG,
    function_name=TEXT,
    city=TEXT,
    trigger_source=TEXT,
    ts=TIMESTAMP,
    is_error=BOOLEAN,
    duration=DOUBLE,
    arrived_at=TIMESTAMP,
)
SEARCH_STRATEGIES = struct_of(
    query_idx=LONG, search_strategy=TEXT, expected_rating_range=TEXT, quota=INT
)

TABLES = {
    "raw_restaurants": RAW_RESTAURANTS,
    "raw_reviews": RAW_REVIEWS,
    "raw_businesses": RAW_BUSINESSES,
    "raw_business_reviews": RAW_BUSINESS_REVIEWS,
    "restaurant_snapshots": RESTAURANT_SNAPSHOTS,
    "api_responses": API_RESPONSES,
    "snapshot_files": SNAPSHOT_FILES,
    "function_invocations": FUNCTION_INVOCATIONS,
    "search_strategies": SEARCH_STRATEGIES,
}

# Response bodies. Fields that are not declared here are skipped while parsing.

PLACE_REVIEW = struct_of(
    author_name=TEXT,
    author_url=TEXT,
    language=TEXT,
    profile_photo_url=TEXT,
    rating=INT,
    relative_time_description=TEXT,
    text=TEXT,
    time=LONG,
)
PLACE = struct_of(
    place_id=TEXT,
    name=TEXT,
    rating=DOUBLE,
    user_ratings_total=INT,
    price_level=INT,
    formatted_address=TEXT,
    formatted_phone_number=TEXT,
    website=TEXT,
    types=ArrayType(TEXT),
    geometry=struct_of(location=struct_of(lat=DOUBLE, lng=DOUBLE)),
    opening_hours=struct_of(weekday_text=ArrayType(TEXT)),
    reviews=ArrayType(PLACE_REVIEW),
)
BUSINESS = struct_of(
    id=TEXT,
    name=TEXT,
    rating=DOUBLE,
    review_count=INT,
    price=TEXT,
    phone=TEXT,
    is_closed=BOOLEAN,
    categories=ArrayType(struct_of(title=TEXT)),
    location=struct_of(
        display_address=ArrayType(TEXT),
        city=TEXT,
        state=TEXT,
        zip_code=TEXT,
        country=TEXT,
    ),
    coordinates=struct_of(latitude=DOUBLE, longitude=DOUBLE),
)
BUSINESS_REVIEW = struct_of(
    id=TEXT,
    text=TEXT,
    rating=INT,
    time_created=TEXT,
    url=TEXT,
    user=struct_of(id=TEXT, name=TEXT, review_count=INT),
)

RESPONSE_BODY_SCHEMAS = {
    "place_search": struct_of(next_page_token=TEXT, results=ArrayType(PLACE)),
    "place_details": struct_of(result=PLACE),
    "business_search": struct_of(businesses=ArrayType(BUSINESS)),
    "business_reviews": struct_of(reviews=ArrayType(BUSINESS_REVIEW)),
}

# CSV snapshot columns in file order, keyed by (entity, family). The family is None for the second source.

SNAPSHOT_LAYOUTS = {
    ("restaurants", "standard"): (
        "place_id name rating user_ratings_total price_level formatted_address formatted_phone_number "
        "website types primary_type latitude longitude opening_hours collected_at data_source"
    ).split(),
    ("reviews", "standard"): (
        "place_id restaurant_name author_name author_url language profile_photo_url rating "
        "relative_time_description text time collected_at data_source"
    ).split(),
    ("restaurants", "diverse"): (
        "place_id name rating user_ratings_total formatted_address latitude longitude types price_level "
        "formatted_phone_number website search_strategy expected_rating_range collected_at data_source"
    ).split(),
    ("reviews", "diverse"): (
        "place_id restaurant_name author_name rating text time relative_time_description data_source "
        "collected_at"
    ).split(),
    ("restaurants", None): RAW_BUSINESSES.fieldNames(),
    ("reviews", None): RAW_BUSINESS_REVIEWS.fieldNames(),
}
