"""Validate raw HTTP responses and parse the latest attempt of each request."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from platewise.functions.text import list_length
from platewise.operators.keyed import latest_per_key, skew_safe_join
from platewise.schemas import (
    RESPONSE_BODY_SCHEMAS,
    BOOLEAN,
    DOUBLE,
    INT,
    TEXT,
    struct_of,
)
from platewise.sources.storage import checkpoint

RUN_KEY = ("collector", "city", "snapshot_ts")
SEARCH_PAGE_KEY = (*RUN_KEY, "query_idx", "page")
ITEM_REQUEST_KEY = (*RUN_KEY, "request_id")
REQUEST_KEY = (*RUN_KEY, "endpoint", "query_idx", "page", "request_id")

# These endpoints return an API status in the body in addition to the HTTP status.
ENDPOINTS_WITH_BODY_STATUS = ("place_search", "place_details")
STATUS_SCHEMA = struct_of(status=TEXT, error_message=TEXT)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "flawed",
}
BODY_END_MARKER = "end of the landed body"

# Search response schemas pruned to the fields needed to select and display hits.
HIT_SUMMARY_SCHEMAS = {
    "place_search": struct_of(
        next_page_token=TEXT,
        results=ArrayType(
            struct_of(place_id=TEXT, name=TEXT, rating=DOUBLE, user_ratings_total=INT)
        ),
    ),
    "business_search": struct_of(
        businesses=ArrayType(struct_of(id=TEXT, rating=DOUBLE))
    ),
}


def validate_responses(
    responses: DataFrame,
    endpoints: Sequence[str] = (),
    body_schemas: Mapping[str, StructType] = RESPONSE_BODY_SCHEMAS,
) -> DataFrame:
    """Parse each body into `payload` and add a rejection `reason`, which is null for valid responses.

    The payload contains the API status, error message and the fields that `body_schemas` declares for `endpoints`.
    A field of the wrong type is parsed as null and does not invalidate the response. Supports streaming input.

    Already validated responses are returned unchanged, so every parser here accepts raw or validated input.
    """
    if "payload" in responses.columns:
        return responses
    payload_schema = StructType(
        [*STATUS_SCHEMA, *(field for name in endpoints for field in body_schemas[name])]
    )
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the body in an array
    # with an end marker: the marker is the second element only if the body is exactly one value.
    wrapped_body = F.concat(
        F.lit('{"items":['),
        "body",
        F.lit(f',{{"status":"{BODY_END_MARKER}"}}],"ended":true}}'),
    )
    parsed = F.from_json(
        wrapped_body,
        struct_of(items=ArrayType(payload_schema), ended=BOOLEAN, flawed=TEXT),
        STRICT_JSON_OPTIONS,
    )
    # The generator blocks predicate pushdown, so each body is parsed once rather than once per filter.
    parsed_df = responses.withColumn("_frame", F.explode_outer(F.array(parsed)))

    is_valid_json = (
        F.isnull("_frame.flawed") | F.try_parse_json(wrapped_body).isNotNull()
    )
    payload = F.get("_frame.items", 0)
    end_marker = F.get("_frame.items", 1)["status"]
    is_single_object = (
        F.isnotnull("_frame.ended")
        & payload.isNotNull()
        & end_marker.eqNullSafe(BODY_END_MARKER)
        & is_valid_json
    )
    has_api_error = F.col("endpoint").isin(*ENDPOINTS_WITH_BODY_STATUS) & ~payload[
        "status"
    ].eqNullSafe("OK")
    reason = (
        F.when(~F.col("http_status").eqNullSafe(200), "http_error")
        .when(~is_single_object, "unparseable")
        .when(has_api_error, "api_status")
    )
    return parsed_df.select(
        *responses.columns, payload.alias("payload"), reason.alias("reason")
    )


def validate_and_materialize(
    responses: DataFrame,
    endpoints: Sequence[str],
    body_schemas: Mapping[str, StructType] = RESPONSE_BODY_SCHEMAS,
) -> DataFrame:
    """Validate responses and checkpoint them for reuse. Only invalid responses retain their raw body."""
    validated_df = validate_responses(responses, endpoints, body_schemas)
    return checkpoint(
        validated_df.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))
    )


def get_quarantined_responses(validated_df: DataFrame) -> DataFrame:
    """Return the full responses that failed validation, adding the status and error message for API errors."""
    has_api_error = F.col("reason") == "api_status"
    error_columns = {
        "api_status": F.when(has_api_error, F.col("payload.status")),
        "error_message": F.when(has_api_error, F.col("payload.error_message")),
    }
    return (
        validated_df.filter(F.isnotnull("reason"))
        .withColumns(error_columns)
        .drop("payload")
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return deduplicated invalid attempts with their body, rejection `reason` and `retried` flag."""
    rejected_df = latest_per_key(
        get_quarantined_responses(validate_responses(responses)),
        ["response_id"],
        "received_at",
    )
    last_attempts = responses.groupBy(*REQUEST_KEY).agg(
        F.max("response_id").alias("last_attempt")
    )
    return (
        skew_safe_join(rejected_df, last_attempts, REQUEST_KEY, nulls_match=True)
        .withColumn("retried", F.col("last_attempt") > F.col("response_id"))
        .drop("last_attempt")
    )


def _parse_successful_responses(
    responses: DataFrame,
    endpoint: str,
    request_key: Sequence[str],
    *fields: Column | str,
) -> DataFrame:
    """Return one row per request whose latest attempt succeeded, without falling back to earlier successes.

    Bodies are parsed before the shuffle so that only the fields the caller needs are shuffled.
    """
    endpoint_responses = responses.filter(F.col("endpoint") == endpoint).dropna(
        subset=list(request_key)
    )
    attempts = validate_responses(endpoint_responses, [endpoint]).select(
        *request_key, "response_id", "reason", *fields
    )
    return (
        latest_per_key(attempts, request_key, "response_id")
        .filter(F.isnull("reason"))
        .drop("reason")
    )


def parse_place_search_pages(responses: DataFrame) -> DataFrame:
    """Return one row per successful place search page, with its `results`, hit count and `has_next` flag."""
    return _parse_successful_responses(
        responses,
        "place_search",
        SEARCH_PAGE_KEY,
        "payload.results",
        "payload.next_page_token",
        list_length("payload.results").alias("hits"),
        F.coalesce(F.col("payload.next_page_token") != "", F.lit(False)).alias(
            "has_next"
        ),
    )


def explode_with_position(
    df: DataFrame, array_col: str, position_col: str, item_col: str
) -> DataFrame:
    """Explode `array_col` into `item_col`, with each element's 1-based position in `position_col`."""
    exploded_df = df.select(
        "*", F.posexplode(array_col).alias(position_col, item_col)
    ).drop(array_col)
    return exploded_df.withColumn(position_col, F.col(position_col) + 1)


def explode_page_hits(pages: DataFrame) -> DataFrame:
    """Explode search pages into one row per `place`, with its position on the page in `pos`."""
    return explode_with_position(
        pages.select(*SEARCH_PAGE_KEY, "results"), "results", "pos", "place"
    )


def parse_place_search(responses: DataFrame) -> DataFrame:
    """Return one row per hit from successful place searches."""
    return explode_page_hits(parse_place_search_pages(responses))


def parse_place_details(responses: DataFrame) -> DataFrame:
    """Return the non-null `details` from successful place details requests, keyed by the requested ID."""
    details_df = _parse_successful_responses(
        responses,
        "place_details",
        ITEM_REQUEST_KEY,
        F.col("payload.result").alias("details"),
        F.isnotnull("payload.result").alias("has_details"),
        list_length("payload.result.reviews").alias("review_count"),
    )
    return details_df.filter("has_details").drop("has_details")


def parse_business_search(responses: DataFrame) -> DataFrame:
    """Return one row per `business` from successful business searches, with its position on the page in `pos`."""
    pages = _parse_successful_responses(
        responses, "business_search", SEARCH_PAGE_KEY, "payload.businesses"
    )
    return explode_with_position(
        pages.drop("response_id"), "businesses", "pos", "business"
    )


def parse_business_reviews(responses: DataFrame) -> DataFrame:
    """Return the `reviews` array for each successful business reviews request."""
    return _parse_successful_responses(
        responses, "business_reviews", ITEM_REQUEST_KEY, "payload.reviews"
    )
