"""Streaming validation and joins for API responses."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.functions.text import list_length, or_default
from platewise.functions.times import EPOCH, timestamp_ntz_literal
from platewise.schemas import RESPONSE_BODY_SCHEMAS
from platewise.session import run_concurrently
from platewise.sources.responses import (
    ITEM_REQUEST_KEY,
    RUN_KEY,
    validate_responses,
    explode_with_position,
    get_quarantined_responses,
)
from platewise.sources.warehouse import Warehouse
from platewise.streaming.runner import deduplicate_by_key, start_stream

JOIN_WINDOW_SECONDS = 900


def _to_response_counts(validated_df: DataFrame) -> DataFrame:
    """Map each response to a count row with its endpoint, date, outcome and number of records."""
    endpoint = F.col("endpoint")
    record_count = (
        F.when(F.isnotnull("reason"), 0)
        .when(endpoint == "place_search", list_length("payload.results"))
        .when(endpoint == "place_details", F.isnotnull("payload.result").cast("int"))
        .when(endpoint == "business_search", list_length("payload.businesses"))
        .when(endpoint == "business_reviews", list_length("payload.reviews"))
        .otherwise(0)
    )
    return validated_df.select(
        endpoint,
        F.col("received_at").cast("date").alias("received_date"),
        or_default("reason", "accepted").alias("outcome"),
        F.lit(1).alias("responses"),
        record_count.alias("records"),
    )


def _get_valid_responses(validated_df: DataFrame, endpoint: str) -> DataFrame:
    """Return the endpoint's valid responses, with the body flattened into its schema's top-level fields."""
    valid_df = validated_df.filter(F.isnull("reason") & (F.col("endpoint") == endpoint))
    return valid_df.select(
        "*", *(f"payload.{name}" for name in RESPONSE_BODY_SCHEMAS[endpoint].names)
    ).drop("body", "payload", "reason")


def ingest_responses(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated responses to `accepted_<endpoint>` or `quarantined_responses` and update the counts."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = {
            f"accepted_{endpoint}": _get_valid_responses(batch_df, endpoint)
            for endpoint in RESPONSE_BODY_SCHEMAS
        }
        outputs["quarantined_responses"] = get_quarantined_responses(batch_df)
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.table("response_counts").merge,
                _to_response_counts(batch_df),
                batch_id,
            ),
            *(
                partial(warehouse.table(name).append, df, batch_id)
                for name, df in outputs.items()
            ),
        )

    validated_df = validate_responses(
        deduplicate_by_key(responses, "response_id"), list(RESPONSE_BODY_SCHEMAS)
    )
    return start_stream(validated_df, warehouse, "response_ingest", write_batch, every)


def response_counts(warehouse: Warehouse) -> DataFrame:
    """Return the running response and record counts per endpoint, date and outcome."""
    return warehouse.read("response_counts")


def _get_distinct_valid_responses(
    responses: DataFrame, endpoint: str, *columns: Column | str
) -> DataFrame:
    """Select `response_id` and `columns` from the endpoint's valid responses, deduplicated by `response_id`."""
    validated_df = validate_responses(
        responses.filter(F.col("endpoint") == endpoint), [endpoint]
    )
    return deduplicate_by_key(
        validated_df.filter(F.isnull("reason")).select("response_id", *columns),
        "response_id",
    )


def _extract_search_hits(responses: DataFrame) -> DataFrame:
    hits = F.arrays_zip(
        F.col("payload.results.place_id").alias("id"),
        F.col("payload.results.rating").alias("rating"),
    )
    searches = _get_distinct_valid_responses(
        responses, "place_search", *RUN_KEY, "received_at", hits.alias("found")
    )
    return explode_with_position(searches, "found", "pos", "hit").select(
        *RUN_KEY,
        F.col("hit.id").alias("request_id"),
        F.col("response_id").alias("search_response_id"),
        "pos",
        F.col("hit.rating").alias("search_rating"),
        F.col("received_at").alias("searched_at"),
    )


def _extract_place_details(responses: DataFrame) -> DataFrame:
    rating = F.col("payload.result.rating").alias("details_rating")
    review_count = list_length("payload.result.reviews").alias("review_count")
    return _get_distinct_valid_responses(
        responses,
        "place_details",
        *ITEM_REQUEST_KEY,
        "received_at",
        rating,
        review_count,
    )


def hit_detail_pairs(
    responses: DataFrame, within_seconds: int = JOIN_WINDOW_SECONDS
) -> DataFrame:
    """Join each search hit to its details responses received up to `within_seconds` later (batch or streaming).

    A details response can only match hits in the same or the previous time bucket. Including the bucket in the
    join key reduces skew by spreading frequently requested places across tasks.
    """

    def time_bucket(timestamp_col: str) -> Column:
        return F.floor(
            F.timestamp_diff("SECOND", timestamp_ntz_literal(EPOCH), timestamp_col)
            / max(within_seconds, 1)
        )

    hits = _extract_search_hits(responses).withColumn(
        "slot", time_bucket("searched_at")
    )
    details = _extract_place_details(responses).withColumn(
        "slot",
        F.explode(F.array(time_bucket("received_at"), time_bucket("received_at") - 1)),
    )
    searched_at = F.col("searched_at")
    is_within_window = F.col("received_at").between(
        searched_at, F.timestamp_add("SECOND", F.lit(within_seconds), searched_at)
    )
    return (
        hits.join(details, [*ITEM_REQUEST_KEY, "slot"])
        .filter(is_within_window)
        .select(
            "search_response_id",
            "pos",
            F.col("response_id").alias("details_response_id"),
            "city",
            F.col("request_id").alias("place_id"),
            "search_rating",
            "details_rating",
            "review_count",
        )
    )


def pair_hits_with_details(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each hit/details pair to `hit_detail_pairs` exactly once, regardless of arrival order."""
    pairs_table = warehouse.table("hit_detail_pairs")
    return start_stream(
        hit_detail_pairs(responses),
        warehouse,
        "hit_detail_pairs",
        pairs_table.append,
        every,
    )
