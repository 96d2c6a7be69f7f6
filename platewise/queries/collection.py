"""Queries for each stage of collection, from landed API responses to snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import (
    enrichment,
    flatten,
    rating_reports,
    selection,
    work_list,
)
from platewise.plans import collect, incremental
from platewise.sources import responses as landed
from platewise.sources.responses import (
    HIT_SUMMARY_SCHEMAS,
    ITEM_REQUEST_KEY,
    RUN_KEY,
    SEARCH_PAGE_KEY,
)
from platewise.sources.tables import read_table
from platewise.sources.warehouse import Warehouse

_PLACE_SUMMARY_FIELDS = (
    "place_id",
    "name",
    "rating",
    "user_ratings_total",
    "price_level",
    "formatted_address",
)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _read_responses_and_strategies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_responses(spark, data_dir), read_table(
        spark, data_dir, "search_strategies"
    )


def _parse_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse only the response fields needed to select and display search hits."""
    return landed.validate_responses(
        _read_responses(spark, data_dir), ["place_search"], HIT_SUMMARY_SCHEMAS
    )


def _sampled_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.get_diverse_hits(
        _parse_search_responses(spark, data_dir),
        read_table(spark, data_dir, "search_strategies"),
    )


def _nested_field_paths(parent: str, *fields: str) -> list[str]:
    return [f"{parent}.{field}" for field in fields]


def place_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hit from successful place searches, with its position."""
    hits = landed.parse_place_search(_read_responses(spark, data_dir))
    return hits.select(
        *SEARCH_PAGE_KEY,
        "pos",
        *_nested_field_paths("place", *_PLACE_SUMMARY_FIELDS),
        *flatten.coordinates("place"),
    )


def place_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the details received for each place requested in each run."""
    return landed.parse_place_details(_read_responses(spark, data_dir)).select(
        *ITEM_REQUEST_KEY,
        "response_id",
        *_nested_field_paths(
            "details", *_PLACE_SUMMARY_FIELDS, "formatted_phone_number", "website"
        ),
        *flatten.coordinates("details"),
        "review_count",
    )


def business_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every business from successful searches of the secondary source, with its position."""
    business_columns = _nested_field_paths(
        "business",
        "id",
        "name",
        "rating",
        "review_count",
        "price",
        "phone",
        "is_closed",
    )
    return landed.parse_business_search(_read_responses(spark, data_dir)).select(
        *SEARCH_PAGE_KEY, "pos", *business_columns
    )


def business_review_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every review from the secondary source, whether or not its business was selected."""
    review_responses = landed.parse_business_reviews(_read_responses(spark, data_dir))
    return landed.explode_with_position(
        review_responses, "reviews", "pos", "review"
    ).select(
        *ITEM_REQUEST_KEY,
        "pos",
        *_nested_field_paths("review", "id", "rating", "text", "time_created", "url"),
        F.col("review.user.id").alias("user_id"),
    )


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses with their bodies, and return each one's rejection reason and retry flag."""
    rejected = landed.get_rejected_responses(_read_responses(spark, data_dir))
    return (
        Warehouse(spark)
        .replace("quarantined_responses", rejected)
        .select(
            "response_id",
            *RUN_KEY,
            "endpoint",
            "http_status",
            "reason",
            "api_status",
            "error_message",
            "retried",
        )
    )


def followed_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages reached by pagination: up to six consecutive successful pages linked by page tokens."""
    pages = enrichment.get_followed_pages(_parse_search_responses(spark, data_dir))
    return pages.select(
        "city", "snapshot_ts", "query_idx", "page", "response_id", "hits", "has_next"
    )


def select_standard_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each standard run's selected hits: deduplicated per run, within its cap, and with an ID."""
    hits = enrichment.get_standard_hits(
        enrichment.get_followed_pages(_parse_search_responses(spark, data_dir))
    )
    place_columns = _nested_field_paths("place", "place_id", "name", "rating")
    return hits.select(
        "city", "snapshot_ts", "seq", *selection.ARRIVAL_ORDER, *place_columns
    )


def quota_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits sampled to fill each strategy's quota in each diverse run."""
    return _sampled_hits(spark, data_dir).select(
        "city",
        "snapshot_ts",
        "query_idx",
        "pos",
        *_nested_field_paths(
            "place", "place_id", "name", "rating", "user_ratings_total"
        ),
        "search_strategy",
        "expected_rating_range",
    )


def preview_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three places selected by each strategy in each run."""
    return selection.preview_hits(_sampled_hits(spark, data_dir))


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses and hits remaining after each stage, per standard run."""
    return enrichment.collection_funnel(_read_responses(spark, data_dir))


def collect_standard_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every standard run's restaurant snapshot, and return its rows."""
    responses = _read_responses(spark, data_dir)
    return collect.collect_standard(
        responses, Warehouse(spark), entities=["restaurants"]
    ).restaurants


def collect_standard_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every standard run's review snapshot, and return its rows."""
    responses = _read_responses(spark, data_dir)
    return collect.collect_standard(
        responses, Warehouse(spark), entities=["reviews"]
    ).reviews


def collect_diverse_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every diverse run's restaurant snapshot and diversity report, and return the snapshot's rows."""
    inputs = _read_responses_and_strategies(spark, data_dir)
    return collect.collect_diverse(
        *inputs, Warehouse(spark), entities=["restaurants"]
    ).restaurants


def collect_diverse_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every diverse run's review snapshot, and return its rows."""
    inputs = _read_responses_and_strategies(spark, data_dir)
    return collect.collect_diverse(
        *inputs, Warehouse(spark), entities=["reviews"]
    ).reviews


def collect_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot of each run's top-rated businesses, and return its rows."""
    responses = _read_responses(spark, data_dir)
    return collect.collect_businesses(
        responses, Warehouse(spark), entities=["restaurants"]
    ).restaurants


def collect_business_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review snapshot for the selected businesses, and return its rows."""
    responses = _read_responses(spark, data_dir)
    return collect.collect_businesses(
        responses, Warehouse(spark), entities=["reviews"]
    ).reviews


def export_json_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested JSON document per run, then read the documents back and summarize them."""
    return collect.export_json_bundles(
        _read_responses(spark, data_dir), Warehouse(spark)
    )


def collect_new_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally collect new or changed runs in two arrival-time batches, and return the state of all runs."""
    responses, strategies = _read_responses_and_strategies(spark, data_dir)
    specs = [
        incremental.standard(),
        incremental.diverse(strategies),
        incremental.business(),
    ]
    return incremental.catch_up(responses, specs, Warehouse(spark), batches=2).drop(
        "settings"
    )


def outstanding_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fetcher's work list: required requests that failed or have no landed response."""
    requests = work_list.outstanding_requests(
        *_read_responses_and_strategies(spark, data_dir)
    )
    return Warehouse(spark).replace("outstanding_requests", requests)


def run_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each diverse run's rating distribution: overall, per strategy and per rating."""
    places = enrichment.diverse_places(*_read_responses_and_strategies(spark, data_dir))
    return rating_reports.run_diversity(flatten.flatten_diverse_places(places))
