"""Streaming jobs that process all available data in an input table and return their stored results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platewise.plans.build import MART_TABLE
from platewise.queries import AS_OF
from platewise.sources.tables import stream_table
from platewise.sources.warehouse import Warehouse
from platewise.streaming import invocations, responses, reviews, snapshots
from platewise.streaming.runner import await_all


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invocations, errors and duration of the scheduled functions over five-minute windows."""
    warehouse = Warehouse(spark)
    await_all(
        invocations.track_run_metrics(
            stream_table(spark, data_dir, "function_invocations"), warehouse
        )
    )
    return invocations.run_metrics(warehouse)


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed invocations into incidents."""
    warehouse = Warehouse(spark)
    await_all(
        invocations.track_errors(
            stream_table(spark, data_dir, "function_invocations"), warehouse
        )
    )
    return invocations.error_bursts(warehouse)


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid responses separately and return daily counts by endpoint and outcome."""
    warehouse = Warehouse(spark)
    await_all(
        responses.ingest_responses(
            stream_table(spark, data_dir, "api_responses"), warehouse
        )
    )
    return responses.response_counts(warehouse)


def stream_hit_detail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join search hits to their subsequent details responses."""
    warehouse = Warehouse(spark)
    await_all(
        responses.pair_hits_with_details(
            stream_table(spark, data_dir, "api_responses"), warehouse
        )
    )
    return warehouse.read("hit_detail_pairs")


def stream_unique_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and deduplicate reviews, quarantining those with invalid ratings."""
    warehouse = Warehouse(spark)
    stream = stream_table(spark, data_dir, "raw_reviews")
    await_all(
        reviews.pass_unique_reviews(stream, warehouse),
        reviews.set_invalid_reviews_aside(stream, warehouse),
    )
    unique_reviews = warehouse.read("unique_reviews")
    return unique_reviews.select(
        *reviews.REVIEW_DEDUP_KEY,
        "city",
        "restaurant_name",
        "rating",
        "sentiment_simple"
    )


def stream_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the scorecard as reviews arrive."""
    warehouse = Warehouse(spark, data_dir=data_dir)
    await_all(
        reviews.track_scorecard(stream_table(spark, data_dir, "raw_reviews"), warehouse)
    )
    return reviews.live_scorecard(warehouse)


def stream_weekly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by city over sliding seven-day windows, quarantining reviews with no valid timestamp."""
    warehouse = Warehouse(spark)
    stream = stream_table(spark, data_dir, "raw_reviews")
    start_functions = (
        reviews.track_weekly_sentiment,
        reviews.set_undated_reviews_aside,
    )
    await_all(*(start_query(stream, warehouse) for start_query in start_functions))
    return reviews.weekly_sentiment(warehouse)


def stream_rating_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect places with a large rating drop between their two latest snapshots."""
    warehouse = Warehouse(spark)
    await_all(
        snapshots.track_rating_drops(
            stream_table(spark, data_dir, "restaurant_snapshots"), warehouse
        )
    )
    return snapshots.rating_drops(warehouse)


def refresh_on_arrival(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Rebuild the scorecard as snapshot files arrive."""
    warehouse = Warehouse(spark)
    await_all(
        snapshots.refresh_on_arrival(
            stream_table(spark, data_dir, "snapshot_files"), warehouse, now=now
        )
    )
    return warehouse.read(MART_TABLE)
