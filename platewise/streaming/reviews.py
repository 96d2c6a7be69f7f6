"""Streaming queries that stage, score and aggregate raw reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.functions.labels import is_valid_stars
from platewise.functions.scoring import score_columns
from platewise.functions.text import fingerprint, or_default
from platewise.operators import mart, review_reports, staging
from platewise.sources.tables import create_settings_table
from platewise.sources.warehouse import Warehouse
from platewise.streaming.runner import deduplicate_by_key, start_stream

# Staged reviews that match on these columns are duplicates.
REVIEW_DEDUP_KEY = ("place_id", "author_name", "review_text", "review_timestamp")


def pass_unique_reviews(
    reviews: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated staged reviews to `unique_reviews`. State holds a digest per review, not its text."""
    staged_df = staging.stg_reviews(reviews).withColumn(
        "digest", fingerprint(*REVIEW_DEDUP_KEY)
    )
    deduplicated_df = deduplicate_by_key(staged_df, "digest").drop("digest")
    return start_stream(
        deduplicated_df,
        warehouse,
        "unique_reviews",
        warehouse.table("unique_reviews").append,
        every,
    )


def set_invalid_reviews_aside(
    reviews: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append raw reviews with a null or invalid rating, which staging drops, to `invalid_reviews`."""
    invalid_df = reviews.filter(~or_default(is_valid_stars(F.col("rating")), False))
    return start_stream(
        invalid_df,
        warehouse,
        "invalid_reviews",
        warehouse.table("invalid_reviews").append,
        every,
    )


def track_scorecard(
    reviews: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the scorecard for a snapshot of the raw listings taken when the stream first starts.

    State holds the running counts per place. Each micro-batch upserts only the listings whose counts
    changed, and no review is read twice.
    """
    scorecard_table = warehouse.table("live_scorecard")
    listings_table = warehouse.table("live_listings")
    totals = mart.review_totals(staging.stg_reviews(reviews))
    scores = score_columns()
    if not scorecard_table.exists():
        restaurants = staging.stg_restaurants(warehouse.read("raw_restaurants"))
        listings = listings_table.replace(mart.distinct_listings(restaurants))
        empty_totals = create_settings_table(warehouse.spark, [], totals.schema)
        scorecard_table.upsert(
            mart.join_review_metrics(listings, empty_totals).withColumns(scores)
        )

    def upsert_scores(updated_totals: DataFrame, batch_id: int) -> None:
        scorecard_table.upsert(
            mart.join_review_metrics(
                listings_table.read(), updated_totals, "inner"
            ).withColumns(scores),
            batch_id,
        )

    return start_stream(
        totals, warehouse, "live_scorecard", upsert_scores, every, "update"
    )


def live_scorecard(warehouse: Warehouse) -> DataFrame:
    """Return the scorecard for the reviews processed so far."""
    return warehouse.read("live_scorecard")


def track_weekly_sentiment(
    reviews: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each city's sentiment over sliding seven-day windows, using the review timestamp as event time."""
    windows = review_reports.sliding_sentiment(staging.dated_reviews(reviews))
    sentiment_table = warehouse.table("weekly_sentiment")
    return start_stream(
        windows, warehouse, "weekly_sentiment", sentiment_table.upsert, every, "update"
    )


def set_undated_reviews_aside(
    reviews: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid reviews that cannot be assigned to a window to `undated_reviews`, along with the reason."""
    undated_df = staging.undated_reviews(reviews)
    return start_stream(
        undated_df,
        warehouse,
        "undated_reviews",
        warehouse.table("undated_reviews").append,
        every,
    )


def weekly_sentiment(warehouse: Warehouse) -> DataFrame:
    """Return the sentiment windows computed so far."""
    return warehouse.read("weekly_sentiment")
