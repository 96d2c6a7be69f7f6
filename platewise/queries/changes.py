"""Queries that track changes to places and reviews across runs."""

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import history, staging
from platewise.plans import merge
from platewise.sources.tables import read_table
from platewise.sources.warehouse import Warehouse


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "restaurant_snapshots")


def upsert_current_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all snapshots in batches into a table with one current row per place."""
    return merge.catch_up_restaurants(
        _read_observations(spark, data_dir), Warehouse(spark)
    )


def merge_recollected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all reviews in batches into a table with the current version of each review."""
    return merge.catch_up_reviews(
        staging.stg_reviews(read_table(spark, data_dir, "raw_reviews")),
        Warehouse(spark),
    )


def restaurant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the SCD Type 2 history of each place's name, rating and price level."""
    return Warehouse(spark).replace(
        "restaurant_history",
        history.restaurant_history(_read_observations(spark, data_dir)),
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places added, removed or changed in each run."""
    return history.snapshot_changes(_read_observations(spark, data_dir))


def rating_at_review_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its restaurant's rating as of the time the review was written."""
    reviews = staging.dated_reviews(read_table(spark, data_dir, "raw_reviews"))
    return history.rating_at_review_time(reviews, _read_observations(spark, data_dir))
