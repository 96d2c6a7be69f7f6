"""Maintain one current row per place and per review with incremental merges instead of full reloads.

Both merge rules use only max and min aggregates, so duplicate or out-of-order batches do not change the result.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.times import timestamp_ntz_literal
from platewise.operators import history
from platewise.session import run_concurrently
from platewise.sources.warehouse import Table, Warehouse


def current_restaurants(warehouse: Warehouse) -> Table:
    """Return the table that holds the latest observation of each place."""
    return warehouse.table("current_restaurants", history.combine_current_restaurants)


def current_reviews(warehouse: Warehouse) -> Table:
    """Return the table that holds the latest version of each review."""
    return warehouse.table("current_reviews", history.combine_current_reviews)


def unmerged_table(warehouse: Warehouse, entity: str) -> Table:
    """Return the deduplicated quarantine table for `restaurants` or `reviews` rows with no merge key."""
    return warehouse.table(f"unmerged_{entity}", lambda df: df.distinct())


def merge_observations(batch: DataFrame, warehouse: Warehouse) -> None:
    """Merge one batch of snapshot rows. Rows with a null `place_id` are quarantined."""
    run_concurrently(
        warehouse.spark,
        lambda: current_restaurants(warehouse).merge(
            history.as_current_restaurants(batch)
        ),
        lambda: unmerged_table(warehouse, "restaurants").merge(
            batch.filter(F.isnull("place_id"))
        ),
    )


def merge_reviews(batch: DataFrame, warehouse: Warehouse) -> None:
    """Merge one batch of staged reviews. Reviews missing an ID or a timestamp are quarantined."""
    run_concurrently(
        warehouse.spark,
        lambda: current_reviews(warehouse).merge(history.as_current_reviews(batch)),
        lambda: unmerged_table(warehouse, "reviews").merge(
            batch.filter(~history.has_review_key())
        ),
    )


def _period_boundaries(
    backlog: DataFrame, time_column: str, count: int
) -> list[Column]:
    if count < 1:
        raise ValueError("A backlog needs at least one period")
    min_ts, max_ts = backlog.agg(F.min(time_column), F.max(time_column)).first()
    return (
        [
            timestamp_ntz_literal(min_ts + (max_ts - min_ts) * i / count)
            for i in range(1, count)
        ]
        if min_ts
        else []
    )


def split_into_periods(
    backlog: DataFrame, time_column: str, count: int
) -> Iterator[DataFrame]:
    """Split a backlog into `count` equal-length periods, oldest first. Null timestamps go in the first period."""
    remaining = backlog
    for boundary in _period_boundaries(backlog, time_column, count):
        yield remaining.filter(F.isnull(time_column) | (F.col(time_column) < boundary))
        remaining = backlog.filter(F.col(time_column) >= boundary)
    yield remaining


def cumulative_periods(
    backlog: DataFrame, time_column: str, count: int
) -> Iterator[DataFrame]:
    """Like `split_into_periods`, but each batch also includes all earlier periods, read in a single backlog scan."""
    for boundary in _period_boundaries(backlog, time_column, count):
        yield backlog.filter(F.isnull(time_column) | (F.col(time_column) < boundary))
    yield backlog


def catch_up_restaurants(
    observations: DataFrame, warehouse: Warehouse, batches: int = 3
) -> DataFrame:
    """Merge a backlog of snapshot rows in order of arrival, and return the compacted table."""
    for batch in split_into_periods(observations, "arrived_at", batches):
        merge_observations(batch, warehouse)
    return current_restaurants(warehouse).compact()


def catch_up_reviews(
    reviews: DataFrame, warehouse: Warehouse, batches: int = 3
) -> DataFrame:
    """Merge a backlog of staged reviews in order of collection, and return the compacted table."""
    for batch in split_into_periods(reviews, "collected_at", batches):
        merge_reviews(batch, warehouse)
    return current_reviews(warehouse).compact()
