"""Tests for version history, as-of joins and batch merges."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from platewise.functions.times import MAX_EPOCH_SECONDS
from platewise.operators import history, review_reports, staging, timeline
from platewise.plans import merge
from platewise.sources.warehouse import Warehouse
from tests.samples import RUN_TIME, EdgeCaseGenerator, observation, review
from tests.support import assert_same_rows, make_table, values


@pytest.fixture(scope="module")
def scattered(spark):
    """Return one long and two short snapshot histories, with many snapshots on some days and none on others."""
    rng = random.Random(2)
    hours = {
        place_id: rng.sample(range(600), size)
        for place_id, size in {"long": 150, "short": 3, "single": 1}.items()
    }
    rows = [
        observation(hour, hour / 24, place_id, rng.choice([None, 3.0]))
        for place_id in hours
        for hour in hours[place_id]
    ]
    return make_table(spark, "restaurant_snapshots", rows).select(
        "place_id", "snapshot_ts", "rating"
    )


def test_history_collapses_consecutive_equal_values_into_versions(scattered):
    sorted_rows = sorted(scattered.collect(), key=lambda row: row[:2])
    groups = (
        list(rows)
        for _, rows in groupby(sorted_rows, key=lambda row: (row.place_id, row.rating))
    )
    placeholder_columns = {
        "observation_id": F.lit(0),
        "name": F.lit("Ana"),
        "price_level": F.lit(None).cast("int"),
    }
    history_df = history.restaurant_history(scattered.withColumns(placeholder_columns))
    assert values(history_df, "place_id", "valid_from", "rating", "observations") == [
        (*group[0], len(group)) for group in groups
    ]


def test_extreme_review_timestamps_are_kept_or_reported_as_undated(spark):
    epoch_millis = 1_704_067_200_000
    timestamps = (1, epoch_millis, MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS + 1, 0)
    raw_df = make_table(spark, "raw_reviews", [review(time=ts) for ts in timestamps])
    dated_df = staging.dated_reviews(raw_df)
    observations_df = make_table(spark, "restaurant_snapshots", [observation(1, 0)])

    assert values(
        history.rating_at_review_time(dated_df, observations_df), "listing_rating"
    ) == [None, 4.0, 4.0]
    assert (
        values(review_reports.sentiment_trend_monthly(dated_df), "reviews") == [1] * 3
    )
    assert values(review_reports.sliding_sentiment(dated_df), "reviews") == [1] * 21
    assert values(staging.undated_reviews(raw_df), "reason") == [
        "time_out_of_range",
        "unknown_time",
    ]


@pytest.mark.parametrize("short_history", [1, 3, 1000])
def test_as_of_join_matches_brute_force_lookup(spark, scattered, short_history):
    place_ids = ("long", "short", "unseen", None)
    left_rows = [
        observation(0, hour / 24, place_id)
        for place_id in place_ids
        for hour in range(-2, 700, 3)
    ]
    left_df = make_table(spark, "restaurant_snapshots", left_rows * 2).select(
        "place_id", "arrived_at"
    )
    versions = scattered.collect()

    def find_expected_version(row) -> tuple:
        candidates = [
            v[1:]
            for v in versions
            if v.place_id == row.place_id and v.snapshot_ts <= row.arrived_at
        ]
        return max(candidates, default=None)

    joined_rows = timeline.as_of_join(
        left_df, scattered, "place_id", "arrived_at", "snapshot_ts", short_history
    ).collect()
    assert len(joined_rows) == len(left_rows) * 2
    assert [row.version and tuple(row.version) for row in joined_rows] == [
        find_expected_version(row) for row in joined_rows
    ]


def test_reverting_to_previous_values_starts_new_version(spark):
    ratings = [4.0, 4.0, None, None, None, 4.0]
    rows = [
        observation(10 + day, day, rating=rating) for day, rating in enumerate(ratings)
    ]
    superseded = observation(1, 1, rating=1.0)
    history_df = history.restaurant_history(
        make_table(spark, "restaurant_snapshots", [*rows, superseded])
    )
    assert values(history_df, "version", "rating", "observations", "valid_to") == [
        (1, 4.0, 2, RUN_TIME + timedelta(days=2)),
        (2, None, 3, RUN_TIME + timedelta(days=5)),
        (3, 4.0, 1, None),
    ]


def test_change_detection_includes_runs_with_only_null_place_ids(spark):
    rows = [
        observation(1, 0),
        observation(2, 1, None),
        observation(3, 2),
        observation(4, 3, rating=None),
    ]
    changes_df = history.snapshot_changes(
        make_table(spark, "restaurant_snapshots", rows)
    )
    assert [
        change_type
        for _, change_type in values(changes_df, "snapshot_ts", "change_type")
    ] == ["removed", "added", "changed"]


def test_late_arriving_observation_updates_only_first_seen(spark, warehouse):
    for batch in (
        [observation(1, 5)],
        [observation(2, 9, rating=None), observation(3, 9, None)],
        [observation(4, 0)],
    ):
        merge.merge_observations(
            make_table(spark, "restaurant_snapshots", batch), warehouse
        )

    current_df = merge.current_restaurants(warehouse).read()
    assert values(current_df, "observation_id", "rating", "first_seen") == [
        (2, None, RUN_TIME)
    ]
    assert values(
        merge.unmerged_table(warehouse, "restaurants").read(), "observation_id"
    ) == [3]


def test_review_merge_is_idempotent_and_independent_of_batching_and_order(
    spark, warehouse, tmp_path
):
    generator = EdgeCaseGenerator(seed=4)
    rows = [generator.review() for _ in range(300)] + [review(place_id=None, time=1)]

    def stage_reviews(raw_rows):
        return staging.stg_reviews(make_table(spark, "raw_reviews", raw_rows))

    for batch in (rows[200:], rows[:100], rows[200:], rows[100:200]):
        merge.merge_reviews(stage_reviews(batch), warehouse)
    baseline_warehouse = Warehouse(spark, str(tmp_path / "at once"))

    assert_same_rows(
        merge.current_reviews(warehouse).read(),
        merge.catch_up_reviews(stage_reviews(rows), baseline_warehouse, batches=1),
    )
    assert_same_rows(
        merge.unmerged_table(warehouse, "reviews").read(),
        merge.unmerged_table(baseline_warehouse, "reviews").read(),
    )
