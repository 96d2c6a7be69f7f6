"""Streaming tests covering incremental input, mid-batch failures and restarts."""

import os
import random
import time
from contextlib import contextmanager
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from platewise.plans.build import MART_TABLE
from platewise.queries import sql
from platewise.schemas import RESPONSE_BODY_SCHEMAS
from platewise.sources.tables import stream_table
from platewise.sources.warehouse import Table, Warehouse
from platewise.streaming import invocations, responses, reviews, snapshots
from platewise.streaming.runner import await_all
from tests.samples import (
    NOW,
    EdgeCaseGenerator,
    invocation,
    make_listing,
    observation,
    review,
    make_snapshot_file,
)
from tests.support import assert_same_rows, run_sql, values, write_rows

# Maps each reference SQL statement name to the stream's (input table, start function, result reader).
STREAMS = {
    "run_metrics": (
        "function_invocations",
        invocations.track_run_metrics,
        invocations.run_metrics,
    ),
    "stream_error_bursts": (
        "function_invocations",
        invocations.track_errors,
        invocations.error_bursts,
    ),
    "stream_response_ingest": (
        "api_responses",
        responses.ingest_responses,
        responses.response_counts,
    ),
    "stream_hit_detail_pairs": (
        "api_responses",
        responses.pair_hits_with_details,
        lambda warehouse: warehouse.read("hit_detail_pairs"),
    ),
    "stream_unique_reviews": (
        "raw_reviews",
        reviews.pass_unique_reviews,
        lambda warehouse: warehouse.read("unique_reviews").select(
            *reviews.REVIEW_DEDUP_KEY
        ),
    ),
    "stream_scorecard": (
        "raw_reviews",
        reviews.track_scorecard,
        reviews.live_scorecard,
    ),
    "stream_weekly_sentiment": (
        "raw_reviews",
        reviews.track_weekly_sentiment,
        reviews.weekly_sentiment,
    ),
    "stream_rating_drops": (
        "restaurant_snapshots",
        snapshots.track_rating_drops,
        snapshots.rating_drops,
    ),
    "refresh_on_arrival": (
        "snapshot_files",
        partial(snapshots.refresh_on_arrival, now=NOW),
        lambda warehouse: warehouse.read(MART_TABLE),
    ),
}


class StreamHarness:
    """Adds files to an input table one at a time and runs a streaming query over them."""

    def __init__(self, spark, folder, table: str, start):
        self.data_dir = folder / "data"
        self.table = table
        self.start = start
        self.warehouse = Warehouse(spark, str(folder / "warehouse"), str(self.data_dir))
        self.files = 0

    def land(self, rows: list[dict]) -> None:
        """Write a late-arriving input file, with a modification time one month before the previous file's."""
        self.files += 1
        path = self.data_dir / f"{self.table}.parquet" / f"{self.files}.parquet"
        write_rows(path, self.table, rows)
        os.utime(path, (0, time.time() - self.files * 30 * 86_400))

    def catch_up(self, *rows: dict) -> None:
        if rows:
            self.land(list(rows))
        await_all(
            self.start(
                stream_table(self.warehouse.spark, str(self.data_dir), self.table),
                self.warehouse,
            )
        )


@contextmanager
def stopping_after_a_write(monkeypatch):
    """Fail a micro-batch after it writes to a table but before Spark commits the batch."""

    def inject_failure(write):
        def write_then_fail(*args):
            write(*args)
            raise RuntimeError("stopped by the test")

        return write_then_fail

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Table, "append", inject_failure(Table.append))
        patch.setattr(Table, "merge", inject_failure(Table.merge))
        yield


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    EdgeCaseGenerator(seed=2).write(folder)
    return folder


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql_across_restarts(
    spark, tmp_path, monkeypatch, odd_dir, name
):
    table, start, read_result = STREAMS[name]
    rows = pq.read_table(odd_dir / f"{table}.parquet").to_pylist()
    random.Random(0).shuffle(rows)
    harness = StreamHarness(spark, tmp_path, table, start)
    listings = pq.read_table(odd_dir / "raw_restaurants.parquet").to_pylist()
    write_rows(
        harness.data_dir / "raw_restaurants.parquet", "raw_restaurants", listings
    )

    harness.catch_up(*rows[0::3])
    assert_same_rows(
        read_result(harness.warehouse), run_sql(sql.statement(name), harness.data_dir)
    )

    with stopping_after_a_write(monkeypatch):
        harness.catch_up(*rows[1::3])
    harness.catch_up(*rows[2::3])
    assert_same_rows(
        read_result(harness.warehouse), run_sql(sql.statement(name), harness.data_dir)
    )


def test_each_response_is_stored_exactly_once_across_tables(spark, tmp_path, odd_dir):
    rows = pq.read_table(odd_dir / "api_responses.parquet").to_pylist()
    harness = StreamHarness(
        spark, tmp_path, "api_responses", responses.ingest_responses
    )
    harness.catch_up(*rows[:500])
    harness.catch_up(*rows)

    tables = [
        "quarantined_responses",
        *(f"accepted_{endpoint}" for endpoint in RESPONSE_BODY_SCHEMAS),
    ]
    stored_ids = [
        response_id
        for name in tables
        for response_id in values(harness.warehouse.read(name), "response_id")
    ]
    assert sorted(stored_ids) == sorted({row["response_id"] for row in rows})
    assert {"body", "reason"} <= set(
        harness.warehouse.read("quarantined_responses").columns
    )
    assert "results" in harness.warehouse.read("accepted_place_search").columns


def test_bulk_duplicates_are_dropped_before_the_state_store(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "raw_reviews", reviews.pass_unique_reviews)
    harness.land([review(text="again")] * 30_000 + [review(text="once")])
    query = harness.start(
        stream_table(spark, str(harness.data_dir), harness.table), harness.warehouse
    )
    await_all(query)

    assert values(harness.warehouse.read("unique_reviews"), "review_text") == [
        "again",
        "once",
    ]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_invalid_reviews_are_quarantined(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "raw_reviews", reviews.set_invalid_reviews_aside
    )
    harness.catch_up(*(review(rating) for rating in (None, 0, 1, 5, 6)))
    assert values(harness.warehouse.read("invalid_reviews"), "rating") == [None, 0, 6]


def test_late_error_merges_two_bursts(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "function_invocations", invocations.track_errors
    )
    harness.catch_up(invocation(1, 0), invocation(2, 600), invocation(3, 900.001))
    assert values(invocations.error_bursts(harness.warehouse), "errors") == [1, 1, 1]
    harness.catch_up(invocation(4, 300), invocation(1, 0))
    assert values(invocations.error_bursts(harness.warehouse), "errors") == [1, 3]


def test_late_snapshot_retracts_rating_drop(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "restaurant_snapshots", snapshots.track_rating_drops
    )
    harness.catch_up(observation(1, 0, rating=4.5), observation(2, 20, rating=4.0))
    assert values(
        snapshots.rating_drops(harness.warehouse), "previous_rating", "rating"
    ) == [(4.5, 4.0)]
    harness.catch_up(observation(3, 10, rating=4.25))
    assert snapshots.rating_drops(harness.warehouse).count() == 0


def test_only_higher_priority_file_replaces_loaded_file(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "snapshot_files", snapshots.refresh_on_arrival
    )
    mart = harness.warehouse.table(MART_TABLE)
    harness.catch_up(
        make_snapshot_file("restaurants_standard_2.csv", [make_listing(name="new")]),
        make_snapshot_file("reviews_standard_2.csv", [review()]),
    )
    harness.catch_up(
        make_snapshot_file(
            "restaurants_standard_1.csv", [make_listing(name="old")], day=-1
        )
    )
    assert (values(mart.read(), "restaurant_name"), mart.superseded()) == (["new"], [])

    harness.catch_up(
        make_snapshot_file(
            "restaurants_diverse_0.csv", [make_listing(name="diverse")], day=-9
        )
    )
    assert values(mart.read(), "restaurant_name", "reviews_collected") == [
        ("diverse", 1)
    ]
    assert values(harness.warehouse.read("raw_restaurants"), "name") == ["diverse"]
    assert harness.warehouse.read("check_report").count() == 36


def test_new_file_rewrites_raw_rows_for_its_city_only(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "snapshot_files", snapshots.refresh_on_arrival
    )
    harness.catch_up(
        *(
            make_snapshot_file("restaurants_standard_1.csv", [make_listing(city)], city)
            for city in ("Lyon", "Nice")
        ),
        *(
            make_snapshot_file("reviews_standard_1.csv", [review(5, city)], city)
            for city in ("Lyon", "Nice")
        ),
    )
    original_files = harness.warehouse.read("raw_reviews").inputFiles()
    harness.catch_up(make_snapshot_file("reviews_standard_2.csv", "", "Nice", day=1))

    assert values(harness.warehouse.read(MART_TABLE), "city", "reviews_collected") == [
        ("Lyon", 1),
        ("Nice", 0),
    ]
    assert set(original_files) <= set(
        harness.warehouse.read("raw_reviews").inputFiles()
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "function_invocations", invocations.track_run_metrics
    )
    harness.land([invocation(1, 0)])
    query = harness.start(
        stream_table(spark, str(harness.data_dir), harness.table),
        harness.warehouse,
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        harness.land([invocation(2, 1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(invocations.run_metrics(harness.warehouse), "invocations") == [2]
