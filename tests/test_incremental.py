"""Tests that incremental collection and refresh process only changed data and match the result of a full run."""

from datetime import timedelta
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from platewise.operators.work_list import outstanding_requests
from platewise.plans import incremental, refresh
from platewise.plans.build import MART_TABLE
from platewise.plans.collect import PLACES_PREFIX, CollectionResult
from platewise.sources.tables import read_table
from platewise.sources.warehouse import Table
from tests.samples import NOW, RUN_TIME, make_details_response, search, strategies
from tests.support import make_table, get_executed_plan, values, write_rows
from tests.test_collect import read_csv_outputs, list_part_files

PLACE_WITH_REVIEWS = {"reviews": [{"rating": 5}]}


@pytest.fixture
def landed(spark):
    return lambda *rows: make_table(spark, "api_responses", rows)


def test_only_changed_runs_are_reprocessed(landed, warehouse):
    def collect_runs(responses_df, cap=60):
        return values(
            incremental.collect_new_runs(
                responses_df, [incremental.standard(cap)], warehouse
            ),
            "city",
        )

    late_response = make_details_response("a", PLACE_WITH_REVIEWS)
    rows = [
        search("a/A b/B"),
        search("c/C", city="Nice"),
        make_details_response("c", None, city="Nice", http_status=500),
    ]
    assert collect_runs(landed(*rows)) == ["Lyon", "Nice"]
    parts_before = list_part_files(warehouse.folder(PLACES_PREFIX))

    assert collect_runs(landed(*rows, *rows)) == []
    # Null out the unchanged run's response bodies so the test fails if they are parsed again.
    corrupted_df = landed(*rows, late_response).withColumn(
        "body", F.when(F.col("city") == "Lyon", F.col("body"))
    )
    assert collect_runs(corrupted_df) == ["Lyon"]
    parts_after = list_part_files(warehouse.folder(PLACES_PREFIX))
    assert [
        name.split("/")[0]
        for name in parts_after
        if parts_after[name] == parts_before.get(name)
    ] == ["Nice"]
    run_stats = values(
        warehouse.read(incremental.COLLECTED_RUNS_TABLE),
        "city",
        "responses",
        "rejected",
        "restaurants",
        "reviews",
    )
    assert run_stats == [("Lyon", 2, 0, 2, 1), ("Nice", 2, 1, 1, 0)]

    assert collect_runs(landed(*rows, late_response), cap=1) == ["Lyon", "Nice"]
    assert values(warehouse.read(incremental.REJECTS_TABLE), "reason") == ["http_error"]


def test_stale_rows_from_interrupted_collection_are_removed(
    landed, warehouse, monkeypatch, tmp_path
):
    def collect_runs(*rows):
        return incremental.collect_new_runs(
            landed(*rows), [incremental.standard()], warehouse, f"{tmp_path}/bucket"
        )

    rows = [
        search("a/A", city="a/b: 50%"),
        make_details_response("a", PLACE_WITH_REVIEWS, city="a/b: 50%"),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "upsert", lambda *_: 1 / 0)
        collect_runs(*rows)

    assert values(
        collect_runs(*rows, search("a/A", city="a/b: 50%", http_status=500)), "status"
    ) == ["empty"]
    for root in (warehouse.folder(PLACES_PREFIX), tmp_path / "bucket" / PLACES_PREFIX):
        assert list(read_csv_outputs(root).values()) == [[], []]


def test_each_catch_up_batch_scans_backlog_once(
    spark, warehouse, monkeypatch, tmp_path
):
    timestamps = [None, *(RUN_TIME + timedelta(days=day) for day in range(4))]
    rows = [
        search("a/A", query_idx=index, received_at=ts)
        for index, ts in enumerate(timestamps)
    ]
    write_rows(tmp_path / "api_responses.parquet", "api_responses", rows)
    cumulative_batches = []
    monkeypatch.setattr(
        incremental,
        "collect_new_runs",
        lambda batch_df, *_: cumulative_batches.append(batch_df),
    )
    monkeypatch.setattr(warehouse, "read", lambda _: None)

    incremental.catch_up(
        read_table(spark, str(tmp_path), "api_responses"), [], warehouse, batches=3
    )

    assert [values(batch_df, "query_idx") for batch_df in cumulative_batches] == [
        [0, 1],
        [0, 1, 2],
        [0, 1, 2, 3, 4],
    ]
    assert [
        get_executed_plan(batch_df).count("FileScan") for batch_df in cumulative_batches
    ] == [1, 1, 1]


def test_snapshots_under_same_root_are_created_and_overwritten_concurrently(
    landed, warehouse, monkeypatch
):
    barrier = Barrier(2, timeout=10)
    original_write = CollectionResult.write

    def write_after_barrier(*args):
        barrier.wait()
        original_write(*args)

    def collect_snapshot_place_ids(*rows):
        incremental.collect_new_runs(landed(*rows), [incremental.standard()], warehouse)
        outputs = read_csv_outputs(warehouse.folder(PLACES_PREFIX))
        return [[row["place_id"] for row in outputs[name]] for name in sorted(outputs)]

    monkeypatch.setattr(CollectionResult, "write", write_after_barrier)
    rows = [search("a/A b/B"), make_details_response("a", PLACE_WITH_REVIEWS)]
    assert collect_snapshot_place_ids(*rows) == [["a", "b"], ["a"]]
    assert collect_snapshot_place_ids(
        *rows, search("b/B c/C"), make_details_response("c", PLACE_WITH_REVIEWS)
    ) == [["b", "c"], ["c"]]


def test_daily_refresh_drops_retracted_rows_and_uses_run_timestamp_for_freshness(
    landed, warehouse
):
    recent_run = {"city": "Nice", "snapshot_ts": NOW - timedelta(hours=23)}
    rows = [
        search("a/A"),
        make_details_response("a", PLACE_WITH_REVIEWS),
        search("o/Old", city="Nice"),
        search("n/New", **recent_run),
    ]
    refresh.daily_refresh(
        landed(*rows, search("", city="Pau", snapshot_ts=NOW)), warehouse, NOW
    )
    assert values(warehouse.read(MART_TABLE), "place_id", "reviews_collected") == [
        ("a", 1),
        ("n", 0),
    ]
    assert values(warehouse.read("freshness").filter("status = 'warning'"), "city") == [
        "Lyon",
        "Pau",
    ]

    failed_retries = [
        make_details_response("a", None, http_status=500),
        search("n/New", http_status=500, **recent_run),
    ]
    refresh.daily_refresh(landed(*rows, *failed_retries), warehouse, NOW)
    assert values(warehouse.read(MART_TABLE), "place_id", "reviews_collected") == [
        ("a", 0),
        ("o", 0),
    ]
    assert values(warehouse.read("freshness"), "newest_modified_at") == [
        None,
        RUN_TIME,
        RUN_TIME,
    ]


def test_outstanding_requests_stop_at_run_cap(spark, landed):
    rows = [
        search("a/A", token="t1"),
        search("-/B c/C", query_idx=2, token="t2"),
        make_details_response("a", {}),
    ]
    rows += [
        make_details_response("a", None, http_status=500),
        make_details_response("a", None, http_status=None),
    ]
    outstanding_df = outstanding_requests(
        landed(*rows), make_table(spark, "search_strategies", strategies(1)), cap=2
    )
    assert values(
        outstanding_df,
        "query_idx",
        "page",
        "request_id",
        "page_token",
        "reason",
        "attempts",
        "exhausted",
    ) == [
        (None, None, "a", None, "http_error", 3, True),
        (0, 2, None, "t1", "missing", 0, False),
        (1, 1, None, None, "missing", 0, False),
    ]
