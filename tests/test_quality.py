"""Test that each data quality check detects injected violations and that pipeline runs handle failures."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from platewise.operators import quality, staging, suites
from platewise.operators.declared_checks import RAW_CHECKS, WAREHOUSE_CHECKS
from platewise.operators.suites import Check
from platewise.plans import build, load, refresh
from platewise.queries import checks
from platewise.sources import folders
from tests.samples import (
    NAN,
    NOW,
    make_details_response,
    make_listing,
    review,
    search,
    make_snapshot_file,
)
from tests.support import assert_same_rows, make_table, values, write_rows

EXPECTED_VIOLATIONS = [
    (Check("reviews", "not_null", "place_id"), 2),
    (Check("reviews", "unique", "place_id"), 2),
    (Check("reviews", "unique_combination", "place_id"), 3),
    (Check("reviews", "unique_combination", "place_id+text"), 2),
    (Check("reviews", "accepted_values", "rating", (1, 5)), 1),
    (Check("reviews", "relationship", "place_id", ("listings", "place_id")), 3),
    (Check("reviews", "integer_type", "time"), 0),
    (Check("listings", "between", "rating", (0, 5)), 2),
    (Check("listings", "integer_type", "rating"), 1),
    (Check("listings", "not_null", "name"), 0),
]
SUITE = [check for check, _ in EXPECTED_VIOLATIONS]


@pytest.fixture(scope="module")
def tables(spark):
    listings = [
        make_listing(rating=rating) for rating in (0.0, 5.0, None, 5.1, NAN)
    ] + [make_listing(None)]
    reviews = [
        review(7, None),
        review(7, None),
        review(None, text=""),
        review(1),
        *[review(5, "stray")] * 3,
    ]
    return {
        "listings": make_table(spark, "raw_restaurants", listings),
        "reviews": make_table(spark, "raw_reviews", reviews),
    }


def test_report_counts_injected_violations(tables):
    report = suites.quality_report(tables, SUITE)
    assert values(report, *report.columns) == sorted(
        (check.table, check.kind, check.column, count, "fail" if count else "pass")
        for check, count in EXPECTED_VIOLATIONS
    )


def test_input_file_with_wrong_column_type_fails_type_check(spark, tmp_path):
    mistyped = make_table(spark, "raw_restaurants", [make_listing()]).withColumn(
        "user_ratings_total", F.lit("many")
    )
    mistyped.write.parquet(str(tmp_path / "raw_restaurants.parquet"))
    for name in ("raw_reviews", "raw_businesses", "raw_business_reviews"):
        write_rows(tmp_path / f"{name}.parquet", name, [])
    failed_checks = checks.raw_quality_report(spark, str(tmp_path)).filter(
        "status = 'fail'"
    )
    assert values(failed_checks, "check_name", "column_name", "failures") == [
        ("integer_type", "user_ratings_total", 1)
    ]


def test_individual_checks_return_violations(tables):
    listings = tables["listings"]
    reviews = tables["reviews"]
    assert values(quality.check_not_null(reviews, "place_id"), "rating") == [7, 7]
    assert quality.check_between(listings, "rating", 0, 5).count() == 2
    assert values(quality.check_unique(reviews, "place_id"), "place_id", "n_rows") == [
        ("p", 2),
        ("stray", 3),
    ]
    assert values(
        quality.check_accepted_values(reviews, "rating", [1, 5]), "rating", "n_rows"
    ) == [(7, 2)]
    assert (
        values(
            quality.check_relationship(reviews, "place_id", listings, "place_id"),
            "place_id",
        )
        == ["stray"] * 3
    )


def test_stored_failures_match_report_and_are_partitioned_by_check(tables, warehouse):
    result = build.run_checks(warehouse, tables, SUITE)
    assert_same_rows(result.report, suites.quality_report(tables, SUITE))

    (partition_dir,) = Path(warehouse.root).glob(
        "tables/check_failures/*/check=reviews.not_null.place_id"
    )
    records = [
        json.loads(record)
        for record in values(warehouse.spark.read.parquet(str(partition_dir)), "record")
    ]
    assert [(record["place_id"], record["rating"]) for record in records] == [
        (None, 7),
        (None, 7),
    ]


def test_passing_run_clears_previous_failures(tables, warehouse):
    build.run_checks(warehouse, tables, SUITE[:1])
    clean_tables = {"reviews": tables["reviews"].dropna(subset=["place_id"])}
    result = build.run_checks(warehouse, clean_tables, SUITE[:1], "error")
    assert (result.failing, warehouse.read("check_failures").count()) == ([], 0)


def test_severity_error_raises_after_storing_report(tables, warehouse):
    with pytest.raises(build.ChecksFailed, match="reviews.not_null.place_id"):
        build.run_checks(warehouse, tables, SUITE[:1], "error", keep_failures=False)
    assert values(warehouse.read("check_report"), "status") == ["fail"]


def test_declared_suite_sizes_and_malformed_check_rejection():
    assert (len(set(WAREHOUSE_CHECKS)), len(set(RAW_CHECKS))) == (36, 16)
    for invalid_args in (
        ("t", "sorted", "c"),
        ("t", "between", "c", (1,)),
        ("t", "unique", "a+b"),
    ):
        with pytest.raises(ValueError):
            Check(*invalid_args)


def test_sanity_checks_report_inconsistent_labels_but_fail_only_on_empty_mart(tables):
    mislabelled = staging.stg_reviews(tables["reviews"]).withColumn(
        "sentiment_simple", F.lit("Negative")
    )
    assert tuple(quality.sanity_checks(tables["listings"], mislabelled).first()) == (
        6,
        4,
        3,
        "success",
    )
    assert (
        quality.sanity_checks(tables["listings"].limit(0), mislabelled).first().status
        == "failed"
    )


def collect_steps(status_df) -> list:
    return [
        row[1:]
        for row in values(
            status_df, "step_no", "step", "status", "amount", "overall_status"
        )
    ]


def test_gated_refresh_reaches_sanity_step_on_valid_data(spark, warehouse):
    raw = make_table(spark, "raw_restaurants", [make_listing()]), make_table(
        spark, "raw_reviews", [review()]
    )
    assert collect_steps(refresh.gated_refresh(*raw, warehouse).rows()) == [
        ("load", "success", 2, "SUCCESS"),
        ("build", "success", 1, "SUCCESS"),
        ("test", "success", 0, "SUCCESS"),
        ("sanity", "success", 0, "SUCCESS"),
    ]


def test_rebuild_warns_on_failed_checks_and_aborts_on_failed_load(spark, warehouse):
    archive = [
        make_snapshot_file("restaurants_standard_1.csv", [make_listing()]),
        make_snapshot_file("reviews_standard_1.csv", [review(place_id="stray")]),
    ]
    files = folders.unpack_files(
        make_table(spark, "snapshot_files", archive), warehouse.folder("files")
    )
    assert collect_steps(refresh.rebuild_warehouse(files, warehouse, NOW).rows())[
        -1
    ] == ("test", "warning", 1, "SUCCESS")

    with pytest.raises(load.NothingToLoad):
        refresh.rebuild_warehouse(files.limit(1), warehouse, NOW)
    assert warehouse.read(build.MART_TABLE).count() == 1
    assert collect_steps(
        warehouse.read("run_status").filter("overall_status = 'FAILED'")
    ) == [
        ("load", "failed", None, "FAILED"),
        ("build", "skipped", None, "FAILED"),
        ("test", "skipped", None, "FAILED"),
    ]


def test_daily_refresh_can_be_retried_after_failure(spark, warehouse, monkeypatch):
    rows = [
        search("a/A b/B c/- d/None"),
        make_details_response("a", {"reviews": [{"rating": 5}]}),
    ]
    responses = make_table(spark, "api_responses", rows)
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            build,
            "mart_top_restaurants",
            lambda listings, _: listings.select("no such column"),
        )
        refresh.daily_refresh(responses, warehouse, NOW)
    assert not warehouse.table(build.MART_TABLE).exists()

    run = refresh.daily_refresh(responses, warehouse, NOW)

    assert values(
        warehouse.read(build.MART_TABLE), "place_id", "reviews_collected"
    ) == [("a", 1), ("b", 0)]
    assert ("collect", "success", 4, "FAILED") in collect_steps(
        warehouse.read("run_status")
    )
    assert collect_steps(run.rows()) == [
        ("collect", "success", 0, "SUCCESS"),
        ("load", "success", 5, "SUCCESS"),
        ("build", "success", 2, "SUCCESS"),
        ("test", "success", 0, "SUCCESS"),
        ("freshness", "warning", 1, "SUCCESS"),
    ]
    assert min(values(run.rows(), "duration_seconds")) > 0
