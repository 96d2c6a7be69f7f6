"""Tests for the CLI, run in the shared Spark session."""

import json

import pytest

from platewise.cli import main
from platewise.plans.build import MART_TABLE
from platewise.plans.merge import merge_observations
from tests.samples import observation, strategies
from tests.support import make_table, values


@pytest.fixture
def run(warehouse, sample_data):
    path_args = [
        "--warehouse",
        warehouse.root,
        "--data-dir",
        str(sample_data / "sf0.001"),
    ]
    return lambda *args: main([*map(str, args), *path_args])


def test_collect_load_build_and_query(spark, run, warehouse, tmp_path):
    assert (
        run("collect-standard", "--cap", 5, "--destination", tmp_path / "bucket") == 0
    )
    assert run("load", "--files", tmp_path / "bucket" / "places-data", "--by-run") == 0
    assert run("build", "--profile", "strict") == 0
    statement = f"SELECT city FROM {MART_TABLE}_strict"
    assert (
        run("sql", statement, "--profile", "strict", "--output", tmp_path / "answer")
        == 0
    )
    assert 1 <= spark.read.parquet(str(tmp_path / "answer")).count() <= 5


def test_strategies_and_limits_are_configurable(run, warehouse, tmp_path):
    (tmp_path / "strategies.json").write_text(json.dumps(strategies(2)))
    assert run("collect-diverse", "--strategies", tmp_path / "strategies.json") == 0
    assert set(values(warehouse.read("diverse_collected"), "search_strategy")) == {
        "Strategy 0"
    }
    assert run("collect-businesses", "--keep", 3) == 0
    assert values(warehouse.read("business_collected"), "seq") == [1, 2, 3]
    assert run("collect-businesses", "--keep", 51) == 1


def test_exit_code_reflects_blocking_check_failures(run, tmp_path):
    assert run("gated") == 1
    assert run("check", "--severity", "warn") == 0
    assert run("check", "--suite", "raw") == 1
    (tmp_path / "suite.json").write_text(
        json.dumps([{"table": MART_TABLE, "kind": "not_null", "column": "city"}])
    )
    assert run("check", "--suite", tmp_path / "suite.json") == 0


@pytest.mark.parametrize("command", ["load", "rebuild"])
def test_command_fails_on_empty_input_directory(run, tmp_path, command):
    (tmp_path / "empty").mkdir()
    assert run(command, "--files", tmp_path / "empty") == 1


@pytest.mark.parametrize(
    ("words", "table"),
    [
        ("daily", MART_TABLE),
        ("outstanding", "outstanding_requests"),
        ("venues", "venue_scorecard"),
        ("rebuild", MART_TABLE),
        ("backfill", "review_history"),
        ("export-bundles", "bundle_summary"),
        ("merge restaurants --batches 2", "current_restaurants"),
        ("merge reviews", "current_reviews"),
        ("dashboard --tier Good", "dashboard_listing"),
        ("stream unique-reviews", "unique_reviews"),
        ("train segments", "segment_profiles"),
    ],
)
def test_command_populates_output_table(run, warehouse, words, table):
    assert run(*words.split()) == 0
    assert warehouse.read(table).count() > 0


def test_collect_skips_runs_outside_city_or_date_range(run, warehouse):
    assert run("collect", "--collectors", "business", "--city", "Nowhere") == 0
    assert run("collect", "--collectors", "business", "--until", "2024-01-01") == 0
    assert warehouse.read("collected_runs").isEmpty()
    assert run("collect", "--collectors", "business", "--since", "2024-01-01") == 0
    assert set(values(warehouse.read("collected_runs"), "collector")) == {"business"}


def test_sql_can_query_incrementally_merged_table(spark, run, warehouse, tmp_path):
    for batch_id in (1, 2):
        merge_observations(
            make_table(
                spark, "restaurant_snapshots", [observation(batch_id, day=batch_id)]
            ),
            warehouse,
        )
    assert (
        run("sql", "SELECT * FROM current_restaurants", "--output", tmp_path / "answer")
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "answer")), "observation_id") == [2]
    assert main(["tables", "--warehouse", warehouse.root]) == 0


def test_export_and_publish_write_csv_files(run, tmp_path):
    assert run("export-listing", tmp_path / "report", "--search", "café") == 0
    assert (
        run(
            "publish",
            "restaurants",
            "--destination",
            tmp_path / "bucket",
            "--now",
            "2024-07-01",
        )
        == 0
    )
    assert list(tmp_path.glob("report/part-*.csv"))
    assert list(
        tmp_path.glob(
            "bucket/places-data/*/file=restaurants_standard_20240701_000000.csv/part-*.csv"
        )
    )


def test_named_query_prints_results(spark, sample_data, capsys):
    assert (
        main(
            [
                "query",
                "sentiment_distribution",
                "--data-dir",
                str(sample_data / "sf0.001"),
            ]
        )
        == 0
    )
    assert "Positive" in capsys.readouterr().out
