"""Tests for the output of the collection jobs."""

import csv
import json
from datetime import timedelta
from pathlib import Path

import pytest

from platewise.plans import collect
from platewise.schemas import SNAPSHOT_LAYOUTS
from tests.samples import (
    NOW,
    RUN_TIME,
    make_details_response,
    make_response,
    review,
    search,
    strategies,
)
from tests.support import make_table, values

PLACE_WITH_REVIEWS = {
    "name": "Crêperie 🥞",
    "rating": 4.5,
    "reviews": [{"rating": 5, "text": 'a "b",\nc'}, {}],
}


def list_part_files(root: str | Path) -> dict[str, list[Path]]:
    """Return the part files of each Spark output under `root`, keyed by `city/file_name`."""
    return {
        f"{file.parent.name.removeprefix('folder=')}/{file.name.removeprefix('file=')}": sorted(
            file.glob("part-*")
        )
        for file in Path(root).glob("folder=*/file=*")
    }


def read_csv_outputs(root: str | Path) -> dict[str, list[dict]]:
    def read_records(part: Path) -> list[dict]:
        with part.open(encoding="utf-8", newline="") as csv_file:
            return list(csv.DictReader(csv_file))

    return {
        name: [row for part in parts for row in read_records(part)]
        for name, parts in list_part_files(root).items()
    }


@pytest.fixture(scope="module")
def responses(spark):
    business_fields = {"collector": "business", "country": "Belgique"}
    rows = [
        search("b/Bar a/A"),
        make_details_response("a", PLACE_WITH_REVIEWS),
        search("c/C", snapshot_ts=RUN_TIME + timedelta(days=1)),
        search("", city="Nice"),
        search("d/D", city="Pau", http_status=500),
        search("a/A b/B", collector="diverse"),
        make_details_response("a", PLACE_WITH_REVIEWS, collector="diverse"),
        make_response(
            "business_search",
            {"businesses": [{}, {"id": "x", **PLACE_WITH_REVIEWS}]},
            query_idx=0,
            page=1,
            **business_fields,
        ),
        make_response(
            "business_reviews",
            {"reviews": [{"id": "r", "user": {"name": "Bo"}}]},
            request_id="x",
            **business_fields,
        ),
        make_response(
            "business_reviews",
            {"reviews": [{"id": "stray"}]},
            request_id="y",
            **business_fields,
        ),
    ]
    return make_table(spark, "api_responses", rows)


def test_standard_collection_writes_snapshots_once_per_non_empty_run(
    responses, warehouse
):
    collect.collect_standard(responses, warehouse)
    outputs = read_csv_outputs(collect.collect_standard(responses, warehouse).folder)

    assert sorted(outputs) == [
        "Lyon/restaurants_standard_20240310_023000.csv",
        "Lyon/restaurants_standard_20240311_023000.csv",
        "Lyon/reviews_standard_20240310_023000.csv",
    ]
    restaurants, _, reviews = (outputs[name] for name in sorted(outputs))
    assert list(restaurants[0]) == SNAPSHOT_LAYOUTS["restaurants", "standard"]
    assert [(row["name"], row["collected_at"]) for row in restaurants] == [
        ("Bar", "2024-03-10T02:30:00"),
        ("Crêperie 🥞", "2024-03-10T02:30:00"),
    ]
    assert [(row["rating"], row["text"]) for row in reviews] == [
        ("5", 'a "b",\nc'),
        ("0", ""),
    ]
    assert values(warehouse.read("standard_rejected_responses"), "city", "reason") == [
        ("Pau", "http_error")
    ]


def test_rerun_overwrites_only_reprocessed_runs(responses, warehouse):
    collect.collect_standard(responses, warehouse)
    first_run_df = responses.filter("day(snapshot_ts) = 10")
    outputs = read_csv_outputs(
        collect.collect_standard(first_run_df, warehouse, cap=1).folder
    )
    assert [
        len(rows) for name, rows in sorted(outputs.items()) if "restaurants" in name
    ] == [1, 1]


def test_snapshots_are_published_only_when_destination_is_set(
    responses, warehouse, tmp_path
):
    collect.collect_businesses(responses, warehouse)
    assert [path.name for path in tmp_path.iterdir()] == ["warehouse"]

    collection = collect.collect_businesses(
        responses, warehouse, destination=(tmp_path / "bucket").as_uri()
    )
    published = read_csv_outputs(tmp_path / "bucket" / collect.BUSINESS_PREFIX)
    assert published == read_csv_outputs(collection.folder)
    assert [row["id"] for row in published["Lyon/restaurants_20240310_023000.csv"]] == [
        "x",
        "",
    ]
    assert [
        row["user_name"] for row in published["Lyon/reviews_20240310_023000.csv"]
    ] == ["Bo"]


def test_diverse_collection_writes_tagged_snapshots_and_diversity_report(
    spark, responses, warehouse
):
    collection = collect.collect_diverse(
        responses, make_table(spark, "search_strategies", strategies(5)), warehouse
    )

    (restaurant,) = read_csv_outputs(collection.folder)[
        "Lyon/restaurants_diverse_20240310_023000.csv"
    ]
    assert list(restaurant) == SNAPSHOT_LAYOUTS["restaurants", "diverse"]
    assert (restaurant["place_id"], restaurant["search_strategy"]) == (
        "a",
        "Strategy 0",
    )
    assert values(
        warehouse.read("run_diversity"),
        "snapshot_ts",
        "section",
        "rating",
        "avg_rating",
        "strategies",
    ) == [
        (RUN_TIME, "rating", 4.5, None, None),
        (RUN_TIME, "strategy", None, 4.5, None),
        (RUN_TIME, "summary", None, 4.5, 1),
    ]


def test_json_bundles_are_nested_ordered_and_unescaped(responses, warehouse, tmp_path):
    summary_df = collect.export_json_bundles(
        responses, warehouse, str(tmp_path / "bucket")
    )
    assert values(
        summary_df,
        "collector",
        "total_restaurants",
        "total_reviews",
        "restaurant_names",
    ) == [
        ("business", 2, 1, "Crêperie 🥞|"),
        ("standard", 1, 0, "C"),
        ("standard", 2, 2, "Bar|Crêperie 🥞"),
    ]

    def read_bundle(prefix: str) -> dict:
        (part,) = list_part_files(tmp_path / "bucket" / prefix)[
            "Lyon/data_complete_20240310_023000.json"
        ]
        assert "Crêperie 🥞" in part.read_text(encoding="utf-8")
        return json.loads(part.read_text(encoding="utf-8"))

    places = read_bundle(collect.PLACES_PREFIX)
    businesses = read_bundle(collect.BUSINESS_PREFIX)
    assert places["metadata"]["country"] == "France"
    assert places["restaurants"][1] == {"place_id": "a", **PLACE_WITH_REVIEWS}
    assert businesses["reviews"] == [
        {
            "id": "r",
            "user": {"name": "Bo"},
            "business_id": "x",
            "business_name": "Crêperie 🥞",
        }
    ]


def test_republishing_same_timestamp_overwrites_snapshot(spark, tmp_path):
    def publish(text: str, snapshot_ts, destination):
        reviews_df = make_table(spark, "raw_reviews", [review(text=text)])
        return collect.publish_snapshot(reviews_df, "reviews", snapshot_ts, destination)

    assert publish("unsent", NOW, None) is None
    publish("earlier", RUN_TIME, str(tmp_path))
    publish("draft", NOW, str(tmp_path))
    outputs = read_csv_outputs(publish("final", NOW, str(tmp_path)))
    assert {name: [row["text"] for row in rows] for name, rows in outputs.items()} == {
        "Lyon/reviews_standard_20240310_023000.csv": ["earlier"],
        "Lyon/reviews_standard_20240701_000000.csv": ["final"],
    }
