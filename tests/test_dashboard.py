"""Tests for dashboard data sources, panels, filters and export."""

import csv

import pytest

from platewise.operators import listing as restaurant_list
from platewise.operators import mart, ranking, rating_reports
from platewise.operators.listing import Filters
from platewise.plans import dashboard, load
from platewise.plans.build import build_models
from tests.samples import NAN, make_listing, review
from tests.support import assert_same_rows, make_table, values


@pytest.fixture(scope="module")
def raw(spark):
    listings = [
        make_listing("a", "CAFÉ Nord", 4.2),
        make_listing("b", 'Café "Sud", 100%', 4.8),
        make_listing("NA", "Cafe Est", 4.1),
        make_listing("", "Café Ouest", None),
        make_listing("e", None, NAN),
    ]
    reviews = [review(5, "a"), review(4, "NA"), review(0, "a"), review(2, "b")]
    return make_table(spark, "raw_restaurants", listings), make_table(
        spark, "raw_reviews", reviews
    )


def test_all_panels_are_written_and_filters_apply_only_to_listing(raw, warehouse):
    warehouse.replace_all(raw_restaurants=raw[0], raw_reviews=raw[1])
    build_models(warehouse)

    kpi_df = dashboard.write_dashboard(
        warehouse, Filters(category="Very Good", min_rating=4.2)
    )

    assert tuple(kpi_df.first()) == (4, 3, 3.28, 50.0, 59.1)
    assert values(warehouse.read("dashboard_listing"), "restaurant") == ["CAFÉ Nord"]
    assert tuple(warehouse.read("dashboard_listing_counts").first()) == (1, 4)
    expected_counts = {
        "top_restaurants": 4,
        "rating_histogram": 20,
        "sentiment_distribution": 2,
        "star_distribution": 3,
    }
    assert {
        panel: warehouse.read(f"dashboard_{panel}").count() for panel in expected_counts
    } == expected_counts
    assert warehouse.read("dashboard_filter_options").count() == 6


def test_bootstrap_preserves_starter_values_and_dashboard_scores_raw_tables(
    raw, warehouse, tmp_path
):
    starter_dir = str(tmp_path / "starters")
    assert not load.bootstrap_from_starter_files(warehouse, starter_dir)
    load.write_starter_files(*raw, starter_dir)
    assert load.bootstrap_from_starter_files(warehouse, starter_dir)

    assert values(warehouse.read("raw_restaurants"), "place_id") == [
        "",
        "NA",
        "a",
        "b",
        "e",
    ]
    assert_same_rows(warehouse.read("raw_reviews"), raw[1])
    assert dashboard.load_dashboard(warehouse).source == "raw"
    assert tuple(dashboard.write_dashboard(warehouse).first()) == (
        5,
        4,
        4.37,
        30.0,
        76.3,
    )
    assert "dashboard_sentiment_distribution" not in warehouse.table_names()

    build_models(warehouse)
    assert dashboard.load_dashboard(warehouse).source == "mart"


def test_bootstrap_skips_populated_warehouse(raw, warehouse, tmp_path):
    load.write_starter_files(*raw, str(tmp_path / "starters"))
    warehouse.replace_all(raw_restaurants=raw[0].limit(1), raw_reviews=raw[1].limit(1))
    assert not load.bootstrap_from_starter_files(warehouse, str(tmp_path / "starters"))
    assert warehouse.read("raw_restaurants").count() == 1


def test_bootstrap_reruns_after_failure_between_table_writes(
    raw, warehouse, tmp_path, monkeypatch
):
    starter_dir = str(tmp_path / "starters")
    original_replace = warehouse.replace
    load.write_starter_files(*raw, starter_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            warehouse,
            "replace",
            lambda name, df: 1 / 0 if "reviews" in name else original_replace(name, df),
        )
        load.bootstrap_from_starter_files(warehouse, starter_dir)
    assert warehouse.table_names() == ["raw_restaurants"]

    assert load.bootstrap_from_starter_files(warehouse, starter_dir)
    assert dashboard.load_dashboard(warehouse).headline().first()[:2] == (5, 4)
    assert not load.bootstrap_from_starter_files(warehouse, starter_dir)


def test_falls_back_to_raw_tables_when_mart_and_staging_are_empty(raw, warehouse):
    warehouse.replace_all(
        raw_restaurants=raw[0].filter("name IS NULL"),
        raw_reviews=raw[1].filter("rating = 0"),
    )
    build_models(warehouse)
    assert tuple(dashboard.load_dashboard(warehouse).headline().first()) == (
        1,
        1,
        None,
        0.0,
        None,
    )


def test_missing_columns_and_their_filters_are_skipped(raw):
    listing_df = restaurant_list.restaurant_listing(
        raw[0], Filters(category="Good", tier="Premium")
    )
    assert listing_df.columns == ["city", "restaurant", "rating"]
    assert values(listing_df, "rating") == [4.1, 4.2, 4.8]
    assert restaurant_list.filter_options(raw[0]).count() == 0
    assert tuple(rating_reports.kpi_summary(*raw).first()) == (5, 4, 4.37, None, None)
    assert (
        rating_reports.kpi_summary(raw[0].drop("rating"), raw[1]).first().avg_rating
        == 0
    )


def test_export_has_header_and_is_sorted_by_score(raw, tmp_path):
    dashboard.export_listing(
        mart.build_scorecard(*raw), str(tmp_path / "report"), Filters(search="Café")
    )

    parts = sorted((tmp_path / "report").glob("part-*"))
    rows = [
        row
        for part in parts
        for row in csv.DictReader(part.read_text(encoding="utf-8").splitlines())
    ]
    assert list(rows[0]) == list(restaurant_list.COLUMN_LABELS.values())
    assert [row["Restaurant"] for row in rows] == [
        "CAFÉ Nord",
        'Café "Sud", 100%',
        "Café Ouest",
    ]


def test_ties_share_rank_even_for_out_of_range_ratings(spark, raw):
    ratings = [90.0, 9.0, 9.0, 4.001, 4.0, 4.0, -3.0, -30.0]
    listings_df = make_table(
        spark,
        "raw_restaurants",
        [make_listing(str(i), rating=rating) for i, rating in enumerate(ratings)],
    )
    ranked_df = ranking.rank_restaurants(mart.build_scorecard(listings_df, raw[1]))
    assert [rank for _, rank in values(ranked_df, "place_id", "overall_rank")] == [
        1,
        2,
        2,
        4,
        5,
        5,
        7,
        8,
    ]
