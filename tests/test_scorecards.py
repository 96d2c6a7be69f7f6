"""Test staging, the mart and the fallback scorer against hand-calculated results."""

import pytest

from platewise.operators import mart, staging
from platewise.operators.fallback import fallback_scorecard
from platewise.plans.build import MART_TABLE, build_models
from tests.samples import make_listing, review
from tests.support import assert_same_rows, make_table, values

METRIC_COLUMNS = (
    "reviews_collected",
    "positive_sentiment_pct",
    "quality_score",
    "restaurant_tier",
    "recommendation",
)


@pytest.fixture(scope="module")
def raw(spark):
    ratings_by_name = {
        "bonus": (4.6, [5, 5, 4, 4, 3]),
        "threshold": (4.0, [5, 4, 4, 1]),
        "unreviewed": (4.9, []),
        "unrated": (None, [0, 6, None, 5]),
        "twice": (4.0, [5, 4, 1]),
        "tie": (4.0, [5, 1, 1, 1]),
        "half known": (3.0, []),
    }
    listings = [
        make_listing(name, name, rating)
        for name, (rating, _) in ratings_by_name.items()
    ]
    listings += [
        make_listing("twice", "twice"),
        make_listing(None, "by name", 3.5),
        make_listing("nameless", None),
    ]
    reviews = [
        review(rating, name, name)
        for name, (_, ratings) in ratings_by_name.items()
        for rating in ratings
    ]
    reviews += [review(rating, None, "by name") for rating in (5, 4, 2)]
    reviews += [
        review(5, None, "half known", "Nice"),
        review(1, None, "by name", "Nice"),
    ]
    reviews += [review(1, "by name", "by name"), review(3, "nameless")]
    return make_table(spark, "raw_restaurants", listings), make_table(
        spark, "raw_reviews", reviews
    )


def test_mart_computes_expected_metrics(raw):
    assert values(
        mart.build_scorecard(*raw),
        "restaurant_name",
        "avg_review_rating",
        *METRIC_COLUMNS,
    ) == [
        ("bonus", 4.2, 5, 80.0, 94.0, "Premium", "Highly Recommended"),
        ("by name", 3.67, 3, 66.7, 69.2, "Very Good", "Recommended"),
        ("half known", None, 0, 0.0, 45.0, "Good", "Average"),
        ("threshold", 3.5, 4, 75.0, 78.8, "Excellent", "Highly Recommended"),
        ("tie", 2.0, 4, 25.0, 66.3, "Good", "Average"),
        ("twice", 3.33, 6, 66.7, 81.7, "Very Good", "Recommended"),
        ("unrated", 5.0, 1, 100.0, 20.0, "Average", "Not Recommended"),
        ("unreviewed", None, 0, 0.0, 73.5, "Good", "Average"),
    ]


def test_mart_does_not_depend_on_partitioning(raw):
    assert_same_rows(
        mart.build_scorecard(*(df.repartition(7) for df in raw)),
        mart.build_scorecard(*raw),
    )


def test_fallback_differs_on_invalid_ratings_duplicates_and_rounding_ties(raw):
    scored = fallback_scorecard(*raw).filter("name IN ('unrated', 'twice', 'tie')")
    assert values(scored, "name", *METRIC_COLUMNS[:3]) == [
        ("tie", 4, 25.0, 66.2),
        ("twice", 3, 66.7, 76.7),
        ("twice", 3, 66.7, 76.7),
        ("unrated", 3, 66.7, None),
    ]


def test_fallback_joins_on_name_if_either_input_lacks_place_id(raw):
    listings, reviews = raw
    by_name = fallback_scorecard(listings, reviews, by_name=True)
    assert values(by_name.filter("name = 'by name'"), "reviews_collected") == [4]
    assert_same_rows(fallback_scorecard(listings, reviews.drop("place_id")), by_name)
    assert_same_rows(
        fallback_scorecard(listings.drop("place_id"), reviews), by_name.drop("place_id")
    )


def test_fallback_is_noop_if_already_scored_or_join_keys_are_missing(raw):
    listings, reviews = raw
    scored = mart.build_scorecard(*raw)
    without_join_keys = listings.drop("place_id", "name")
    assert fallback_scorecard(scored, reviews) is scored
    assert fallback_scorecard(without_join_keys, reviews) is without_join_keys


def test_unused_reviews_report_exclusion_reason(raw):
    assert values(mart.unused_reviews(*raw), "reason", "place_id") == [
        *[("invalid_rating", "unrated")] * 3,
        ("nameless_listing", "nameless"),
        *[("no_name_match", None)] * 2,
        ("unknown_id", "by name"),
    ]


def test_staging_profiles_differ_in_ids_details_and_language(spark):
    contact = {
        "formatted_phone_number": "1",
        "website": "w",
        "opening_hours": "['Monday']",
    }
    listings = make_table(
        spark,
        "raw_restaurants",
        [
            make_listing(types="bar, restaurant", primary_type="bar", **contact),
            make_listing(None),
        ],
    )
    columns = (
        "place_id",
        "formatted_phone_number",
        "website",
        "business_category",
        "has_opening_hours",
    )
    assert values(staging.stg_restaurants(listings), *columns) == [
        (None, None, None, "Other", False),
        ("p", None, None, "Restaurant", False),
    ]
    assert values(staging.stg_restaurants(listings, staging.STRICT), *columns) == [
        ("p", "1", "w", "Bar", True)
    ]

    french_review = review(relative_time_description="il y a une semaine")
    reviews = make_table(spark, "raw_reviews", [french_review, review(place_id=None)])
    assert values(staging.stg_reviews(reviews), "review_age_category") == ["Old", "Old"]
    assert values(
        staging.stg_reviews(reviews, staging.STRICT), "review_age_category"
    ) == ["This Week"]


def test_build_overwrites_mart_and_registers_views(spark, warehouse, raw):
    warehouse.replace_all(raw_restaurants=raw[0], raw_reviews=raw[1])
    build_models(warehouse)
    build_models(warehouse, staging.STRICT)
    views = (
        "stg_restaurants",
        "stg_restaurants_strict",
        "stg_reviews",
        MART_TABLE,
        f"{MART_TABLE}_strict",
    )
    assert [spark.sql(f"SELECT count(*) FROM {view}").first()[0] for view in views] == [
        9,
        8,
        24,
        8,
        7,
    ]

    warehouse.replace("raw_restaurants", raw[0].filter("name = 'tie'"))
    build_models(warehouse)
    assert values(warehouse.read(MART_TABLE), "restaurant_name") == ["tie"]
