"""Tests comparing report queries on a small synthetic dataset with hand-calculated results."""

from datetime import date

import pytest

from platewise.queries.catalog import all_queries
from platewise.schemas import TABLES
from tests.samples import (
    make_details_response,
    make_listing,
    observation,
    make_response,
    review,
    search,
    strategies,
)
from tests.support import values, write_rows

JANUARY = 1_704_067_200
FEBRUARY = 1_706_745_600
APRIL = 1_711_929_600
DIVERSE_SOURCE_FIELDS = {"data_source": "places_diverse", "search_strategy": "Bars"}
BUSINESS_RUN = {"collector": "business"}

# Quality scores: Ana 67.5 + 20 = 87.5 (Premium), Bo 52.5 + 12.5 = 65 (Good), Cy 0 (Average),
# Di 61.5 (Good, listed twice).
INPUT_ROWS = {
    "raw_restaurants": [
        make_listing(
            "a",
            "Ana",
            4.5,
            user_ratings_total=300,
            price_level=1,
            latitude=45.761,
            longitude=-0.001,
        ),
        make_listing(
            "b",
            "Bo",
            3.5,
            user_ratings_total=100,
            price_level=1,
            latitude=45.769,
            longitude=-0.009,
        ),
        make_listing("c", "Cy", 0.0, price_level=1, latitude=45.765, longitude=-0.005),
        *[
            make_listing(
                None,
                "Di",
                4.1,
                "Nice",
                formatted_address="1 rue A",
                **DIVERSE_SOURCE_FIELDS,
            )
        ]
        * 2,
        make_listing(None, None, 4.1, "Nice", **DIVERSE_SOURCE_FIELDS),
        make_listing("e", None, 4.2, "Nice", **DIVERSE_SOURCE_FIELDS),
        make_listing(
            "f",
            None,
            None,
            "Nice",
            **{**DIVERSE_SOURCE_FIELDS, "search_strategy": "Cafes"},
        ),
    ],
    "raw_reviews": [
        review(5, "a", text="Amazing pizza, warm staff", time=JANUARY),
        review(4, "a", text="PIZZA with a badge, warm", time=FEBRUARY - 1),
        review(5, "b", text="warm " * 10, time=FEBRUARY),
        review(1, "b", text="Bad and warm beer", time=FEBRUARY),
        review(3, "stray", text=None, time=APRIL),
        review(6, "a", text="amazing pizza", time=APRIL),
    ],
    "restaurant_snapshots": [
        observation(1, 0, "d", name="Di", city="Nice", formatted_address="1 rue A")
    ],
    "raw_businesses": [
        {"id": "a", "name": "Ann", "rating": 4.0, "price": "€€"},
        {"id": "", "name": "No id"},
    ],
    "raw_business_reviews": [
        {"business_id": "a", "rating": rating} for rating in (5, 4, 4, 4, 2)
    ],
    "search_strategies": strategies(4, 2),
    "api_responses": [
        search("a/A b/B", token="t"),
        search("-/C", page=2),
        search("x/X", page=3),
        search("a/A d/D", query_idx=1),
        search("z/Z", query_idx=2, http_status=500),
        *[make_details_response("a", {"reviews": [{}, {}]})] * 2,
        search("a/A b/- c/C d/D e/E", collector="diverse"),
        search("a/A e/E", query_idx=1, collector="diverse"),
        make_response(
            "business_reviews",
            {"reviews": [{"id": "old"}]},
            request_id="x",
            **BUSINESS_RUN,
        ),
        make_response(
            "business_reviews",
            {"reviews": [{"id": "r"}, {"user": {"id": "u"}}]},
            request_id="x",
            **BUSINESS_RUN,
        ),
    ],
}

# Maps each query name to (filter condition, columns to compare, expected rows).
WORKED_EXAMPLES = {
    "city_tier_rollup": (
        "level <> 'city_tier' AND (level <> 'tier' OR restaurant_tier = 'Good')",
        "level city restaurants reviews avg_rating avg_positive_pct avg_quality_score",
        [
            ("all", None, 4, 4, 12.1 / 4, 37.5, 53.5),
            ("city", "Lyon", 3, 4, 8 / 3, 50, 152.5 / 3),
            ("city", "Nice", 1, 0, 4.1, 0, 61.5),
            ("tier", None, 2, 2, 3.8, 25, 63.25),
        ],
    ),
    "ratings_by_price_level": (
        "true",
        "city price_category restaurants rated avg_rating median_rating weighted_rating highly_rated",
        [
            ("Lyon", "Budget", 3, 2, 4, 4, 4.25, 1),
            ("Nice", "Not Specified", 2, 2, 4.1, 4.1, None, 0),
        ],
    ),
    "ratings_by_neighbourhood": (
        "true",
        "cell_lat cell_lng restaurants avg_rating avg_quality_score best_restaurant",
        [(4576, -1, 3, 4, 152.5 / 3, "Ana")],
    ),
    "filter_counts": (
        "rating_category IN ('All', 'Good') AND restaurant_tier = 'Good' AND min_rating_tenths IN (35, 41)",
        "rating_category min_rating_tenths shown total",
        [("All", 35, 2, 4), ("All", 41, 1, 4), ("Good", 35, 1, 4), ("Good", 41, 0, 4)],
    ),
    "sentiment_trend_monthly": (
        "true",
        "review_month reviews avg_rating positive_share negative_share previous_positive_share trailing_positive_share",
        [
            (date(2024, 1, 1), 2, 4.5, 1, 0, None, 1),
            (date(2024, 2, 1), 2, 3, 0.5, 0.5, 1, 0.75),
            (date(2024, 4, 1), 1, 3, 0, 0, None, 1 / 3),
        ],
    ),
    "review_length_analysis": (
        "true",
        "review_length_category sentiment_simple reviews avg_length max_length detailed_reviews share_of_sentiment",
        [
            ("Empty", "Neutral", 1, 0, 0, 0, 1),
            ("Short", "Negative", 1, 17, 17, 0, 1),
            ("Short", "Positive", 3, 33, 50, 1, 1),
        ],
    ),
    "keyword_sentiment": (
        "reviews > 0 OR keyword = 'meal'",
        "keyword keyword_group reviews positive_reviews negative_reviews avg_rating",
        [
            ("amazing", "positive", 1, 1, 0, 5),
            ("bad", "negative", 2, 1, 1, 2.5),
            ("meal", "food", 0, 0, 0, None),
        ],
    ),
    "restaurant_keywords": (
        "true",
        "place_id position word place_reviews all_reviews score",
        [
            ("a", 1, "pizza", 2, 2, 2),
            ("a", 2, "warm", 2, 4, 1),
            ("b", 1, "warm", 2, 4, 1),
        ],
    ),
    "two_source_mart": (
        "place_id = 'a' OR source = 'business'",
        "source price_category reviews_collected avg_review_rating quality_score restaurant_tier recommendation",
        [
            ("business", "Moderate", 5, 3.8, 85, "Excellent", "Highly Recommended"),
            ("places", "Budget", 2, 4.5, 87.5, "Premium", "Recommended"),
        ],
    ),
    "recover_missing_ids": (
        "true",
        "name listings candidates recovered_place_id outcome",
        [(None, 1, 0, None, "unknown"), ("Di", 2, 1, "d", "recovered")],
    ),
    "collection_funnel": (
        "true",
        "city responses rejected hits_landed hits_followed hits_kept with_details reviews",
        [("Lyon", 6, 1, 6, 5, 3, 1, 2)],
    ),
    "preview_hits": (
        "true",
        "query_idx preview_no name user_ratings_total accepted",
        [
            (0, 1, "A", 0, 4),
            (0, 2, "Unknown", 0, 4),
            (0, 3, "C", 0, 4),
            (1, 1, "E", 0, 1),
        ],
    ),
    "strategy_stats": (
        "true",
        "city search_strategy rated_restaurants avg_rating",
        [("Nice", "Bars", 4, 4.12), ("Nice", "Cafes", 0, None)],
    ),
    "top_restaurants_per_city": (
        "true",
        "city position restaurant_name quality_score",
        [
            ("Lyon", 1, "Ana", 87.5),
            ("Lyon", 2, "Bo", 65),
            ("Lyon", 3, "Cy", 0),
            ("Nice", 1, "Di", 61.5),
        ],
    ),
    "restaurant_rating_distribution": (
        "true",
        "city rating restaurants",
        [("Nice", 4.1, 3), ("Nice", 4.2, 1)],
    ),
    "business_review_hits": (
        "true",
        "request_id pos id user_id",
        [("x", 1, "r", None), ("x", 2, None, "u")],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, INPUT_ROWS.get(name, []))
    return str(folder)


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_query_matches_hand_calculated_results(spark, data_dir, name):
    condition, columns, expected = WORKED_EXAMPLES[name]
    actual = values(
        all_queries()[name](spark, data_dir).filter(condition), *columns.split()
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_adjusted_ratings_of_two_places_with_one_reviewer_each(spark, tmp_path):
    rows = [
        review(5, "a", author_url="x"),
        *[review(1, "b", author_url="y")] * 2,
        review(1, "a"),
    ]
    write_rows(tmp_path / "raw_reviews.parquet", "raw_reviews", rows)
    actual = values(
        all_queries()["reviewer_adjusted_ratings"](spark, str(tmp_path)),
        "reviewers",
        "adjusted_rating",
    )
    # The global mean is 3, leaving a 2-star residual. The place and author biases are each
    # (2 - other bias) / 6 in magnitude, which converges to 2/7.
    assert actual == [pytest.approx((1, 3 - 2 / 7)), pytest.approx((1, 3 + 2 / 7))]
