"""Tests for API response parsing and search hit selection. The malformed bodies are synthetic."""

import json
import random

import pytest

from platewise.operators import enrichment, flatten, selection
from platewise.sources import responses as landed
from tests.samples import make_details_response, make_response, search, strategies
from tests.support import make_table, values


@pytest.fixture
def table(spark):
    return lambda *rows: make_table(spark, "api_responses", rows)


def test_only_complete_json_objects_are_valid(table):
    valid_json = json.dumps(
        {
            "status": "OK",
            "results": [{"name": 'a"}', "geometry": {"location": {"lat": 1}}}],
            "x": {},
        }
    )
    invalid_bodies = [valid_json[:length] for length in range(len(valid_json))]
    invalid_bodies += [
        valid_json + suffix
        for suffix in (
            "x",
            "}",
            valid_json,
            ",",
            ',"x":1',
            f",{valid_json}",
            '],"x":[1',
        )
    ]
    invalid_bodies += [
        f"[{valid_json}]",
        valid_json.replace('"OK"', "'OK'"),
        valid_json.replace("1", "1,"),
        "null",
        "7",
        None,
    ]
    valid_bodies = [
        valid_json,
        f"\n {valid_json}\t",
        valid_json.replace("1", '"north"'),
    ]

    validated_df = landed.validate_responses(
        table(
            *(
                make_response("place_search", body)
                for body in invalid_bodies + valid_bodies
            )
        ),
        ["place_search"],
    )

    assert dict(validated_df.select("body", "reason").collect()) == {
        **dict.fromkeys(invalid_bodies, "unparseable"),
        **dict.fromkeys(valid_bodies),
    }


def test_type_mismatch_nulls_only_the_affected_field(table):
    hits = [
        {"place_id": "a", "rating": "high", "name": "A"},
        {"place_id": "b", "types": 3, "rating": 4},
    ]
    parsed_df = landed.parse_place_search(table(search(hits)))
    assert values(parsed_df, "pos", "place.place_id", "place.name", "place.rating") == [
        (1, "a", "A", None),
        (2, "b", None, 4.0),
    ]


def test_uses_latest_attempt_even_if_it_failed(table):
    successful_retry_rows = [search("old"), search("new")]
    failed_retry_rows = [
        search("lost", query_idx=1),
        search("never", query_idx=1, http_status=500),
    ]
    assert values(
        landed.parse_place_search(
            table(*successful_retry_rows, *successful_retry_rows, *failed_retry_rows)
        ),
        "place.place_id",
    ) == ["new"]


def test_rejected_responses_report_first_matching_reason(table):
    error_body = {"status": "DENIED", "error_message": "no key"}
    rows = [
        make_response("place_details", error_body, request_id="a", http_status=None),
        make_response("place_details", error_body, request_id="a"),
        make_response("business_reviews", error_body, request_id="a"),
        make_response("business_reviews", "<html>", request_id="b"),
    ]
    rejected_df = landed.get_rejected_responses(table(*rows, *rows))
    assert values(rejected_df, "reason", "api_status", "error_message", "retried") == [
        ("api_status", "DENIED", "no key", False),
        ("http_error", None, None, True),
        ("unparseable", None, None, False),
    ]
    assert "<html>" in values(rejected_df, "body")


def test_pagination_stops_at_failure_gap_missing_token_or_page_limit(table):
    def pages(query_idx, *page_numbers, **overrides):
        return [
            search("a", query_idx, page_number, **{"token": "t", **overrides})
            for page_number in page_numbers
        ]

    rows = pages(0, 1, 3) + pages(0, 2, http_status=503)
    rows += pages(1, 1, 2, 4)
    rows += pages(2, 1, token="") + pages(2, 2)
    rows += pages(3, 2, 3)
    rows += pages(4, *range(9))
    followed_pages = values(
        enrichment.get_followed_pages(table(*rows)), "query_idx", "page"
    )
    assert followed_pages == [
        (0, 1),
        (1, 1),
        (1, 2),
        (2, 1),
        *((4, page) for page in range(1, 7)),
    ]


def test_standard_hits_deduplicate_then_cap_then_drop_null_ids(table):
    responses_df = table(
        search("a a - b"),
        search("b - c", 1, token="t"),
        search("a d", 1, 2),
        search("d e f", 2),
    )
    hits_df = enrichment.get_standard_hits(
        enrichment.get_followed_pages(responses_df), cap=8
    )
    assert values(hits_df, "seq", "place.place_id") == list(
        zip([1, 2, 4, 5, 6, 7, 8], "aabcade")
    )


def sample_place_ids(spark, quotas, *searches: str) -> list:
    rows = [
        search(hits, query_idx, collector="diverse")
        for query_idx, hits in enumerate(searches)
    ]
    strategies_df = make_table(spark, "search_strategies", strategies(*quotas))
    sample_df = enrichment.get_diverse_hits(
        make_table(spark, "api_responses", rows), strategies_df
    )
    return [
        place_id
        for _, _, place_id in values(sample_df, "query_idx", "pos", "place.place_id")
    ]


def test_hit_over_quota_stays_eligible_for_later_strategies(spark):
    assert sample_place_ids(spark, [2, 2], "a/A b/B c/C", "a/Z x/B c/C d/D e/E") == [
        "a",
        "b",
        "c",
        "d",
    ]


def test_duplicates_within_a_strategy_count_toward_quota(spark):
    assert sample_place_ids(spark, [2], "a/A a/A b/B", "no/strategy") == ["a", "a"]


def test_null_ids_match_each_other_and_null_names_match_only_empty_names(spark):
    assert sample_place_ids(spark, [5, 5], "-/A a/-", "-/B b/-") == [None, "a", "b"]
    assert sample_place_ids(spark, [5, 5], "a/", "b/- c/C") == ["a", "c"]


def test_quota_sample_matches_sequential_reference_implementation(spark):
    rng, quotas = random.Random(5), [3, 1, 0, 4, 2]
    rows, expected = [], []
    for city in map(str, range(60)):
        selected_hits = []
        for query_idx, quota in enumerate(quotas):
            hits = [
                (
                    rng.choice([None, *"abcdefghijkl"]),
                    rng.choice([None, "", *"ABCDEFGHIJ"]),
                )
                for _ in range(6)
            ]
            rows.append(
                search(
                    [{"place_id": place_id, "name": name} for place_id, name in hits],
                    query_idx,
                    city=city,
                    collector="diverse",
                )
            )
            selected_positions = [
                pos
                for pos, (place_id, name) in enumerate(hits)
                if all(
                    place_id != seen_id and (name or "") != seen_name
                    for seen_id, seen_name in selected_hits
                )
            ][:quota]
            selected_hits += [hits[pos] for pos in selected_positions]
            expected += [(city, query_idx, pos + 1) for pos in selected_positions]
    rng.shuffle(rows)

    strategies_df = make_table(spark, "search_strategies", strategies(*quotas))
    sample_df = enrichment.get_diverse_hits(
        make_table(spark, "api_responses", rows), strategies_df
    )

    assert values(sample_df, "city", "query_idx", "pos") == sorted(expected)


def test_details_replace_whole_top_level_fields(table):
    hit = {
        "place_id": "a",
        "name": "Hit",
        "rating": 3.0,
        "geometry": {"location": {"lat": 1.0, "lng": 2.0}},
    }
    place_details = {
        "name": None,
        "rating": 4.5,
        "geometry": {"location": {"lat": 9.0}},
    }
    places_df = enrichment.standard_places(
        table(
            search([hit, {**hit, "place_id": "b"}]),
            make_details_response("a", place_details),
        )
    )
    assert values(
        flatten.flatten_places(places_df),
        "place_id",
        "name",
        "rating",
        "latitude",
        "longitude",
    ) == [
        ("a", "Hit", 4.5, 9.0, None),
        ("b", "Hit", 3.0, 1.0, 2.0),
    ]


def test_replace_with_details_preserves_id_unless_keep_id_is_false(table):
    responses_df = table(
        search("a/Hit b/Hit"),
        make_details_response("a", {"rating": 4.5}),
        make_details_response("b", None),
    )
    input_dfs = landed.parse_place_search(responses_df), landed.parse_place_details(
        responses_df
    )
    columns = ("place.place_id", "place.name", "place.rating")
    assert values(enrichment.replace_with_details(*input_dfs), *columns) == [
        ("a", None, 4.5)
    ]
    assert values(
        enrichment.replace_with_details(*input_dfs, keep_id=False), *columns
    ) == [(None, None, 4.5)]


def test_keeps_top_rated_businesses_with_ties_in_response_order(table):
    businesses = [
        {"id": "unrated"},
        {"id": "b", "rating": 4},
        {"id": "a", "rating": 4},
        {"id": "top", "rating": 5},
    ]
    responses_df = table(
        make_response(
            "business_search",
            {"businesses": businesses},
            query_idx=0,
            page=1,
            collector="business",
        )
    )
    assert values(
        enrichment.kept_businesses(responses_df, 3), "seq", "business.id"
    ) == [(1, "top"), (2, "b"), (3, "a")]
    with pytest.raises(ValueError):
        enrichment.kept_businesses(responses_df, selection.MAX_BUSINESS_LIMIT + 1)
