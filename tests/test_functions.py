"""Boundary-value tests for column expressions."""

import random
from datetime import UTC, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.functions import geo, labels, language, numeric, scoring, text, times
from platewise.sources.tables import create_settings_table


@pytest.fixture
def evaluate(spark):
    """Evaluate a column function on each input, given as a single value or a tuple with one value per type."""

    def apply_rule(rule, types: str, inputs) -> list:
        data_types = types.split()
        schema = StructType.fromDDL(
            ", ".join(
                f"c{index} {data_type}" for index, data_type in enumerate(data_types)
            )
        )
        rows = (
            dict(zip(schema.names, value if len(data_types) > 1 else [value]))
            for value in inputs
        )
        result_df = create_settings_table(spark, rows, schema).select(
            rule(*map(F.col, schema.names))
        )
        return [row[0] for row in result_df.collect()]

    return apply_rule


def bilingual_age(description):
    return labels.review_age_category(description, labels.BILINGUAL_RECENCY_KEYWORDS)


def negative_keywords(review_text):
    return labels.keyword_flags(F.lower(review_text))["contains_negative_keywords"]


CASES = [
    (
        labels.rating_category,
        "double",
        {None: "Not Rated", 0.0: "Not Rated", -1.0: "Not Rated", 2.9: "Poor"},
    ),
    (
        labels.rating_category,
        "double",
        {3.0: "Average", 3.5: "Good", 4.0: "Very Good", 4.5: "Excellent"},
    ),
    (
        labels.price_category,
        "int",
        {1: "Budget", 2: "Moderate", 3: "Expensive", 4: "Very Expensive"},
    ),
    (labels.price_category, "int", dict.fromkeys([None, 0, 5], "Not Specified")),
    (
        labels.business_category,
        "string",
        {"bar, restaurant": "Restaurant", "barber": "Bar", "food": "Food"},
    ),
    (labels.business_category, "string", {"Restaurant": "Other", None: "Other"}),
    (
        labels.has_opening_hours,
        "string",
        {None: False, "[]": False, "": True, "['Monday']": True},
    ),
    (
        labels.is_highly_rated,
        "double int",
        {(4.0, 100): True, (4.0, 99): False, (3.9, 100): False},
    ),
    (labels.is_highly_rated, "double int", {(None, 100): False, (5.0, None): False}),
    (
        labels.popularity_level,
        "int",
        {None: "Lesser Known", 19: "Lesser Known", 20: "Well Known"},
    ),
    (
        labels.popularity_level,
        "int",
        {100: "Popular", 499: "Popular", 500: "Very Popular"},
    ),
    (
        labels.sentiment_category,
        "double",
        {1.0: "Very Negative", 2.0: "Negative", 3.5: "Neutral"},
    ),
    (labels.sentiment_category, "double", {4.0: "Positive", 5.0: "Excellent"}),
    (
        labels.sentiment_simple,
        "double",
        {2.0: "Negative", 3.0: "Neutral", 3.5: "Negative", 4.0: "Positive"},
    ),
    (
        labels.review_length,
        "string",
        {None: 0, " ": 1, "🍜": 1, "e\N{COMBINING ACUTE ACCENT}": 2},
    ),
    (labels.review_length_category, "int", {0: "Empty", 1: "Short", 50: "Short"}),
    (
        labels.review_length_category,
        "int",
        {51: "Medium", 200: "Medium", 201: "Detailed"},
    ),
    (
        labels.review_age_category,
        "string",
        {"5 years ago": "This Year", "an hour ago": "Old", None: "Old"},
    ),
    (
        labels.review_age_category,
        "string",
        {"il y a 2 jours": "Old", "a day and a week ago": "Recent"},
    ),
    (
        bilingual_age,
        "string",
        {
            "an hour ago": "This Year",
            "il y a 2 jours": "Recent",
            "3 mois": "This Month",
        },
    ),
    (
        labels.is_detailed_review,
        "string int",
        {("x" * 49, 5): False, ("x" * 50, 5): True},
    ),
    (
        labels.is_detailed_review,
        "string int",
        {("x" * 50, None): False, (None, 5): False},
    ),
    (labels.is_extreme_rating, "int", {1: True, 2: False, 5: True, None: False}),
    (
        negative_keywords,
        "string",
        {"not BAD": True, "badge": True, "good": False, None: False},
    ),
    (
        scoring.quality_score,
        "double double long",
        {(4.6, 80.0, 5): 94.0, (4.0, 25.0, 4): 66.3},
    ),
    (
        scoring.quality_score,
        "double double long",
        {(None, 80.0, 5): None, (-1.0, 1.0, 0): -14.8},
    ),
    (
        scoring.restaurant_tier,
        "double double",
        {(4.5, 80.0): "Premium", (4.5, 79.9): "Excellent"},
    ),
    (
        scoring.restaurant_tier,
        "double double",
        {(5.0, 60.0): "Very Good", (3.0, 0.0): "Good"},
    ),
    (
        scoring.restaurant_tier,
        "double double",
        {(2.9, 100.0): "Average", (None, 100.0): "Average"},
    ),
    (
        scoring.recommendation,
        "double double long",
        {(4.0, 75.0, 3): "Highly Recommended"},
    ),
    (
        scoring.recommendation,
        "double double long",
        {(4.0, 75.0, 2): "Recommended", (3.0, 0.0, 0): "Average"},
    ),
    (
        scoring.recommendation,
        "double double long",
        {(None, 100.0, 9): "Not Recommended"},
    ),
    (numeric.safe_percent, "long long", {(1, 4): 25.0, (0, 0): 0.0, (None, None): 0.0}),
    (
        text.plain_name,
        "string",
        {"L'Été & Co. 2": "létéco2", "!?": "", None: None, "½ 寿司": "寿司"},
    ),
    (
        text.phone_digits,
        "string",
        {"+999 (1) 23-4": "9991234", "123456": None, None: None},
    ),
    (
        text.words,
        "string",
        {"The CRÊPES, 4ever!": ["crêpes", "ever"], "": [], None: None},
    ),
    (text.words, "string", {"cafe\N{COMBINING ACUTE ACCENT}teria": ["cafe", "teria"]}),
    (
        text.list_text,
        "array<string>",
        {None: "[]", (): "[]", ("a", "l'été"): "['a', 'l'été']"},
    ),
    (text.join_array, "array<string>", {None: "", (): "", ("a", "b"): "a, b"}),
    (text.first_element, "array<string>", {None: "", (): "", ("a", "b"): "a"}),
    (
        times.parse_timestamp,
        "string",
        {"2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000)},
    ),
    (
        times.parse_timestamp,
        "string",
        dict.fromkeys(["2024", "2024-02-30 08:00:00", "unknown", None]),
    ),
    (
        times.parse_run_stamp,
        "string",
        {"20240310_023000": datetime(2024, 3, 10, 2, 30), "20240230_080000": None},
    ),
    (
        times.run_stamp,
        "timestamp_ntz",
        {datetime(2024, 3, 10, 2, 30): "20240310_023000"},
    ),
    (
        times.run_stamp,
        "timestamp_ntz",
        {datetime(2024, 3, 10, 2, 30, 0, 250_000): "20240310_023000_25"},
    ),
    (times.from_epoch, "long", {1710037800: datetime(2024, 3, 10, 2, 30), None: None}),
    (
        language.terms,
        "string",
        {"not very good": ["not_good"], "wasn't bad": ["was", "not_bad"]},
    ),
    (
        language.terms,
        "string",
        {"pas du tout mauvais": ["not_mauvais"], "cannot knot": ["cannot", "knot"]},
    ),
    (language.terms, "string", {"ok 美味しい": ["ok", "美味", "味し", "しい"]}),
    (
        language.clauses,
        "string",
        {"Good food but slow. Wow": ["good food", "slow", " wow"]},
    ),
]


@pytest.mark.parametrize(
    ("rule", "types", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_column_function_returns_expected_values(evaluate, rule, types, expected):
    assert evaluate(rule, types, expected) == list(expected.values())


def test_half_away_and_half_even_rounding_differ_on_ties(evaluate):
    ties = [66.25, -66.25, 63.449999999999996, None]
    assert evaluate(
        lambda value: numeric.round_half_away(value, 1), "double", ties
    ) == [66.3, -66.3, 63.5, None]
    assert evaluate(
        lambda value: numeric.round_half_even(value, 1), "double", ties
    ) == [66.2, -66.2, 63.4, None]


def test_rounded_mean_matches_exact_arithmetic(spark):
    rng = random.Random(3)
    groups = {
        group: [rng.randint(-10, 50) for _ in range(rng.choice([2, 4, 7, 20]))]
        for group in range(400)
    }
    rows = [
        {"group": group, "value": tenths / 10}
        for group, members in groups.items()
        for tenths in members
    ]
    rows += [
        {"group": group, "value": value}
        for group in (0, -1)
        for value in (None, float("nan"))
    ]
    df = create_settings_table(
        spark, rows, StructType.fromDDL("group int, value double")
    ).repartition(5)

    means = dict(
        df.groupBy("group").agg(numeric.rounded_mean(F.col("value"), 2)).collect()
    )

    exact_means = {
        group: float(round(Fraction(sum(tenths), 10 * len(tenths)), 2))
        for group, tenths in groups.items()
    }
    assert means == {**exact_means, -1: None}


def test_rounded_mean_raises_when_value_is_too_large(spark):
    with pytest.raises(PySparkException, match="Too large"):
        spark.range(2).agg(numeric.rounded_mean(F.col("id") * 1e16, 2)).collect()


def test_fingerprint_distinguishes_nulls_and_field_boundaries(evaluate):
    keys = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "null"), ('a","', "")]
    digests = evaluate(
        lambda *_: F.hex(text.fingerprint("c0", "c1")),
        "string string",
        [*keys, keys[0]],
    )
    assert len(set(digests)) == len(keys)


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    noon_in_paris = datetime(2024, 7, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    actual = (
        spark.range(1).select(times.timestamp_ntz_literal(noon_in_paris)).first()[0]
    )
    assert actual.replace(tzinfo=UTC) == noon_in_paris


def test_haversine_distance_handles_antimeridian(evaluate):
    def distance_m(*coords):
        return geo.haversine_distance_m(
            geo.to_geo_point(*coords[:2]), geo.to_geo_point(*coords[2:])
        )

    point_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (0.0, 0.0, 1.0, 0.0),
        (90.0, 0.0, -90.0, 0.0),
    ]
    one_degree_m = 111_194.926_644
    assert evaluate(distance_m, "double " * 4, point_pairs) == pytest.approx(
        [one_degree_m, one_degree_m, 180 * one_degree_m]
    )
