"""Labelling rules for listings and reviews.

Rules are evaluated in order and the first match wins. Null input yields the default label, or
false. Keywords are matched as plain substrings: "not bad" and "badge" both match "bad".
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.text import contains_any, or_default

# Inclusive lower bound for each label.
RATING_CATEGORIES = {"Excellent": 4.5, "Very Good": 4.0, "Good": 3.5, "Average": 3.0}
POPULARITY_LEVELS = {"Very Popular": 500, "Popular": 100, "Well Known": 20}
SENTIMENT_CATEGORIES = {
    "Excellent": 5,
    "Positive": 4,
    "Neutral": 3,
    "Negative": 2,
    "Very Negative": 1,
}

# Exclusive lower bound on review length, in characters, for each label.
LENGTH_CATEGORIES = {"Detailed": 200, "Medium": 50, "Short": 0}

# Price level for each label.
PRICE_CATEGORIES = {"Budget": 1, "Moderate": 2, "Expensive": 3, "Very Expensive": 4}

SENTIMENTS = ("Negative", "Neutral", "Positive")

# Keywords for each label, matched case-sensitively.
BUSINESS_CATEGORIES = {
    "Restaurant": ("restaurant",),
    "Bar": ("bar",),
    "Food": ("food",),
}
ENGLISH_RECENCY_KEYWORDS = {
    "Recent": ("day",),
    "This Week": ("week",),
    "This Month": ("month",),
    "This Year": ("year",),
}
BILINGUAL_RECENCY_KEYWORDS = {
    "Recent": ("jour", "day"),
    "This Week": ("semaine", "week"),
    "This Month": ("mois", "month"),
    "This Year": ("an", "year"),
}

# Sentiment and topic keywords, matched against lowercased review text.
KEYWORDS = {
    "positive": ("excellent", "perfect", "amazing", "fantastic", "wonderful"),
    "negative": ("bad", "terrible", "awful", "disappointing", "poor"),
    "service": ("service",),
    "food": ("food", "dish", "meal", "cuisine", "taste"),
}

WordLists = Mapping[str, Sequence[str]]


def first_match(cases: Iterable[tuple[str, Column]], default: str) -> Column:
    """Build a CASE WHEN expression that returns the first matching label, or `default`."""
    (label, condition), *remaining_cases = cases
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def _threshold_cases(
    value: Column, thresholds: Mapping[str, float]
) -> list[tuple[str, Column]]:
    return [(label, value >= threshold) for label, threshold in thresholds.items()]


def _keyword_cases(
    text: Column, keywords_by_label: WordLists
) -> list[tuple[str, Column]]:
    return [
        (label, text.contains(keyword))
        for label, keywords in keywords_by_label.items()
        for keyword in keywords
    ]


def is_valid_stars(rating: Column) -> Column:
    """Check that a review's star rating is between 1 and 5."""
    return rating.between(1, 5)


def valid_rating_or_null(rating: Column) -> Column:
    """Return a listing's rating if it is in (0, 5], otherwise null. A rating of 0 means unrated."""
    return F.when((rating > 0) & (rating <= 5), rating)


def rating_category(rating: Column) -> Column:
    """Bucket a listing's rating into a category."""
    return first_match(
        [*_threshold_cases(rating, RATING_CATEGORIES), ("Poor", rating > 0)],
        "Not Rated",
    )


def price_category(price_level: Column) -> Column:
    """Map a price level to its category. Level 0 is treated as not specified."""
    cases = [(label, price_level == level) for label, level in PRICE_CATEGORIES.items()]
    return first_match(cases, "Not Specified")


def business_category(type_text: Column) -> Column:
    """Derive the venue category from the source's type tags."""
    return first_match(_keyword_cases(type_text, BUSINESS_CATEGORIES), "Other")


def has_opening_hours(opening_hours: Column) -> Column:
    """Check that the serialized list of opening hours is non-empty."""
    return or_default(opening_hours != "[]", False)


def is_highly_rated(rating: Column, total: Column) -> Column:
    """Flag ratings of 4 or more with at least 100 votes."""
    return or_default((rating >= 4.0) & (total >= 100), False)


def popularity_level(total: Column) -> Column:
    """Bucket a vote count into a popularity level."""
    return first_match(_threshold_cases(total, POPULARITY_LEVELS), "Lesser Known")


def sentiment_category(rating: Column) -> Column:
    """Map a star rating to one of five sentiment labels."""
    return first_match(_threshold_cases(rating, SENTIMENT_CATEGORIES), "Very Negative")


def is_positive(rating: Column) -> Column:
    """Flag ratings of four stars or more."""
    return rating >= 4


def is_negative(rating: Column) -> Column:
    """Flag ratings of two stars or fewer."""
    return rating <= 2


def sentiment_simple(rating: Column) -> Column:
    """Map a star rating to one of three sentiment labels. Only a rating of exactly 3 is neutral."""
    return first_match(
        [("Positive", is_positive(rating)), ("Neutral", rating == 3)], "Negative"
    )


def review_length(text: Column) -> Column:
    """Return the untrimmed length in code points, or 0 for null text."""
    return F.length(or_default(text, ""))


def review_length_category(length: Column) -> Column:
    """Bucket a review's length into a category."""
    return first_match(
        [(label, length > threshold) for label, threshold in LENGTH_CATEGORIES.items()],
        "Empty",
    )


def review_age_category(
    description: Column, age_words: WordLists = ENGLISH_RECENCY_KEYWORDS
) -> Column:
    """Categorize a relative time like "2 weeks ago" by its unit. The number is ignored: "5 years ago" is This Year."""
    return first_match(_keyword_cases(description, age_words), "Old")


def is_detailed_review(text: Column, rating: Column) -> Column:
    """Flag reviews with a non-null rating and at least 50 characters."""
    return (review_length(text) >= 50) & rating.isNotNull()


def is_extreme_rating(rating: Column) -> Column:
    """Flag one-star and five-star ratings."""
    return or_default(rating.isin(1, 5), False)


def keyword_flags(
    lower_text: Column, keywords: WordLists = KEYWORDS
) -> dict[str, Column]:
    """Return the four keyword flags by column name. The caller lowercases the text, so it is done only once."""
    return {
        "contains_positive_keywords": contains_any(lower_text, keywords["positive"]),
        "contains_negative_keywords": contains_any(lower_text, keywords["negative"]),
        "mentions_service": contains_any(lower_text, keywords["service"]),
        "mentions_food": contains_any(lower_text, keywords["food"]),
    }
