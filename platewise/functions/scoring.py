"""Restaurant quality score, tier and recommendation expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.labels import first_match
from platewise.functions.numeric import Rounding, round_half_away

# Breakdown of the 100-point score: 75 for rating, 20 for positive sentiment, 5 for review volume.
POINTS_PER_STAR = 15
PERCENT_PER_POINT = 4
MAX_SENTIMENT_POINTS = 20
VOLUME_POINTS = 5
VOLUME_REVIEWS = 5

# Minimum rating and positive percentage for each tier, highest first.
TIERS = {
    "Premium": (4.5, 80),
    "Excellent": (4.0, 70),
    "Very Good": (3.5, 60),
    "Good": (3.0, 0),
}
LOWEST_TIER = "Average"

# Minimum rating, positive percentage and review count for each recommendation, highest first.
RECOMMENDATIONS = {
    "Highly Recommended": (4.0, 75, 3),
    "Recommended": (3.5, 60, 0),
    "Average": (3.0, 0, 0),
}
LOWEST_RECOMMENDATION = "Not Recommended"


def quality_score(
    rating: Column,
    positive_pct: Column,
    reviews: Column,
    rounding: Rounding = round_half_away,
) -> Column:
    """Compute the score out of 100, rounded to one decimal place. A null rating yields a null score."""
    sentiment_points = F.least(
        positive_pct / PERCENT_PER_POINT, F.lit(MAX_SENTIMENT_POINTS)
    )
    volume_points = F.when(reviews >= VOLUME_REVIEWS, VOLUME_POINTS).otherwise(0)
    return rounding(rating * POINTS_PER_STAR + sentiment_points + volume_points, 1)


def restaurant_tier(rating: Column, positive_pct: Column) -> Column:
    """Return the highest tier whose thresholds the restaurant meets."""
    cases = [
        (tier, (rating >= min_rating) & (positive_pct >= min_pct))
        for tier, (min_rating, min_pct) in TIERS.items()
    ]
    return first_match(cases, LOWEST_TIER)


def recommendation(rating: Column, positive_pct: Column, reviews: Column) -> Column:
    """Return the strongest recommendation whose thresholds the restaurant meets."""
    cases = [
        (
            label,
            (rating >= min_rating)
            & (positive_pct >= min_pct)
            & (reviews >= min_reviews),
        )
        for label, (min_rating, min_pct, min_reviews) in RECOMMENDATIONS.items()
    ]
    return first_match(cases, LOWEST_RECOMMENDATION)


def score_columns(rounding: Rounding = round_half_away) -> dict[str, Column]:
    """Derive score, tier and recommendation columns from `rating`, `positive_sentiment_pct` and `reviews_collected`."""
    rating, positive_pct, reviews = map(
        F.col, ("rating", "positive_sentiment_pct", "reviews_collected")
    )
    return {
        "quality_score": quality_score(rating, positive_pct, reviews, rounding),
        "restaurant_tier": restaurant_tier(rating, positive_pct),
        "recommendation": recommendation(rating, positive_pct, reviews),
    }
