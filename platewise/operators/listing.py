"""The dashboard's restaurant list and its filters."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators.fallback import find_name_column

ALL = "All"
FILTER_COLUMNS = ("rating_category", "restaurant_tier")
MAX_RATING_TENTHS = 50

# Output columns and their display labels in reports.
COLUMN_LABELS = {
    "city": "City",
    "restaurant": "Restaurant",
    "rating": "Rating",
    "quality_score": "Quality Score",
    "positive_sentiment_pct": "Positive Sentiment (%)",
    "review_count": "Review Count",
    "recommendation": "Recommendation",
}


@dataclass(frozen=True)
class Filters:
    """Filter settings for the restaurant list. `search` is a case-insensitive substring of the name."""

    category: str = ALL
    tier: str = ALL
    min_rating: float = 0.0
    search: str = ""

    def condition(self, restaurants: DataFrame) -> Column:
        """Build the combined filter predicate, skipping filters on columns missing from the input."""
        predicates = [F.lit(True)]
        for column, value in zip(FILTER_COLUMNS, (self.category, self.tier)):
            if value != ALL and column in restaurants.columns:
                predicates.append(F.col(column) == value)
        if "rating" in restaurants.columns:
            predicates.append(F.col("rating").between(self.min_rating, float("inf")))
        if self.search and (name_column := find_name_column(restaurants)):
            predicates.append(
                F.lower(name_column).contains(F.lower(F.lit(self.search)))
            )
        return reduce(operator.and_, predicates)


UNFILTERED = Filters()


def filter_restaurants(
    restaurants: DataFrame, filters: Filters = UNFILTERED
) -> DataFrame:
    """Return the rows that match the filters. Rows with a null or NaN rating are always excluded."""
    return restaurants.filter(filters.condition(restaurants))


def restaurant_listing(
    restaurants: DataFrame, filters: Filters = UNFILTERED
) -> DataFrame:
    """Filter restaurants and select the display columns available in the input."""
    renamed = filter_restaurants(restaurants, filters).withColumnsRenamed(
        {
            find_name_column(restaurants) or "restaurant": "restaurant",
            "reviews_collected": "review_count",
        }
    )
    return renamed.select(*(name for name in COLUMN_LABELS if name in renamed.columns))


def filtered_counts(restaurants: DataFrame, filters: Filters = UNFILTERED) -> DataFrame:
    """Return a single row with the filtered (`shown`) and `total` restaurant counts."""
    return restaurants.agg(
        F.count_if(filters.condition(restaurants)).alias("shown"),
        F.count("*").alias("total"),
    )


def filter_options(restaurants: DataFrame) -> DataFrame:
    """Return the distinct non-null values for each `filter`, not including the All option."""
    options = [
        F.struct(
            F.lit(name).alias("filter"),
            (
                F.col(name)
                if name in restaurants.columns
                else F.lit(None).cast("string")
            ).alias("value"),
        )
        for name in FILTER_COLUMNS
    ]
    return (
        restaurants.select(F.inline(F.array(*options)))
        .filter(F.isnotnull("value"))
        .distinct()
    )


def _max_rating_threshold_met(rating: Column) -> Column:
    """Return the highest minimum-rating threshold that the rating meets, in tenths, or -1 if it meets none."""
    tenths = F.rint(
        F.greatest(F.least(rating * 10, F.lit(MAX_RATING_TENTHS)), F.lit(0))
    ).cast("int")
    return F.when(rating >= tenths / 10.0, tenths).otherwise(tenths - 1)


def filter_counts(mart: DataFrame) -> DataFrame:
    """Count the matching restaurants for every combination of the three filters, including zero counts.

    A single pass pre-aggregates by category, tier and rating in tenths. This yields at most 6 x 5 x 52
    buckets regardless of the mart's size, and each combination's count is summed from those buckets.
    """
    bucket_counts = (
        mart.groupBy(
            *FILTER_COLUMNS, _max_rating_threshold_met(F.col("rating")).alias("tenths")
        )
        .agg(F.count("*").alias("restaurants"))
        .agg(F.collect_list(F.struct("*")).alias("cells"))
    )

    def sum_counts(buckets: Column) -> Column:
        return F.aggregate(
            buckets,
            F.lit(0).cast("long"),
            lambda acc, bucket: acc + bucket["restaurants"],
        )

    def matches_filters(bucket: Column) -> Column:
        predicates = [F.col(name).isin(ALL, bucket[name]) for name in FILTER_COLUMNS]
        return reduce(
            operator.and_, predicates, bucket["tenths"] >= F.col("min_rating_tenths")
        )

    combinations = bucket_counts.withColumn("total", sum_counts(F.col("cells")))
    for name in FILTER_COLUMNS:
        options = F.array_prepend(F.array_distinct(f"cells.{name}"), ALL)
        combinations = combinations.withColumn(name, F.explode(options))
    thresholds = F.sequence(F.lit(0), F.lit(MAX_RATING_TENTHS))
    return combinations.withColumn("min_rating_tenths", F.explode(thresholds)).select(
        *FILTER_COLUMNS,
        "min_rating_tenths",
        sum_counts(F.filter("cells", matches_filters)).alias("shown"),
        "total",
    )
