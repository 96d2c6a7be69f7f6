"""Individual data quality checks.

Value checks return their violations, so an empty result means the check passed. Nulls pass all of them except
`check_not_null` and `check_unique_combination`, which treats nulls as equal.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from platewise.functions.labels import is_negative, is_positive
from platewise.functions.times import timestamp_ntz_literal
from platewise.operators.keyed import skew_safe_join, combine_summaries


def is_out_of_range(column: str, min_value: float, max_value: float) -> Column:
    """Return whether a value is outside an inclusive range. NaN is always out of range."""
    return ~F.col(column).between(min_value, max_value)


def is_unaccepted_value(column: str, values: Sequence) -> Column:
    """Return whether a value is non-null and not in `values`."""
    return F.isnotnull(column) & ~F.col(column).isin(*values)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is null."""
    return df.filter(F.isnull(column))


def check_between(
    df: DataFrame, column: str, min_value: float, max_value: float
) -> DataFrame:
    """Return rows where `column` is outside an inclusive range."""
    return df.filter(is_out_of_range(column, min_value, max_value))


def _value_counts(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("n_rows"))


def check_unique_combination(
    df: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return duplicate combinations of `columns`, with their counts as `n_rows`."""
    return _value_counts(df, columns).filter(F.col("n_rows") > 1)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values, with their counts as `n_rows`."""
    return check_unique_combination(df.filter(F.isnotnull(column)), [column])


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return values that are not in the accepted list, with their counts as `n_rows`."""
    return _value_counts(df.filter(is_unaccepted_value(column, values)), [column])


def check_relationship(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return rows whose foreign key has no match in the parent table."""
    parent_keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return skew_safe_join(
        df.filter(F.isnotnull(column)), parent_keys, [column], "left_anti"
    )


def check_integer_type(df: DataFrame, column: str) -> bool:
    """Return whether the column has an integral type. Reads only the schema."""
    return isinstance(df.schema[column].dataType, IntegralType)


def sanity_checks(mart: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row with the mart's row count and the number of staged reviews whose label and rating conflict.

    The status is `failed` only when the mart is empty.
    """
    rating = F.col("rating")
    label = F.col("sentiment_simple")
    is_inconsistent = (is_positive(rating) & (label != "Positive")) | (
        is_negative(rating) & (label != "Negative")
    )
    return combine_summaries(
        mart.agg(F.count("*").alias("restaurant_count")),
        reviews.agg(
            F.count("*").alias("reviews_checked"),
            F.count_if(is_inconsistent).alias("sentiment_consistency_issues"),
        ),
    ).withColumn(
        "status", F.when(F.col("restaurant_count") == 0, "failed").otherwise("success")
    )


def check_freshness(
    file_listing: DataFrame, now: datetime, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Report whether each city in the file listing has a CSV or JSON file modified within `max_age`."""
    file_name = F.col("file_name")
    modified_at = F.when(
        file_name.endswith(".csv") | file_name.endswith(".json"), F.col("modified_at")
    )
    recent_count = F.count_if(modified_at > timestamp_ntz_literal(now - max_age))
    return file_listing.groupBy("city").agg(
        recent_count.alias("recent_files"),
        F.max(modified_at).alias("newest_modified_at"),
        F.when(recent_count > 0, "fresh").otherwise("warning").alias("status"),
    )
