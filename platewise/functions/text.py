"""String and array column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_default(value: Column | str, default: object) -> Column:
    """Replace nulls with the literal `default`."""
    return F.coalesce(value, F.lit(default))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings. Null text yields false."""
    return or_default(
        reduce(operator.or_, map(text.contains, substrings), F.lit(False)), False
    )


def words(text: Column, min_length: int = 4) -> Column:
    """Extract lowercased words of at least `min_length` letters, in any script."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"\p{{L}}{{{min_length},}}"), 0)


def plain_name(name: Column) -> Column:
    """Normalize a name by lowercasing it and removing non-alphanumeric characters."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", "")


def phone_digits(phone: Column, min_digits: int = 7) -> Column:
    """Normalize a phone number to its digits, or null if there are too few to identify a phone line."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= min_digits, digits)


def fingerprint(*columns: str) -> Column:
    """Hash a wide composite key into a 32-byte SHA-256 surrogate key. Nulls and empty strings hash differently."""
    return F.unhex(
        F.sha2(
            F.to_json(F.array(*(F.col(name).cast("string") for name in columns))), 256
        )
    )


def list_length(items: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return or_default(F.array_size(items), 0)


def join_array(items: Column) -> Column:
    """Join array elements with commas. A null array yields an empty string."""
    return or_default(F.array_join(items, ", "), "")


def first_element(items: Column) -> Column:
    """Return the first array element, or an empty string if it is missing or null."""
    return or_default(F.get(items, 0), "")


def extract_titles(categories: Column) -> Column:
    """Extract each category's title. Null titles become empty strings, preserving their positions."""
    return F.transform(categories, lambda category: or_default(category["title"], ""))


def list_text(items: Column) -> Column:
    """Serialize an array as `['a', 'b']` without escaping. A null or empty array yields `[]`."""
    serialized = F.concat(F.lit("['"), F.array_join(items, "', '"), F.lit("']"))
    return F.when(F.array_size(items) > 0, serialized).otherwise("[]")
