"""Rounding, percentage and mean expressions that are deterministic regardless of partitioning."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Rounding = Callable[[Column, int], Column]


def round_half_away(value: Column, digits: int) -> Column:
    """Round half away from zero to `digits` decimal places, scaling in double precision.

    Unlike `round(value, digits)`, this rounds 63.449999999999996 to 63.5, matching the published scores.
    """
    return F.round(value * 10**digits) / 10**digits


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even to `digits` decimal places, scaling in double precision."""
    return F.rint(value * 10**digits) / 10**digits


def safe_percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or 0 if `total` is zero or either input is null."""
    return F.coalesce(F.try_divide(part * 100.0, total), F.lit(0.0))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, so a NaN rating would pass every threshold."""
    return F.when(~F.isnan(value), value)


def rounded_mean(value: Column, digits: int) -> Column:
    """Build an aggregate that computes the exact mean in decimal arithmetic, rounded half to even.

    Rounding is based on the remainder, because decimal division would cause double rounding.
    Nulls, NaN and infinities are ignored, and the result is null if no values remain. A finite value
    with a magnitude of 1e16 or more raises an error.
    """
    overflow_error = F.raise_error(
        F.concat(F.lit("Too large for an exact mean: "), value.cast("string"))
    )
    decimal_value = F.coalesce(
        value.try_cast("decimal(28,12)"),
        F.when(F.abs(value) < math.inf, overflow_error),
    )
    count = F.nullif(F.count(decimal_value), F.lit(0))
    scaled_sum = F.sum(decimal_value).cast("decimal(32,12)") * 10**digits
    remainder = F.pmod(scaled_sum, count * 2)
    even_floor = ((scaled_sum - remainder) / count).cast("double")
    return (
        even_floor
        + (remainder * 2 > count).cast("int")
        + (remainder * 2 >= count * 3).cast("int")
    ) / 10**digits
