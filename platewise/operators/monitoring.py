"""Metrics from the invocation log of the scheduled functions. Input invocations must be deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.text import or_default

# Monitoring window length and function timeout.
PERIOD_SECONDS = 300
TIMEOUT_MS = 900_000


def run_metrics(
    invocations: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Aggregate invocations, errors and total duration per function and tumbling window. Supports streaming input."""
    totals = invocations.groupBy(
        "function_name", F.window("ts", f"{period_seconds} seconds")
    ).agg(
        F.count("*").alias("invocations"),
        F.count_if("is_error").alias("errors"),
        or_default(F.sum("duration"), 0.0).alias("total_duration"),
    )
    return totals.select(
        "function_name",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *totals.columns[2:],
    )


def error_slots(invocations: DataFrame, gap_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Aggregate errors per function into tumbling windows (slots) of `gap_seconds`. Supports streaming input.

    Errors in one slot are never further apart than the gap, so they always belong to the same burst.
    """
    return (
        invocations.filter("is_error")
        .groupBy(
            "function_name", F.window("ts", f"{gap_seconds} seconds").alias("slot")
        )
        .agg(
            F.min("ts").alias("first_error"),
            F.max("ts").alias("last_error"),
            F.count("*").alias("errors"),
            F.count_if(F.col("duration") >= TIMEOUT_MS).alias("timeouts"),
        )
    )


def error_bursts(slots: DataFrame, gap_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Sessionize error slots into bursts. A burst ends when no error follows within `gap_seconds`.

    The window runs over slots, so with the default gap it sees at most 288 rows per function per day,
    regardless of error volume.
    """
    window = Window.partitionBy("function_name").orderBy("first_error")
    burst_cutoff = F.timestamp_add(
        "SECOND", F.lit(gap_seconds), F.lag("last_error").over(window)
    )
    return (
        slots.withColumn("starts_burst", F.col("first_error") > burst_cutoff)
        .withColumn("burst", F.count_if("starts_burst").over(window))
        .groupBy("function_name", "burst")
        .agg(
            F.min("first_error").alias("first_error"),
            F.max("last_error").alias("last_error"),
            F.sum("errors").alias("errors"),
            F.sum("timeouts").alias("timeouts"),
        )
        .drop("burst")
    )
