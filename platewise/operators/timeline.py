"""A skew-safe as-of join that never sends a key's whole timeline to one task.

Long timelines are partitioned by day. Rows are sorted within each day, and state from earlier days is
computed from one aggregate row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.keyed import top_n_per_key, skew_safe_join, union_batches
from platewise.sources.storage import checkpoint

SHORT_HISTORY_THRESHOLD = 256


def _day(time_col: str) -> Column:
    return F.col(time_col).cast("date")


def _as_of_merge_join(
    df: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Union the distinct lookup timestamps with the versions, forward-fill the versions, and join back to `df`."""
    timeline = union_batches(
        [
            versions.select(
                key, F.col("version.valid_from").alias(time_col), "version"
            ),
            df.select(key, time_col).distinct(),
        ]
    ).withColumn("_day", _day(time_col))
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_of_day_versions = (
        timeline.groupBy(key, "_day")
        .agg(F.max("version").alias("version"))
        .select(
            key, "_day", F.max("version").over(prior_days_window).alias("overnight")
        )
    )
    latest_intraday_version = F.max("version").over(
        Window.partitionBy(key, "_day").orderBy(time_col)
    )
    version_lookup = (
        timeline.join(start_of_day_versions, [key, "_day"])
        .withColumn("current", F.coalesce(latest_intraday_version, "overnight"))
        .filter(F.isnull("version"))
        .select(key, time_col, F.col("current").alias("version"))
    )
    return skew_safe_join(df, version_lookup, [key, time_col])


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    valid_from_col: str,
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add a `version` struct to each row: its key's latest version at or before `time_col`, or null if none.

    Versions must be unique per key and `valid_from_col`. Histories of up to `short_history_threshold` versions are
    joined as arrays, which shuffles `df` only once. Longer histories use a merge partitioned by day.
    """
    value_cols = [
        name for name in versions.columns if name not in (key, valid_from_col)
    ]
    versions = versions.dropna(subset=[key, valid_from_col]).select(
        key,
        F.struct(F.col(valid_from_col).alias("valid_from"), *value_cols).alias(
            "version"
        ),
    )
    histories = checkpoint(
        top_n_per_key(
            versions,
            [key],
            ["version.valid_from"],
            short_history_threshold + 1,
            "number",
        )
        .groupBy(key)
        .agg(F.collect_list("version").alias("history"))
    )
    has_long_history = F.size("history") > short_history_threshold
    eligible_versions = F.filter(
        "history", lambda version: version["valid_from"] <= F.col(time_col)
    )

    def join_short_histories(left_df: DataFrame) -> DataFrame:
        return skew_safe_join(left_df, histories, [key]).select(
            *df.columns, F.array_max(eligible_versions).alias("version")
        )

    long_history_keys = histories.filter(has_long_history).select(key)
    if long_history_keys.isEmpty():
        return join_short_histories(df)
    merged = _as_of_merge_join(
        skew_safe_join(df, long_history_keys, [key], "left_semi"),
        skew_safe_join(versions, long_history_keys, [key], "left_semi"),
        key,
        time_col,
    )
    return join_short_histories(
        skew_safe_join(df, long_history_keys, [key], "left_anti")
    ).unionByName(merged)
