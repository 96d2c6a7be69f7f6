"""Per-key DataFrame operations that stay parallel under data skew."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum row count for broadcasting a narrow table (tens of megabytes).
BROADCAST_ROWS = 250_000


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    position: str,
) -> DataFrame:
    """Return the top `count` rows per key, with a 1-based row number in the column named by `position`.

    For counts up to 1,000 Spark also applies the limit before the shuffle, so each task sends at most
    `count` rows per key.
    """
    ranked = df.withColumn(
        position, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(position) <= count)


def latest_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the latest row per key according to the `order` columns. Null keys are treated as equal."""
    return top_n_per_key(
        df, keys, [F.desc(name) for name in order], 1, "_position"
    ).drop("_position")


def skew_safe_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a potentially skewed `df` to a lookup `table` with few rows per key.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. In a plain
    join, a table just grouped by the join keys would skip its shuffle, leaving the hot key in a single
    task. Null-safe equality requires a different partitioning, which forces both sides to shuffle.
    """
    if not nulls_match:
        table = table.filter(reduce(operator.and_, (F.isnotnull(key) for key in keys)))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        operator.and_, (F.equal_null(key, alias) for key, alias in key_aliases.items())
    )
    return df.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a narrow, materialized table has at most `BROADCAST_ROWS` rows. Triggers a count."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it passes `is_broadcastable`."""
    return F.broadcast(df) if is_broadcastable(df) else df


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row summaries with disjoint columns into one row, without a join."""
    unioned = union_batches(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition, round-robin or by key, before expensive per-row work that Spark cannot infer from data size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
