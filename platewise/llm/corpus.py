"""Helpers for reading, deduplicating and joining corpus tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.sieve import join_sparse
from platewise.operators.keyed import broadcast_if_small, latest_per_key, skew_safe_join
from platewise.sources.storage import checkpoint, escape_glob


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from a data directory."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def select_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select `doc_id` as a long, `text` as a string, and any `extra_columns`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        *extra_columns,
    )


def checksum(*columns: str) -> Column:
    """Hash `columns` to distinguish rows with the same id without shuffling their text."""
    return F.xxhash64(*(F.col(name).cast("string") for name in columns)).alias(
        "checksum"
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the row with the highest `checksum` for each `doc_id`, dropping rows with a null id."""
    return latest_per_key(df.filter(F.isnotnull("doc_id")), ["doc_id"], "checksum")


def ensure_unique_ids(df: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_by_id`, but count ids first so only rows with duplicate ids are shuffled."""
    df = df.filter(F.isnotnull("doc_id"))
    duplicate_ids = checkpoint(
        df.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return df
    unique_rows, duplicate_rows = (
        join_sparse(df, duplicate_ids, ["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(deduplicate_by_id(duplicate_rows))


def join_materialized(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a narrow, materialized lookup table using null-safe key equality.

    The lookup table is counted first. Up to a fixed threshold it is broadcast, which avoids shuffling `df`. Above
    that, both sides are shuffled in a way that lets Spark split skewed keys. The result is the same either way.
    """
    return skew_safe_join(
        df, broadcast_if_small(lookup_df), keys, how, nulls_match=True
    )


def pack_rows(docs: DataFrame, *keys: Column) -> DataFrame:
    """Select `doc_id` and `keys`, nesting the original columns in a `row` struct to avoid name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), *keys, F.struct("*").alias("row")
    )
