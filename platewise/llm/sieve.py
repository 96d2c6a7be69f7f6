"""Bloom filter join of a corpus to a table that matches few of its rows, to avoid shuffling unmatched texts.

A table too large to broadcast is summarized in a fixed-size blocked Bloom filter (Putze, Sanders and Singler, 2007).
Only rows that pass the filter are shuffled for the exact join. The false positive rate is about 1 in 1,000 at four
million keys; beyond twenty million keys, most unmatched rows pass the filter.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators.keyed import is_broadcastable, skew_safe_join
from platewise.sources.storage import checkpoint

# The filter is a table of at most `BLOCKS` rows, each with eight 64-bit words: 8 MB in total.
BLOCKS = 1 << 17
BLOOM_WORD_COLUMNS = tuple(f"_word_{i}" for i in range(8))


def join_sparse(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: Literal["inner", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join a wide `df` to a narrow, materialized `lookup_df` with null-safe equality. Join key types must match.

    The size of `lookup_df` determines the join strategy but does not affect the result.
    """
    if is_broadcastable(lookup_df):
        return skew_safe_join(
            df, F.broadcast(lookup_df), join_keys, how, nulls_match=True
        )
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, join_keys)
    joined_df = skew_safe_join(
        candidates_df, lookup_df, join_keys, how, nulls_match=True
    )
    return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `table` and rows that definitely do not."""
    block_id = F.pmod(F.hash(*join_keys), F.lit(BLOCKS))
    bit_masks = _bloom_bit_masks(join_keys)
    word_aggs = (F.bit_or(mask).alias(name) for name, mask in bit_masks.items())
    bloom_df = F.broadcast(
        checkpoint(table.groupBy(block_id.alias("_block")).agg(*word_aggs))
    )
    conditions = [
        block_id == F.col("_block"),
        *(F.col(name).bitwiseAND(mask) != 0 for name, mask in bit_masks.items()),
    ]
    return df.join(bloom_df, conditions, "left_semi"), df.join(
        bloom_df, conditions, "left_anti"
    )


def _bloom_bit_masks(join_keys: Sequence[str]) -> dict[str, Column]:
    """Return the single-bit mask that a key sets in each word of its block."""
    one = F.lit(1).cast("long")
    key_hash = F.xxhash64(*join_keys)
    bit_offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(BLOOM_WORD_COLUMNS))
    )
    return {
        name: F.call_function("shiftleft", one, offset)
        for name, offset in zip(BLOOM_WORD_COLUMNS, bit_offsets)
    }
