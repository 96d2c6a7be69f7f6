"""Fuzzy matching of names of any length by edit distance, without an all-pairs comparison.

Each name is split into `max_edits` + 1 segments, so at least one is unchanged in any match (Li et al., VLDB 2012).
When many names share a segment, as the branches of a chain do, they are joined on deletion variants instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators.keyed import repartition_for_compute, skew_safe_join
from platewise.sources.storage import checkpoint


def name_edit_distance(max_edits: int) -> Column:
    """Return the Levenshtein distance between `name` and `place_name`, or -1 if it exceeds `max_edits`."""
    return F.levenshtein("name", "place_name", max_edits).alias("name_distance")


def _segment_key(
    column: str, segment_idx: int, max_edits: int, length_diff: int = 0, shift: int = 0
) -> Column:
    """Hash a segment into a join key, using the bounds for a name `length_diff` shorter, offset by `shift`."""
    length = F.length(column) - length_diff
    start, end = (
        F.floor(length * bound / (max_edits + 1)).cast("int")
        for bound in (segment_idx, segment_idx + 1)
    )
    return F.xxhash64(
        length, F.lit(segment_idx), F.substr(column, start + shift + 1, end - start)
    )


def _probe_segment_keys(column: str, max_edits: int) -> list[Column]:
    """Build a name's probe keys. Any match has an unchanged segment with no more edits than segments on each side."""
    return [
        _segment_key(column, segment_idx, max_edits, shift + suffix_diff, shift)
        for segment_idx in range(max_edits + 1)
        for shift in range(-segment_idx, segment_idx + 1)
        for suffix_diff in range(segment_idx - max_edits, max_edits - segment_idx + 1)
    ]


def _explode_deletion_variants(
    names: DataFrame, column: str, max_edits: int
) -> DataFrame:
    """Explode names into a hashed `variant` per deletion of up to `max_edits` characters. Similar names share one."""
    variant = F.col("variant")
    positions = F.sequence(F.lit(0), F.length(variant))
    deletions = F.transform(
        positions,
        lambda pos: F.concat(F.left(variant, pos), F.substr(variant, pos + 2)),
    )
    df = repartition_for_compute(names.distinct()).withColumn("variant", F.col(column))
    for _ in range(max_edits):
        df = df.withColumn("variant", F.explode(F.array_distinct(deletions)))
    return df.withColumn("variant", F.xxhash64(variant))


def find_candidate_names(
    probes: DataFrame, places: DataFrame, block_key: str, max_edits: int, max_freq: int
) -> DataFrame:
    """Return candidate (`name`, `place_name`) pairs sharing `block_key`: a superset of those within `max_edits`."""

    def build_index(
        df: DataFrame, column: str, segment_keys: list[Column]
    ) -> DataFrame:
        names = checkpoint(df.select(block_key, column).distinct())
        return names.withColumn(
            "piece", F.explode(F.array_distinct(F.array(*segment_keys)))
        )

    probe_index = build_index(probes, "name", _probe_segment_keys("name", max_edits))
    place_index = build_index(
        places,
        "place_name",
        [_segment_key("place_name", i, max_edits) for i in range(max_edits + 1)],
    )
    join_key = [block_key, "piece"]
    hot_keys = checkpoint(
        place_index.groupBy(join_key)
        .count()
        .filter(F.col("count") > max_freq)
        .select(join_key)
    )
    pairs = skew_safe_join(
        probe_index,
        skew_safe_join(place_index, hot_keys, join_key, "left_anti"),
        join_key,
        "inner",
    )
    variants = (
        _explode_deletion_variants(
            skew_safe_join(df, hot_keys, join_key, "left_semi").drop("piece"),
            column,
            max_edits,
        )
        for df, column in ((probe_index, "name"), (place_index, "place_name"))
    )
    return pairs.drop("piece").unionByName(
        skew_safe_join(*variants, [block_key, "variant"], "inner").drop("variant")
    )


def find_similar_names(
    probes: DataFrame, places: DataFrame, block_key: str, max_edits: int, max_freq: int
) -> DataFrame:
    """Return (`name`, `place_name`) pairs that share `block_key` and are within `max_edits`, with their distance."""
    pairs = find_candidate_names(probes, places, block_key, max_edits, max_freq).select(
        "*", name_edit_distance(max_edits)
    )
    return pairs.filter(F.col("name_distance") >= 0).distinct()
