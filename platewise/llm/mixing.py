"""Weighted source mixing that meets each source's word budget by solving a subset-sum problem.

Each source is repeated for as many full epochs as its target allows. To fill the remaining budget, its documents are
stratified by exact length. Most of that budget is allocated proportionally across the strata to avoid length bias,
and a bounded knapsack fills the rest exactly. Seeded sampling then selects each stratum's quota of documents.
Budget fitting reads one row per length, never individual documents. The resulting plan holds a sampling-key cutoff
for each stratum, so documents can be evaluated in place without joining their text to a per-document plan.
"""

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.corpus import (
    checksum,
    join_materialized,
    deduplicate_by_id,
    pack_rows,
    ensure_unique_ids,
)
from platewise.operators.keyed import skew_safe_join
from platewise.session import add_package_to_worker_path
from platewise.sources.storage import checkpoint

# Budget reserved for the knapsack solver. Its dynamic programming table has about twice this many entries.
KNAPSACK_BUDGET = 1 << 15

LENGTH_CLASS_KEYS = ["source", "size"]


def word_count(text_column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(F.col(text_column).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")),
        F.lit(0),
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order, nulls last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.lit([float(weight) for weight in pattern])[rank % len(pattern)]
    return (
        docs.select(F.col("source").cast("string").alias("source"))
        .distinct()
        .withColumn("weight", weight)
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix, given a table of `source` and `weight`.

    The budget, `total_share` times the corpus size, is split across sources by weight. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed to the other sources. `size` is the size
    expression for a row of `docs` and defaults to its word count. Returns `doc_id`, `source`, `size`, the source's
    `source_size` and `target`, the number of `copies`, and their total size as `taken`. The result is deterministic
    for a given seed, regardless of partitioning.

    Null is a valid source. Sources without a positive weight are not sampled, nor are documents of size 0, such as
    null or empty texts. Rows with a null id are dropped and the rest are deduplicated by id. Other columns are
    ignored, and empty input returns an empty result.
    """
    sizes = checkpoint(
        deduplicate_by_id(_pack_with_size(docs, size).drop("row")).drop("checksum")
    )
    planned_docs = join_materialized(
        sizes,
        _build_sampling_plan(sizes, weights, total_share, max_epochs, seed),
        LENGTH_CLASS_KEYS,
    )
    copies = _copy_count(seed)
    sampled_size = (copies * F.col("size")).alias("taken")
    return planned_docs.select(
        "doc_id",
        *LENGTH_CLASS_KEYS,
        "source_size",
        "target",
        copies.alias("copies"),
        sampled_size,
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of `docs` by its `plan_mix` copy count for the same arguments, preserving all columns."""
    packed_docs = ensure_unique_ids(_pack_with_size(docs, size))
    plan = _build_sampling_plan(
        checkpoint(packed_docs.select("doc_id", *LENGTH_CLASS_KEYS)),
        weights,
        total_share,
        max_epochs,
        seed,
    )
    repeats = F.explode(F.array_repeat(F.lit(True), _copy_count(seed).cast("int")))
    return (
        join_materialized(packed_docs, plan, LENGTH_CLASS_KEYS)
        .select("row", repeats)
        .select("row.*")
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents to sample per length, up to `counts`, to meet `budget`. `lengths` must be ascending."""
    quotas = np.zeros_like(counts)
    remaining = max(budget - KNAPSACK_BUDGET, 0)
    fraction = remaining / max(lengths @ counts, 1)
    deficit = 0.0
    for i in np.flatnonzero(lengths > 0)[::-1]:
        length, count = lengths[i], counts[i]
        deficit += fraction * count * length
        quotas[i] = max(
            min(int(deficit / length + rng.random()), count, remaining // length), 0
        )
        deficit -= quotas[i] * length
        remaining -= quotas[i] * length
    return quotas + nearest_subset_sum(
        lengths, counts - quotas, budget - int(lengths @ quotas), rng
    )


def nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, target: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the count per length whose total is closest to `target` (bounded knapsack). Ties go to the lower total."""
    bundles = [
        (i, copies)
        for i in np.flatnonzero(lengths > 0)
        for copies in _binary_decomposition(counts[i])
    ]
    rng.shuffle(bundles)
    is_reachable = np.arange(2 * target + 1) == 0
    last_bundle = np.zeros(len(is_reachable), np.int32)
    for bundle_index, (i, copies) in enumerate(bundles):
        if is_reachable[target]:
            break
        weight = lengths[i] * copies
        new_sums = weight + np.flatnonzero(
            is_reachable[:-weight] & ~is_reachable[weight:]
        )
        is_reachable[new_sums], last_bundle[new_sums] = True, bundle_index

    sums = np.flatnonzero(is_reachable)
    total = sums[np.abs(sums - target).argmin()]
    selected_counts = np.zeros_like(counts)
    while total:
        i, copies = bundles[last_bundle[total]]
        selected_counts[i] += copies
        total -= lengths[i] * copies
    return selected_counts


def _binary_decomposition(count: int) -> Iterator[int]:
    """Yield powers of two and a remainder, whose subset sums cover every integer up to `count`."""
    power = 1
    while count > 0:
        yield min(power, count)
        count, power = count - power, 2 * power


def _pack_with_size(docs: DataFrame, size: Column | None) -> DataFrame:
    source = F.col("source").cast("string").alias("source")
    size = (
        F.greatest(word_count() if size is None else size, F.lit(0))
        .cast("long")
        .alias("size")
    )
    return pack_rows(docs, source, size, checksum("text", "source"))


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Build and checkpoint a plan with the columns that `_copy_count` needs for each source and length."""
    strata = checkpoint(sizes.groupBy(LENGTH_CLASS_KEYS).count())
    targets = _compute_source_targets(strata, weights, total_share, max_epochs)
    quotas = checkpoint(
        _allocate_quotas(
            skew_safe_join(strata, targets, ["source"], nulls_match=True), seed
        )
    )
    cutoffs = _find_sampling_cutoffs(
        join_materialized(sizes, quotas, LENGTH_CLASS_KEYS), seed
    )
    return checkpoint(
        skew_safe_join(quotas, cutoffs, LENGTH_CLASS_KEYS, nulls_match=True)
    )


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, raising the budget per unit of weight until no more sources are capped."""
    totals = strata.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    source_weights = weights.groupBy(
        F.col("source").cast("string").alias("source")
    ).agg(F.max("weight").alias("weight"))
    sources = checkpoint(
        skew_safe_join(totals, source_weights, ["source"], nulls_match=True)
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = max_epochs * F.col("source_size")

    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = scale * weight > cap
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", F.least(scale * weight, cap).alias("target")
            )
        scale = (total_share * total_size - (capped_size or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _allocate_quotas(strata: DataFrame, seed: int) -> DataFrame:
    """Add each stratum's number of full `epochs` and its `quota` of documents that get one extra copy."""
    add_package_to_worker_path(strata.sparkSession)

    def fit_source(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        source, source_size, target = (
            table[column][0].as_py() for column in ("source", "source_size", "target")
        )
        lengths = table["size"].to_numpy()
        epochs, budget = divmod(round(target), max(source_size, 1))
        rng = np.random.default_rng(crc32(f"{seed} {source}".encode()))
        quotas = fit_budget(lengths, table["count"].to_numpy(), budget, rng)
        return table.append_column("epochs", [epochs * (lengths > 0)]).append_column(
            "quota", [quotas]
        )

    output_template = strata.select(
        "*", *(F.lit(None).cast("long").alias(name) for name in ("epochs", "quota"))
    )
    return strata.groupBy("source").applyInArrow(fit_source, output_template.schema)


def _sampling_key(seed: int) -> Column:
    """Build a document's seeded sort key within its stratum, which is hashed into about sqrt(`count`) buckets."""
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    return F.struct(
        F.pmod(doc_hash, F.ceil(F.sqrt("count"))).alias("cell"),
        doc_hash.alias("ticket"),
        "doc_id",
    )


def _copy_count(seed: int) -> Column:
    return F.col("epochs") + F.when(
        _sampling_key(seed) <= F.col("last_lot"), 1
    ).otherwise(0)


def _find_sampling_cutoffs(docs: DataFrame, seed: int) -> DataFrame:
    """Find the cutoff key (`last_lot`) of each stratum with a positive `quota`, sorting only the cutoff's bucket."""
    bucketed = (
        docs.filter(F.col("quota") > 0)
        .withColumn("lot", _sampling_key(seed))
        .withColumn("cell", F.col("lot.cell"))
    )
    bucket_keys = [*LENGTH_CLASS_KEYS, "cell"]
    stratum_window = Window.partitionBy(LENGTH_CLASS_KEYS)
    n_preceding = F.sum("members").over(stratum_window.orderBy("cell")) - F.col(
        "members"
    )
    cutoff_buckets = checkpoint(
        bucketed.groupBy(*bucket_keys, "quota")
        .agg(F.count("*").alias("members"))
        .withColumn("winners", F.col("quota") - n_preceding)
        .filter(F.col("winners").between(1, F.col("members")))
        .select(*bucket_keys, "winners")
    )
    ranked = join_materialized(bucketed, cutoff_buckets, bucket_keys).withColumn(
        "rank", F.row_number().over(stratum_window.orderBy("lot"))
    )
    return ranked.filter(F.col("rank") == F.col("winners")).select(
        *LENGTH_CLASS_KEYS, F.col("lot").alias("last_lot")
    )
