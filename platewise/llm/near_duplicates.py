"""Near-duplicate document grouping using min-max hashing (Ji et al., 2013).

A signature stores both the minimum and maximum shingle hash under each permutation, so it needs half the hashing of
MinHash and has lower variance. Documents that match on a signature band share an LSH bucket. Any two documents in a
bucket whose full shingle sets are similar end up in the same group, without enumerating the bucket's pairs:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compare each document with its hub, the most central document across its buckets. This resolves most duplicates.
3. In buckets that still contain multiple groups, require documents to share one of their rarest shingles. This
   prefix filter is exact (Xiao et al., 2008) and prunes documents that only have a passage in common.
4. Compare the remaining documents with all their candidates, in size-bounded tiles that emit only spanning edges.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.arrays import sizes_to_offsets
from platewise.llm.batches import Columns, map_text_batches
from platewise.llm.corpus import (
    checksum,
    join_materialized,
    pack_rows,
    select_texts,
    ensure_unique_ids,
)
from platewise.llm.shingles import ShingleSets
from platewise.llm.sieve import join_sparse
from platewise.operators.components import connected_components
from platewise.operators.keyed import top_n_per_key, skew_safe_join
from platewise.sources.storage import checkpoint

# Block capacity in slots. A document uses one slot, or more if it exceeds SHINGLES_PER_SLOT shingles.
BLOCK_SIZE = 800
SHINGLES_PER_SLOT = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose `shingle_words`-word shingles have at least `percent` Jaccard similarity.

    Two documents with similarity `s` share no bucket with a probability of about `(1 - s ** rows) ** bands`. With the
    defaults, this false negative rate is 5 in a million at the threshold and 5 in 100 million at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or self.bands % 2
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, the number of bands even, and the similarity 1 to 100 percent"
            )

    def links(
        self, shared: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of the given sizes with `shared` shingles in common meet the Jaccard threshold."""
        return 100 * shared >= self.percent * (sizes + other_sizes - shared)


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (the smallest id in its component) and `kept` flag.

    Text is split into words on ASCII whitespace, and ASCII letters are lowercased. A text shorter than a shingle
    counts as one shingle. Null or blank texts have no shingles and never match. `block_size` limits how many
    documents one task compares and does not affect the result.

    Rows with a null id are dropped and the rest are deduplicated by id, keeping one text per id. Other columns are
    ignored, and empty input returns an empty result.
    """
    return _assign_components(
        ensure_unique_ids(select_texts(docs, checksum("text"))).drop("checksum"),
        similarity,
        block_size,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates, preserving all columns."""
    packed_docs = ensure_unique_ids(pack_rows(docs, checksum("text")))
    groups = _assign_components(
        select_texts(packed_docs.select("row.*")), similarity, BLOCK_SIZE
    )
    duplicate_ids = checkpoint(groups.filter(~F.col("kept")).select("doc_id"))
    return join_sparse(packed_docs, duplicate_ids, ["doc_id"], "left_anti").select(
        "row.*"
    )


def _assign_components(
    texts: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    sketches = checkpoint(
        map_text_batches(
            texts, partial(_compute_sketches, similarity=similarity), schema
        )
    )
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    representatives = checkpoint(
        top_n_per_key(non_empty, ["digest"], ["doc_id"], 1, "rank").drop("rank")
    )

    buckets = _find_candidate_buckets(representatives)
    best_hubs = checkpoint(
        buckets.groupBy("doc_id").agg(F.max("hub")["doc_id"].alias("best_hub"))
    )
    candidates = checkpoint(join_sparse(texts, best_hubs, ["doc_id"]))
    hub_edges = _link_to_hubs(candidates, similarity)
    unresolved = join_sparse(
        candidates, _find_unresolved_buckets(buckets, hub_edges), ["doc_id"]
    )
    tile_edges = _find_links_in_tiles(
        _build_neighbourhoods(_select_prefix_shingles(unresolved, similarity)),
        candidates,
        similarity,
        block_size,
    )
    components = connected_components(hub_edges.union(tile_edges))

    doc_nodes = skew_safe_join(
        sketches,
        representatives.select("digest", F.col("doc_id").alias("node")),
        ["digest"],
    )
    component_id = F.coalesce("component", "node", "doc_id")
    grouped = skew_safe_join(doc_nodes, components, ["node"]).withColumn(
        "component_id", component_id
    )
    is_canonical = (F.col("component_id") == F.col("doc_id")).alias("kept")
    return grouped.select("doc_id", "n_shingles", "component_id", is_canonical)


def _compute_sketches(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    sets = ShingleSets.of(batch["text"], similarity.shingle_words)
    keys = sets.band_keys(similarity.bands, similarity.rows).ravel()
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sets.sizes,
        "digest": sets.digests(),
        "bands": pa.ListArray.from_arrays(
            sizes_to_offsets(similarity.bands * (sets.sizes > 0)).astype(np.int32), keys
        ),
    }


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets with their `hub`: the member with the largest summed bucket size."""
    members = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
    candidates = checkpoint(skew_safe_join(members, bucket_sizes, ["bucket"], "inner"))
    centrality = candidates.groupBy("doc_id").agg(
        F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets")
    )
    by_bucket = centrality.withColumn("bucket", F.explode("buckets")).groupBy("bucket")
    hubs = by_bucket.agg(F.max(F.struct("company", "doc_id")).alias("hub"))
    return checkpoint(
        skew_safe_join(candidates.drop("count"), hubs, ["bucket"], "inner")
    )


def _link_to_hubs(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the documents that are similar to their `best_hub`, with that hub's id as their `group`."""

    def verify_candidates(batch: pa.RecordBatch) -> Columns:
        hub_texts = batch["hub_text"].dictionary_encode()
        hubs = ShingleSets.of(hub_texts.dictionary, similarity.shingle_words)
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        hub_sets = list(hubs)
        hub_indices = hub_texts.indices.to_numpy()
        overlaps = [
            len(np.intersect1d(doc_set, hub_sets[i], assume_unique=True))
            for doc_set, i in zip(sets, hub_indices)
        ]
        matches = batch.filter(
            similarity.links(np.array(overlaps), sets.sizes, hubs.sizes[hub_indices])
        )
        return {"doc_id": matches["doc_id"], "group": matches["group"]}

    members = candidates.withColumnRenamed("best_hub", "group").filter(
        F.col("doc_id") != F.col("group")
    )
    hubs = candidates.select(
        F.col("doc_id").alias("group"), F.col("text").alias("hub_text")
    )
    return checkpoint(
        map_text_batches(
            skew_safe_join(members, hubs, ["group"], "inner"),
            verify_candidates,
            "doc_id long, group long",
        )
    )


def _find_unresolved_buckets(buckets: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Return the `doc_id` and `group` of documents in buckets that still contain multiple groups."""
    grouped = buckets.join(hub_edges, "doc_id", "left").withColumn(
        "group", F.coalesce("group", "doc_id")
    )
    unresolved = (
        grouped.groupBy("bucket").agg(_has_multiple_groups()).filter("is_divided")
    )
    return checkpoint(
        skew_safe_join(grouped, unresolved, ["bucket"], "left_semi")
        .select("doc_id", "group")
        .distinct()
    )


def _has_multiple_groups() -> Column:
    return (F.min("group") != F.max("group")).alias("is_divided")


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select the shingles that could be the rarest one a document shares with a similar document in another group.

    Only shingles that occur in multiple groups are eligible. The rarest shared shingle must leave enough more
    frequent ones to reach the required overlap, even against the smallest set that contains it.
    """

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        lists = pa.ListArray.from_arrays(
            sets.offsets.astype(np.int32), sets.hashes.view(np.int64)
        )
        return {
            "doc_id": batch["doc_id"],
            "group": batch["group"],
            "n_shingles": sets.sizes,
            "shingle": lists,
        }

    sets = map_text_batches(
        texts,
        extract_shingles,
        "doc_id long, group long, n_shingles long, shingle array<long>",
    )
    shingles = sets.withColumn("shingle", F.explode("shingle"))
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("n_shingles").alias("smallest"),
        _has_multiple_groups(),
    )
    doc_window = Window.partitionBy("doc_id")
    size = F.col("n_shingles")
    percent = similarity.percent
    ranked = join_materialized(
        shingles, checkpoint(shingle_stats.filter("is_divided")), ["shingle"]
    ).select(
        "*",
        F.row_number()
        .over(doc_window.orderBy(F.desc("holders"), "shingle"))
        .alias("most_shared"),
        (F.sum("holders").over(doc_window) / size).alias("company"),
    )
    min_union_size = F.greatest(size, size + F.col("smallest") - F.col("most_shared"))
    can_link = 100 * F.col("most_shared") >= percent * min_union_size
    return checkpoint(
        ranked.filter(can_link).select(
            "shingle", "doc_id", "group", "n_shingles", "company"
        )
    )


def _build_neighbourhoods(prefixes: DataFrame) -> DataFrame:
    """Assign documents to the `hub` of each prefix shingle that they share with another group."""
    hubs = prefixes.groupBy("shingle").agg(
        F.max(F.struct("company", "doc_id", "group")).alias("hub"),
        _has_multiple_groups(),
    )
    members = skew_safe_join(prefixes, hubs.filter("is_divided"), ["shingle"], "inner")
    hub = F.col("hub.doc_id").alias("hub")
    is_outside = (F.col("group") != F.col("hub.group")).alias("is_outside")
    return checkpoint(
        members.select(hub, is_outside, "doc_id", "group", "n_shingles").distinct()
    )


def _find_links_in_tiles(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return edges connecting the groups in each neighbourhood that have similar members.

    Members are hash-partitioned into blocks: outer blocks for those outside the hub's group, then core blocks for
    those in it. A tile pairs an outer block with itself or a later block, so two core blocks are never paired.
    """
    is_outside = F.col("is_outside")
    block_fraction = (
        F.greatest(F.col("n_shingles") / SHINGLES_PER_SLOT, F.lit(1)) / block_size
    )
    block_counts = members.groupBy("hub").agg(
        F.ceil(F.sum(F.when(is_outside, block_fraction).otherwise(0))).alias(
            "outer_blocks"
        ),
        F.ceil(F.sum(F.when(is_outside, 0).otherwise(block_fraction))).alias(
            "core_blocks"
        ),
    )
    n_outer = F.col("outer_blocks")
    n_core = F.col("core_blocks")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_outside, F.pmod(doc_hash, n_outer)).otherwise(
        n_outer + F.pmod(doc_hash, n_core)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outside, n_outer + n_core).otherwise(n_outer) - 1
    )
    tiled_docs = (
        skew_safe_join(members, block_counts, ["hub"], "inner")
        .join(candidates.select("doc_id", "text"), "doc_id")
        .select(
            "hub",
            "group",
            "text",
            block.alias("block"),
            F.explode(paired_blocks).alias("partner"),
        )
        .select(
            "hub",
            "group",
            "text",
            F.array_sort(F.array("block", "partner")).alias("tile"),
        )
    )

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        sets = ShingleSets.of(tile["text"].combine_chunks(), similarity.shingle_words)
        groups = tile["group"].to_numpy()
        roots = groups[
            _label_components(
                similarity.links(sets.overlaps(), sets.sizes, sets.sizes[:, None])
            )
        ]
        return pa.table(
            {"group": groups[groups != roots], "leader": roots[groups != roots]}
        )

    return tiled_docs.groupBy("hub", "tile").applyInArrow(
        find_spanning_edges, "group long, leader long"
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
