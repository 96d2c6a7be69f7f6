"""Benchmark contamination detection using a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of word shingles with their offsets. Under any fixed shingle order, a
document span that meets the containment threshold must contain one of the first few shingles, the prefix. Shingles
are ordered by ascending corpus frequency, so joining on the prefix yields very few candidates. Candidates that pass
the length and position filters are then verified shingle by shingle.

The benchmark is indexed in size-bounded blocks, and the corpus is scanned for each block. No text is shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import (
    HashIndex,
    ranges_to_mask,
    sizes_to_offsets,
    expand_ranges,
    window_hashes,
)
from platewise.llm.batches import (
    Columns,
    to_list_array,
    bounded_ranges,
    map_partitions,
    map_text_batches,
)
from platewise.llm.corpus import checksum, pack_rows, select_texts
from platewise.llm.sieve import join_sparse
from platewise.llm.words import ALPHANUMERIC, Words
from platewise.operators.keyed import union_batches
from platewise.sources.storage import checkpoint

SHINGLE_WORDS = 3
WINDOWS_PER_BATCH = 100_000

HITS_SCHEMA = "doc_id long, checksum long, n_words long, hits array<struct<start: long, end: long>>, item_ids array<string>"


@dataclass(frozen=True)
class _Windows:
    """The distinct benchmark item windows of a given `length`.

    `shingles` holds the hash of the `width`-word shingle at each position in the items. Window `i` begins at
    `starts[i]` and occurs in the items with indices `items[item_offsets[i] : item_offsets[i + 1]]`.
    """

    length: int
    width: int
    shingles: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, item_indices: np.ndarray, length: int) -> "_Windows":
        words = _split_words(texts.take(item_indices))
        width = min(length, SHINGLE_WORDS)
        starts, hashes = words.windows(length)
        _, first_indices, window_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        window_ids, window_items = _distinct_pairs(
            window_ids, item_indices[words.owners[starts]]
        )
        shingles = window_hashes(words.hashes, width)
        return cls(
            length,
            width,
            shingles,
            starts[first_indices],
            window_items,
            sizes_to_offsets(np.bincount(window_ids)),
        )

    @property
    def offsets(self) -> np.ndarray:
        """The offset of each shingle within a window."""
        return np.arange(self.length - self.width + 1)

    def items_of(
        self, row_indices: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (row, window) pairs to distinct (row, item) pairs."""
        row_indices, window_ids = _distinct_pairs(row_indices, window_ids)
        sizes = self.item_offsets[window_ids + 1] - self.item_offsets[window_ids]
        return _distinct_pairs(
            np.repeat(row_indices, sizes),
            self.items[expand_ranges(self.item_offsets[window_ids], sizes)],
        )


class _PrefixIndex:
    """Inverted index from prefix shingles to (window, offset) postings."""

    def __init__(self, windows: _Windows, frequencies: np.ndarray, containment: float):
        self.windows = windows
        n_shingles = len(windows.offsets)
        self._needed = math.ceil(round(containment * n_shingles, 9))

        def select_prefix_offsets(starts: np.ndarray) -> np.ndarray:
            positions = starts[:, None] + windows.offsets
            frequency_order = np.lexsort(
                (windows.shingles[positions], frequencies[positions])
            )
            return frequency_order[:, : n_shingles - self._needed + 1].astype(np.int32)

        chunks = np.array_split(
            windows.starts, len(windows.starts) // WINDOWS_PER_BATCH + 1
        )
        offsets = np.concatenate(list(map(select_prefix_offsets, chunks)))
        tokens = windows.shingles[windows.starts[:, None] + offsets].ravel()
        order = np.argsort(tokens)
        self._tokens = HashIndex(tokens)
        self._postings = sizes_to_offsets(np.unique(tokens, return_counts=True)[1])
        self._window_numbers = order // offsets.shape[1]
        self._offsets = offsets.ravel()[order]

    def matches(
        self, words: Words, shingles: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and window ids of all matches, in chunks."""
        positions, tokens = self._tokens.find(shingles)
        is_long_enough = words.counts[words.owners[positions]] >= self.windows.length
        positions = positions[is_long_enough]
        tokens = tokens[is_long_enough]
        sizes = self._postings[tokens + 1] - self._postings[tokens]
        for chunk in bounded_ranges(sizes, WINDOWS_PER_BATCH):
            postings = expand_ranges(self._postings[tokens[chunk]], sizes[chunk])
            match_positions = np.repeat(positions[chunk], sizes[chunk])
            starts = match_positions - self._offsets[postings]
            row_indices = words.owners[match_positions]
            in_bounds = (starts >= words.bounds[row_indices]) & (
                starts + self.windows.length <= words.bounds[row_indices + 1]
            )
            starts = starts[in_bounds]
            window_ids = self._window_numbers[postings[in_bounds]]
            expected = self.windows.shingles[
                self.windows.starts[window_ids, None] + self.windows.offsets
            ]
            overlap = (
                shingles[starts[:, None] + self.windows.offsets] == expected
            ).sum(axis=1)
            yield starts[overlap >= self._needed], window_ids[overlap >= self._needed]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    containment: float = 1.0,
    min_hit_percent: int = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find the spans of each document that match a passage in `benchmark`, a table of `item_id` and `text`.

    Text is split into words on ASCII punctuation and whitespace, and ASCII letters are lowercased. Each item yields
    sliding windows of `window` words, or a single window if it is shorter. A window matches when at least a
    `containment` fraction of its shingles appear at the same offsets; 1 requires the exact word sequence.

    Returns `doc_id`, the text's `checksum`, `n_words`, `hits` (matched word ranges, which may overlap), `n_hit` (the
    number of words they cover), `item_ids` (sorted strings) and `contaminated` (whether hits cover at least
    `min_hit_percent` of the words). `block_bytes` limits how much benchmark text is broadcast at once and does not
    affect which words match.

    Null and empty texts have no words, in either input. Items with a null id produce hits but are omitted from
    `item_ids`. Rows with the same id and text are deduplicated; the id may be null. Other columns are ignored. An
    empty benchmark produces no hits, and an empty corpus returns an empty result.
    """
    if window < 1 or not 0 < containment <= 1:
        raise ValueError(
            "A window needs at least one word, and containment must be above 0 and at most 1"
        )
    texts = select_texts(docs, checksum("text"))
    items = benchmark.select(
        *(F.col(name).cast("string").alias(name) for name in ("item_id", "text"))
    )
    block_hits = union_batches(
        _search(texts, block, window, containment)
        for block in _split_into_blocks(items, block_bytes)
    )

    def merge_arrays(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
            name
        )

    def add_range(acc: Column, hit: Column) -> Column:
        n_new_words = F.greatest(
            hit["end"] - F.greatest(hit["start"], acc["end"]), F.lit(0)
        )
        return F.struct(
            (acc["words"] + n_new_words).alias("words"),
            F.greatest(hit["end"], acc["end"]).alias("end"),
        )

    initial_acc = F.struct(
        F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end")
    )
    n_hit = F.col("n_hit")
    return (
        block_hits.groupBy("doc_id", "checksum", "n_words")
        .agg(merge_arrays("hits"), merge_arrays("item_ids"))
        .withColumn("n_hit", F.aggregate("hits", initial_acc, add_range)["words"])
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated, preserving all columns."""
    join_keys = ["doc_id", "checksum"]
    contaminated = checkpoint(
        find_contamination(docs, benchmark, **kwargs)
        .filter("contaminated")
        .select(join_keys)
    )
    return join_sparse(
        pack_rows(docs, checksum("text")), contaminated, join_keys, "left_anti"
    ).select("row.*")


def _split_into_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Recursively hash-partition the items until each block fits in `block_bytes` or holds a single item."""
    items = items.distinct()
    total_bytes, n_items = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text"))), F.count("*")
    ).first()
    if n_items <= 1 or total_bytes <= block_bytes:
        if n_items or not depth:
            yield items.toArrow()
        return
    n_partitions = min(math.ceil(1.25 * total_bytes / block_bytes), n_items)
    partition_key = F.pmod(
        F.xxhash64(F.lit(depth), F.to_json(F.struct("item_id", "text"))),
        F.lit(n_partitions),
    )
    for partition_id in range(n_partitions):
        yield from _split_into_blocks(
            items.filter(partition_key == partition_id), block_bytes, depth + 1
        )


def _search(
    texts: DataFrame, block: pa.Table, window: int, containment: float
) -> DataFrame:
    """Find and checkpoint the hits for one block of items, then unpersist its broadcast index."""
    item_texts = block["text"].combine_chunks()
    lengths = np.minimum(_split_words(item_texts).counts, window)
    groups = [
        _Windows.of(item_texts, np.flatnonzero(lengths == length), length)
        for length in set(lengths.tolist()) - {0}
    ]

    vocabulary = HashIndex(
        np.concatenate([np.empty(0, np.uint64), *(group.shingles for group in groups)])
    )
    frequencies = _count_corpus_shingles(
        texts, vocabulary, {group.width for group in groups}
    )
    indexes = [
        _PrefixIndex(
            group,
            frequencies[np.searchsorted(vocabulary.hashes, group.shingles)],
            containment,
        )
        for group in groups
    ]
    broadcast_indexes = texts.sparkSession.sparkContext.broadcast(
        (indexes, block["item_id"].combine_chunks())
    )
    hits = checkpoint(
        map_text_batches(
            texts, partial(_find_hits, shared=broadcast_indexes), HITS_SCHEMA
        )
    )
    broadcast_indexes.unpersist()
    return hits


def _count_corpus_shingles(
    texts: DataFrame, vocabulary: HashIndex, widths: set[int]
) -> np.ndarray:
    """Count the occurrences of each vocabulary shingle across the corpus."""
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(broadcast_vocabulary.value), np.int64)
        for batch in batches:
            words = _split_words(batch["text"])
            for width in widths:
                np.add.at(
                    counts,
                    broadcast_vocabulary.value.find(words.windows(width)[1])[1],
                    1,
                )
        yield {"shingle": np.flatnonzero(counts), "count": counts[counts > 0]}

    partition_counts = map_partitions(
        texts.select("text"), count_shingles, "shingle long, count long"
    )
    totals = (
        partition_counts.groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    )
    broadcast_vocabulary.unpersist()
    frequencies = np.zeros(len(vocabulary), np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["count"].to_numpy()
    return frequencies


def _split_words(texts: pa.Array) -> Words:
    return Words.split(texts, ALPHANUMERIC, lower=True)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the pairs formed by two parallel arrays of row indices."""
    return np.divmod(np.unique((left << 32) + right), 1 << 32)


def _find_hits(batch: pa.RecordBatch, shared: Broadcast) -> Columns:
    indexes, item_ids = shared.value
    words = _split_words(batch["text"])
    shingles = {
        width: window_hashes(words.hashes, width)
        for width in {index.windows.width for index in indexes}
    }
    is_hit = np.zeros(len(words), bool)
    row_indices = item_indices = np.empty(0, np.int64)
    for index in indexes:
        for starts, window_ids in index.matches(words, shingles[index.windows.width]):
            is_hit |= ranges_to_mask(starts, starts + index.windows.length, len(words))
            matched_rows, matched_items = index.windows.items_of(
                words.owners[starts], window_ids
            )
            row_indices, item_indices = _distinct_pairs(
                np.append(row_indices, matched_rows),
                np.append(item_indices, matched_items),
            )
    has_id = item_ids.take(item_indices).is_valid().to_numpy(zero_copy_only=False)
    return {
        "doc_id": batch["doc_id"],
        "checksum": batch["checksum"],
        "n_words": words.counts,
        "hits": words.ranges(is_hit),
        "item_ids": to_list_array(
            row_indices[has_id], item_ids.take(item_indices[has_id]), len(batch)
        ),
    }
