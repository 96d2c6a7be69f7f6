"""Shingle sets for a batch of texts, with min-max hash signatures and pairwise intersection sizes."""

from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from platewise.llm.arrays import (
    combine,
    sizes_to_offsets,
    range_sums,
    run_starts,
    mix64,
    expand_ranges,
    window_hashes,
)
from platewise.llm.batches import bounded_ranges
from platewise.llm.words import Words

# Overlaps from shingles that occur in more than 1 / COMMON_SHARE of the sets are counted by matrix multiplication.
COMMON_SHARE = 24
COLUMNS_PER_BATCH = 1024
PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ShingleSets:
    """Shingle hash sets in CSR layout: set `i` is `hashes[offsets[i] : offsets[i + 1]]`, sorted and deduplicated."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ngram_size: int) -> "ShingleSets":
        """Build sets of ASCII-lowercased word n-grams.

        A text with fewer than `ngram_size` words has a single shingle, and a text with no words has none.
        """
        words = Words.split(texts, lower=True)
        sizes = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
        offsets = sizes_to_offsets(sizes)
        hashes = np.empty(offsets[-1], np.uint64)
        hashes[np.repeat(words.counts >= ngram_size, sizes)] = words.windows(
            ngram_size
        )[1]
        for length in range(1, ngram_size):
            short_text_indices = np.flatnonzero(words.counts == length)
            sequences = words.hashes[
                words.bounds[short_text_indices] + np.arange(length)[:, None]
            ]
            hashes[offsets[short_text_indices]] = window_hashes(sequences, length)[0]
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = run_starts(hashes, np.repeat(np.arange(len(sizes)), sizes))
        return cls(hashes[is_first], sizes_to_offsets(range_sums(is_first, offsets)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self):
        return (
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Identical sets have the same digest."""
        return [xxhash.xxh3_128_digest(shingle_hashes) for shingle_hashes in self]

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return one min-max hash column per non-empty set: the minimum under each permutation, then the maximums.

        For both min and max, two sets collide with probability equal to their Jaccard similarity (Ji et al., 2013).
        """
        values = (self.hashes >> 32).astype(np.uint32)
        starts = self.offsets[:-1][self.sizes > 0]
        signatures = np.empty((2, n_permutations, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for i, seed in enumerate(
            mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).tolist()
        ):
            np.multiply(values, np.uint32(seed >> 32 | 1), out=permuted)
            permuted += np.uint32(seed & 0xFFFFFFFF)
            np.minimum.reduceat(permuted, starts, out=signatures[0, i])
            np.maximum.reduceat(permuted, starts, out=signatures[1, i])
        return signatures.reshape(2 * n_permutations, len(starts))

    def band_keys(self, n_bands: int, band_size: int) -> np.ndarray:
        """Return a row of `n_bands` LSH keys for each non-empty set. No band uses a permutation twice."""
        banded = self.signatures(n_bands * band_size // 2).reshape(
            n_bands, band_size, np.count_nonzero(self.sizes)
        )
        band_ids = np.arange(1, n_bands + 1, dtype=np.uint64)[:, None]
        return reduce(combine, banded.transpose(1, 0, 2), band_ids).T.view(np.int64)

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
        n_sets = len(self)
        order = np.argsort(self.hashes)
        set_ids = np.repeat(np.arange(n_sets), self.sizes)[order]
        starts = np.flatnonzero(run_starts(self.hashes[order]))
        doc_freqs = np.diff(starts, append=len(order))
        overlap_counts = np.zeros((n_sets, n_sets), np.int64)

        is_common = doc_freqs > max(n_sets // COMMON_SHARE, 2)
        common_ids = np.flatnonzero(is_common)
        rare_ids = np.flatnonzero(~is_common & (doc_freqs > 1))
        for batch_start in range(0, len(common_ids), COLUMNS_PER_BATCH):
            shingle_ids = common_ids[batch_start : batch_start + COLUMNS_PER_BATCH]
            incidence = np.zeros((len(shingle_ids), n_sets), np.float32)
            row_indices = np.repeat(np.arange(len(shingle_ids)), doc_freqs[shingle_ids])
            incidence[
                row_indices,
                set_ids[expand_ranges(starts[shingle_ids], doc_freqs[shingle_ids])],
            ] = 1
            np.add(
                overlap_counts,
                incidence.T @ incidence,
                out=overlap_counts,
                casting="unsafe",
            )
        for batch_range in bounded_ranges(doc_freqs[rare_ids] ** 2, PAIRS_PER_BATCH):
            run_start = starts[rare_ids[batch_range]]
            run_size = doc_freqs[rare_ids[batch_range]]
            pair_counts = np.repeat(run_size, run_size)
            left_ids = np.repeat(
                set_ids[expand_ranges(run_start, run_size)], pair_counts
            )
            right_ids = set_ids[
                expand_ranges(np.repeat(run_start, run_size), pair_counts)
            ]
            np.add.at(overlap_counts.reshape(-1), left_ids * n_sets + right_ids, 1)
        return overlap_counts
