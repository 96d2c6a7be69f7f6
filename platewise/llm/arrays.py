"""Vectorized NumPy helpers for hashing, index ranges and runs of equal values."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit integers."""
    return mix64(first * GOLDEN_GAMMA + second)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` values, in order. Each step doubles the window, up to that size."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last range."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the indices covered by any range. Ends are exclusive."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in runs of length two or more, given a mask of run starts."""
    return ~(is_run_start & np.roll(is_run_start, -1))


class HashIndex:
    """A static set of 64-bit hashes, optimized for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        prefix_bits = min(max(len(self.hashes).bit_length() + 6, 16), 25)
        self._shift = 64 - prefix_bits
        self._may_hold = np.zeros(1 << prefix_bits, bool)
        self._may_hold[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices of the matching hashes and their ranks in the sorted set."""
        candidate_indices = np.flatnonzero(
            self._may_hold[(hashes >> self._shift).view(np.int64)]
        )
        ranks = np.searchsorted(self.hashes, hashes[candidate_indices]).clip(
            max=len(self) - 1
        )
        is_match = self.hashes[ranks] == hashes[candidate_indices]
        return candidate_indices[is_match], ranks[is_match]
