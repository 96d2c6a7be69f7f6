"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from platewise.llm.arrays import (
    combine,
    sizes_to_offsets,
    range_sums,
    run_starts,
    expand_ranges,
    window_hashes,
)
from platewise.llm.batches import to_list_array

# Lookup tables of UTF-8 word bytes: everything except ASCII whitespace, or except ASCII non-alphanumerics.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# Hashing is vectorized in eight-byte steps. The few words longer than this are hashed individually.
LONG_WORD_BYTES = 32
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offset. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the slices between consecutive offsets, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    `starts` and `ends` locate each word in `data`, and `text_offsets` locates each text. The words of text `i` have
    indices from `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = False
    ) -> "Words":
        """Split texts into maximal runs of `word_bytes`. If `lower` is set, only ASCII letters are lowercased."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, text_offsets = to_utf8_buffer(padded)
        data = (data.lower() if lower else data) + b" " * 8
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            np.frombuffer(data, np.uint8),
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches and machines."""
        hashes = combine(
            self.sizes.view(np.uint64), self.bytes_at(self.starts, self.sizes)
        )
        pending = np.flatnonzero(self.sizes > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining_bytes = self.sizes[pending] - offset
            hashes[pending] = combine(
                hashes[pending],
                self.bytes_at(self.starts[pending] + offset, remaining_bytes),
            )
            pending = pending[remaining_bytes > 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def bytes_at(self, positions: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read `sizes` bytes (at most eight) at each position as a little-endian integer."""
        strided_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return strided_view[positions] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words within a single text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every sliding window of `width` words."""
        starts = self.window_starts(width)
        return starts, window_hashes(self.hashes, width)[starts]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return range_sums(values, self.bounds)

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets."""
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    def ranges(self, mask: np.ndarray) -> pa.Array:
        """Return, for each text, the `start` and exclusive `end` word offsets of every run selected by `mask`."""
        word_indices = np.flatnonzero(mask)
        is_run_start = run_starts(
            word_indices - np.arange(len(word_indices)), self.owners[word_indices]
        )
        first_words = word_indices[is_run_start]
        last_words = word_indices[np.roll(is_run_start, -1)]
        text_indices = self.owners[first_words]
        fields = [
            first_words - self.bounds[text_indices],
            last_words + 1 - self.bounds[text_indices],
        ]
        return to_list_array(
            text_indices,
            pa.StructArray.from_arrays(fields, ["start", "end"]),
            len(self.counts),
        )

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by `mask` into one space-separated string per text."""
        data = self.data.copy()
        data[self.ends] = ord(" ")
        selected_bytes = data[expand_ranges(self.starts[mask], self.sizes[mask] + 1)]
        texts = to_binary_array(
            selected_bytes, sizes_to_offsets(self.per_text((self.sizes + 1) * mask))
        )
        return pc.ascii_rtrim(texts.cast(pa.string()), " ")
