"""Batch text encoding with a tokenizer file from the `tokenizers` library.

A byte-level tokenizer never merges across word boundaries, so texts are split there and each distinct piece is
encoded once. This produces the same token ids several times faster. Other tokenizers receive the texts unsplit.
"""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from platewise.llm.arrays import sizes_to_offsets, range_sums, expand_ranges
from platewise.llm.words import to_binary_array, to_utf8_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# UTF-8 lead bytes of control characters and Unicode whitespace.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
SEPARATOR_BYTES = b" \n"
PUNCTUATION_BYTES = b".,!?:;"

MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_LENGTH = 48
PIECES_PER_CALL = 256


def default_tokenizer_file() -> str:
    """Return the path of the default tokenizer in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@dataclass(frozen=True)
class _Seams:
    """Finds safe split points, i.e. boundaries that no token can span.

    A split is safe before a space or newline followed by a byte in `begins_word`, and between a byte in `ends_word`
    and one of `PUNCTUATION_BYTES`. Both fields are lookup tables indexed by byte value.
    """

    begins_word: np.ndarray
    ends_word: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_Seams":
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        splits_at_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip
                or set(token.content.encode())
                & set(SEPARATOR_BYTES + PUNCTUATION_BYTES)
                for token in added_tokens
            )
        )
        begins_word = np.full(256, splits_at_words)
        begins_word[
            WHITESPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens]
        ] = False
        return cls(
            begins_word,
            np.array(
                [splits_at_words and bytes([byte]).isalnum() for byte in range(256)]
            ),
        )

    def find(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of safe split points over all byte offsets, including the end offset."""
        is_boundary = np.zeros(len(data) + 1, bool)
        separator_offsets = _find_byte_positions(data[:-1], SEPARATOR_BYTES)
        punct_offsets = _find_byte_positions(data[1:], PUNCTUATION_BYTES) + 1
        is_boundary[separator_offsets] = self.begins_word[data[separator_offsets + 1]]
        is_boundary[punct_offsets] = self.ends_word[data[punct_offsets - 1]]
        return is_boundary


def _find_byte_positions(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    return np.flatnonzero(np.logical_or.reduce([data == byte for byte in target_bytes]))


class Encoder:
    """Encodes texts as token ids without adding special tokens, padding or truncating."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._seams = _Seams.of(self._tokenizer)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = self._seams.find(np.frombuffer(data, np.uint8))
        # Trailing whitespace must not be treated as preceding the next text's first word.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._ids_of(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        indices = pieces.indices.to_numpy()
        ids = np.frombuffer(b"".join(encoded), np.uint32)[
            expand_ranges(sizes_to_offsets(sizes)[indices], sizes[indices])
        ]
        return ids, range_sums(
            sizes[indices], np.searchsorted(boundaries, text_offsets)
        )

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        """Return the token ids of each distinct piece as packed 32-bit integers, encoding only cache misses."""
        # Evict the newest entries first, since frequent pieces tend to be cached early.
        if len(self._known) > MAX_CACHED_PIECES:
            for _ in range(len(self._known) - MAX_CACHED_PIECES * 3 // 4):
                self._known.popitem()
        encoded = list(map(self._known.get, pieces))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), PIECES_PER_CALL):
            indices = cache_misses[start : start + PIECES_PER_CALL]
            for index, ids in zip(
                indices, self._call_library([pieces[index] for index in indices])
            ):
                encoded[index] = ids
                if len(pieces[index]) <= MAX_CACHED_PIECE_LENGTH:
                    self._known[pieces[index]] = ids
        return encoded

    def _call_library(self, pieces: list[bytes]) -> list[bytes]:
        texts = [piece.decode(errors="replace") for piece in pieces]
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        data = np.fromiter(chain.from_iterable(id_lists), np.uint32).tobytes()
        offsets = (
            4 * sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        ).tolist()
        return [data[start:end] for start, end in zip(offsets, offsets[1:])]


@dataclass(frozen=True)
class SharedTokenizer:
    """Tokenizer JSON for broadcasting. A worker frees its encoder when it releases the broadcast variable."""

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        """The Python worker's encoder, which keeps its cache across tasks and defaults to one thread per task."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(self.definition)
