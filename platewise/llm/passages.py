"""Repeated passage removal using difference-cover anchors (Burkhardt and Kärkkäinen, 2003).

A difference cover is a set of residues such that any two positions fall in it after a common shift of less than one
period. Short windows, called anchors, are hashed only at those positions, so two identical passages of the required
length share an anchor regardless of alignment. Each repeated anchor is extended to the full windows that contain it,
and these are compared by 96-bit fingerprints. Occurrences are counted rather than joined pairwise, so this scales to
passages that appear in every document.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import ranges_to_mask, mix64, window_hashes
from platewise.llm.batches import Columns, flatten_list_array, map_text_batches
from platewise.llm.corpus import checksum, deduplicate_by_id, select_texts
from platewise.llm.repeats import estimate_bucket_count, find_occurrences, occurrences
from platewise.llm.words import Words

# Perfect difference sets keyed by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Shorter anchors repeat by chance, which increases run time but does not affect the result.
MIN_ANCHOR_WORDS = 12


@dataclass(frozen=True)
class Anchoring:
    """Anchor positions and length for windows of `window` words."""

    window: int
    period: int

    @classmethod
    def sparsest(cls, window: int) -> "Anchoring":
        """Use the longest period that gives anchors of at least `MIN_ANCHOR_WORDS` words, falling back to 1."""
        valid_periods = (
            period
            for period in DIFFERENCE_COVERS
            if window - period + 1 >= MIN_ANCHOR_WORDS
        )
        return cls(window, max(valid_periods, default=1))

    @property
    def anchor_words(self) -> int:
        """The anchor length in words. An anchor starting in a window's first period must end inside the window."""
        return self.window - self.period + 1

    def is_anchored(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the word positions that belong to the difference cover."""
        return np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])[
            positions % self.period
        ]

    def extend(self, words: Words, anchors: pa.Array) -> np.ndarray:
        """Return a mask of the words that start a window containing one of `anchors`, given as positions per text."""
        row_indices, positions = flatten_list_array(anchors)
        first_start = np.maximum(positions - self.period + 1, 0)
        last_start = np.minimum(positions, words.counts[row_indices] - self.window)
        return ranges_to_mask(
            words.bounds[row_indices] + first_start,
            words.bounds[row_indices] + last_start + 1,
            len(words),
        )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared verbatim. All occurrences are removed, including the first.
    Returns `doc_id`, `n_words`, `n_removed`, the `removed` ranges of word positions (`start`, exclusive `end`) and
    `text`, the remaining words joined by single spaces.

    No words are removed from texts that are null, empty or shorter than `window`. Rows with a null id are dropped
    and the rest are deduplicated by id, keeping one text per id, so a row ingested twice does not count as a repeat.
    Other columns are ignored, and empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    anchoring = Anchoring.sparsest(window)
    n_buckets = estimate_bucket_count(select_texts(docs))
    # All three passes reuse this shuffle of the texts, and their results are joined back to it by id.
    texts = deduplicate_by_id(select_texts(docs, checksum("text"))).drop("checksum")

    def with_positions(df: DataFrame, positions_df: DataFrame, name: str) -> DataFrame:
        return df.join(
            positions_df.groupBy("doc_id").agg(F.collect_list("position").alias(name)),
            "doc_id",
            "left",
        )

    repeated_anchors = find_occurrences(
        texts,
        partial(_fingerprint_anchors, anchoring=anchoring),
        n_buckets,
        repeated=True,
    )
    anchored_texts = with_positions(texts, repeated_anchors, "anchors")
    # Most windows around a repeated anchor are also repeated, so it is cheaper to list the unique ones.
    unique_windows = find_occurrences(
        anchored_texts,
        partial(_fingerprint_extensions, anchoring=anchoring),
        n_buckets,
        repeated=False,
    )
    return map_text_batches(
        with_positions(anchored_texts, unique_windows, "lone_windows"),
        partial(_remove_passages, anchoring=anchoring),
        "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string",
    )


def _fingerprint_anchors(batch: pa.RecordBatch, anchoring: Anchoring) -> np.ndarray:
    words = Words.split(batch["text"])
    starts, hashes = words.windows(anchoring.anchor_words)
    row_indices = words.owners[starts]
    positions = starts - words.bounds[row_indices]
    is_anchor = (
        anchoring.is_anchored(positions)
        & (words.counts >= anchoring.window)[row_indices]
    )
    return occurrences(
        batch["doc_id"].to_numpy()[row_indices[is_anchor]],
        positions[is_anchor],
        hashes[is_anchor],
    )


def _fingerprint_extensions(batch: pa.RecordBatch, anchoring: Anchoring) -> np.ndarray:
    batch = batch.filter(batch["anchors"].is_valid())
    words = Words.split(batch["text"])
    starts = np.flatnonzero(anchoring.extend(words, batch["anchors"]))
    row_indices = words.owners[starts]
    keys = window_hashes(words.hashes, anchoring.window)[starts]
    secondary_hashes = (
        window_hashes(mix64(words.hashes), anchoring.window)[starts] >> 32
    )
    return occurrences(
        batch["doc_id"].to_numpy()[row_indices],
        starts - words.bounds[row_indices],
        keys,
        secondary_hashes,
    )


def _remove_passages(batch: pa.RecordBatch, anchoring: Anchoring) -> Columns:
    words = Words.split(batch["text"])
    is_repeated = anchoring.extend(words, batch["anchors"])
    row_indices, positions = flatten_list_array(batch["lone_windows"])
    is_repeated[words.bounds[row_indices] + positions] = False
    starts = np.flatnonzero(is_repeated)
    is_removed = ranges_to_mask(starts, starts + anchoring.window, len(words))
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": words.per_text(is_removed),
        "removed": words.ranges(is_removed),
        "text": words.joined(~is_removed),
    }
