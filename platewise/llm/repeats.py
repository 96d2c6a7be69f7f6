"""Corpus-wide detection of duplicate fingerprints and their positions.

There are several fingerprints for every few bytes of text, so they are shuffled as binary packets, one per batch and
hash bucket. The bucket count scales with the corpus to bound bucket size. Each task marks local duplicates map-side
and sends only one copy per batch to the fingerprint's bucket, so that frequent fingerprints do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import (
    duplicate_run_mask,
    sizes_to_offsets,
    run_starts,
    expand_ranges,
)
from platewise.llm.batches import Columns, map_partitions
from platewise.llm.words import to_binary_array, to_utf8_buffer

# A fingerprint is the pair (`key`, `check`). `check` is left at 0 when 64 bits are enough.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("check", "<u4"),
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("repeated", "?"),
    ]
)

TEXT_BYTES_PER_BUCKET = 4 << 20
OCCURRENCES_PER_BATCH = 500_000


def occurrences(
    doc_ids: np.ndarray,
    positions: np.ndarray,
    keys: np.ndarray,
    checks: np.ndarray | int = 0,
) -> np.ndarray:
    """Build a structured array of `OCCURRENCE_DTYPE` records."""
    records = np.zeros(len(keys), OCCURRENCE_DTYPE)
    records["doc_id"], records["position"], records["key"], records["check"] = (
        doc_ids,
        positions,
        keys,
        checks,
    )
    return records


def estimate_bucket_count(texts_df: DataFrame) -> int:
    """Estimate the number of buckets needed to hold one fingerprint per word and use all shuffle partitions."""
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(text_bytes // TEXT_BYTES_PER_BUCKET, 4 * n_partitions)


def find_occurrences(
    texts_df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], np.ndarray],
    buckets: int,
    repeated: bool,
) -> DataFrame:
    """Return the `doc_id` and `position` of duplicated fingerprints if `repeated` is true, or else of unique ones.

    `fingerprint_fn` maps a record batch to its `occurrences` array.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(
            partial(_pack_by_bucket, buckets=buckets, with_copies=repeated),
            _rebatch_records(map(fingerprint_fn, batches)),
        )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        records = _unpack_records(bucket["packet"].combine_chunks())
        _mark_repeats(records)
        selected_records = records[records["repeated"] == repeated]
        return pa.table(
            {name: selected_records[name].copy() for name in ("doc_id", "position")}
        )

    packets_df = map_partitions(texts_df, pack_partition, "bucket long, packet binary")
    return packets_df.groupBy("bucket").applyInArrow(
        reduce_bucket, "doc_id long, position int"
    )


def _rebatch_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= OCCURRENCES_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _mark_repeats(records: np.ndarray) -> np.ndarray:
    """Flag records with duplicate fingerprints in place, and return a mask of each fingerprint's first occurrence."""
    order = np.lexsort((records["check"], records["key"]))
    is_run_start = run_starts(records["key"][order], records["check"][order])
    records["repeated"][order[duplicate_run_mask(is_run_start)]] = True
    is_first = np.empty(len(records), bool)
    is_first[order] = is_run_start
    return is_first


def _pack_by_bucket(records: np.ndarray, buckets: int, with_copies: bool) -> Columns:
    """Serialize records by bucket. Extra copies of a fingerprint are already flagged, so they can safely be salted."""
    is_first = _mark_repeats(records)
    salt = np.arange(len(records), dtype=np.uint64) * ~is_first
    bucket_ids = ((records["key"] + salt) % buckets).astype(np.int64)
    output_indices = np.flatnonzero(is_first | with_copies)
    output_indices = output_indices[
        np.argsort(bucket_ids[output_indices], kind="stable")
    ]
    output_buckets, sizes = np.unique(bucket_ids[output_indices], return_counts=True)

    data = np.empty(len(output_indices) * OCCURRENCE_DTYPE.itemsize, np.uint8)
    for plane, positions in zip(
        _byte_planes(records[output_indices]), _plane_positions(sizes)
    ):
        data[positions] = plane
    return {
        "bucket": output_buckets,
        "packet": to_binary_array(
            data, sizes_to_offsets(sizes) * OCCURRENCE_DTYPE.itemsize
        ),
    }


def _unpack_records(packets: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(packets)
    records = np.empty(len(data) // OCCURRENCE_DTYPE.itemsize, OCCURRENCE_DTYPE)
    for plane, positions in zip(
        _byte_planes(records),
        _plane_positions(np.diff(offsets) // OCCURRENCE_DTYPE.itemsize),
    ):
        plane[:] = np.frombuffer(data, np.uint8)[positions]
    return records


def _byte_planes(records: np.ndarray) -> np.ndarray:
    """Return a transposed view in which row `i` holds byte `i` of every record."""
    return records.view(np.uint8).reshape(-1, OCCURRENCE_DTYPE.itemsize).T


def _plane_positions(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each plane's byte offsets in consecutive packets whose record counts are `sizes`.

    A packet stores its planes sequentially, so that low-entropy bytes compress well during the shuffle.
    """
    first_plane = expand_ranges(
        sizes_to_offsets(sizes)[:-1] * OCCURRENCE_DTYPE.itemsize, sizes
    )
    stride = np.repeat(sizes, sizes)
    return (first_plane + plane * stride for plane in range(OCCURRENCE_DTYPE.itemsize))
