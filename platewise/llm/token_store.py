"""Block-compressed storage for token ids, using byte or bit shuffling.

The token ids of all documents form a single stream ordered by `doc_id`. The stream is split into shards, and each
shard into fixed-size blocks; only a shard's last block may be shorter. Each block is transposed into byte or bit
planes, which are compressed separately with Zstandard. High-order planes have low entropy and compress much better
than they would if interleaved with the low-order ones.

A store is a directory of two Parquet tables, so Spark can commit it on any file system and tolerate executor loss:

- `chunks` has one row per block, with its planes, its checksum, and the documents that overlap it;
- `index` records each block's start position in the stream and its `doc_id` range. It is written last, so a store
  without it is incomplete.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import takewhile
from pathlib import Path
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.arrays import sizes_to_offsets
from platewise.llm.batches import Columns, map_partitions
from platewise.llm.corpus import join_materialized, select_texts
from platewise.llm.tokenization import SharedTokenizer, default_tokenizer_file
from platewise.llm.words import to_binary_array
from platewise.session import add_package_to_worker_path
from platewise.sources.storage import checkpoint, escape_glob

# `offset` is the position of a block or document within its shard, in tokens.
CHUNK_SCHEMA = (
    "offset long, n_ids int, plane_bits int, planes array<binary>, crc32 long, first_doc_id long, last_doc_id long, "
    "documents array<struct<doc_id: long, offset: long, n_tokens: long>>"
)
INDEX_SCHEMA = "shard int, offset long, start long, n_ids int, first_doc_id long, last_doc_id long, file string"
PIECE_SCHEMA = (
    "shard int, doc_id long, offset long, n_tokens long, piece_offset long, ids binary"
)


@dataclass(frozen=True)
class BlockLayout:
    """Block encoding settings: token ids per block, plane width (1 or 8 bits) and compression level."""

    block_ids: int = 1 << 17
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self):
        if self.block_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                "A block needs at least one id, and a plane holds 1 or 8 bits of each"
            )


def compress_block(ids: np.ndarray, layout: BlockLayout) -> list[bytes]:
    """Compress a block into planes, least significant first. All-zero high-order planes are omitted."""
    compressor = zstandard.ZstdCompressor(level=layout.level)
    planes = (
        (ids >> shift).astype(np.uint8)
        for shift in range(0, int(ids.max()).bit_length(), layout.plane_bits)
    )
    return [
        compressor.compress(np.packbits(plane & 1) if layout.plane_bits == 1 else plane)
        for plane in planes
    ]


def decompress_block(planes: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    """Decompress a block into token ids, as little-endian unsigned 32-bit integers."""
    ids = np.zeros(n_ids, "<u4")
    for plane_index, compressed in enumerate(planes):
        plane = np.frombuffer(zstandard.decompress(compressed), np.uint8)
        plane = np.unpackbits(plane, count=n_ids) if plane_bits == 1 else plane
        ids |= plane.astype("<u4") << plane_index * plane_bits
    return ids


def write_token_store(
    docs: DataFrame,
    path: str,
    eos_id: int,
    tokenizer_file: str | None = None,
    layout: BlockLayout = BlockLayout(),
) -> None:
    """Tokenize each text without truncation, append `eos_id`, and write a new store at `path`.

    The tokenizer file is only needed on the driver. A null or empty text is stored as just `eos_id`. Every row is
    written: rows with the same `doc_id` are stored consecutively, ordered by text hash, and rows with a null `doc_id`
    come first. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    broadcast_tokenizer = spark.sparkContext.broadcast(SharedTokenizer(tokenizer_json))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = _ShardBuffer(layout)
        for batch in batches:
            ids, token_counts = broadcast_tokenizer.value.encoder.encode(batch["text"])
            buffer.add(
                batch["doc_id"].to_pylist(),
                token_counts + 1,
                np.insert(ids, np.cumsum(token_counts), eos_id),
            )
            yield from buffer.blocks(at_least=layout.block_ids)
        yield from buffer.blocks(at_least=1)

    # Duplicate rows are interchangeable, so the last sort key can spread them across shards to limit skew.
    sort_keys = ["doc_id", F.hash("text"), "origin"]
    texts = select_texts(docs, F.spark_partition_id().alias("origin"))
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    chunks = map_partitions(sorted_texts, encode_partition, CHUNK_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    chunks.write.options(
        **{"parquet.enable.dictionary": False, "parquet.block.size": 16 << 20}
    ).parquet(f"{path}/chunks", compression="none")
    broadcast_tokenizer.unpersist()
    _build_chunk_index(_read_chunks(spark, path)).write.parquet(f"{path}/index")


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index, which lists each block's `start` in the stream, size, `doc_id` range and `file`."""
    return spark.read.schema(INDEX_SCHEMA).parquet(escape_glob(f"{path}/index"))


def read_token_store(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` in the stream, `n_tokens` and `ids` (little-endian 32-bit integers).

    If the inclusive range `doc_ids` is given, only the blocks containing those documents are decompressed. A
    checksum mismatch fails the job.
    """
    add_package_to_worker_path(spark)
    chunks = _read_chunks(spark, path)
    if doc_ids:
        chunks = chunks.filter(
            (F.col("last_doc_id") >= doc_ids[0]) & (F.col("first_doc_id") <= doc_ids[1])
        )

    # Only documents that cross a block boundary are shuffled for reassembly.
    complete, fragments = (
        chunks.mapInArrow(
            partial(_split_blocks_by_document, whole=is_whole), PIECE_SCHEMA
        )
        for is_whole in (True, False)
    )
    sorted_fragments = F.array_sort(F.collect_list(F.struct("piece_offset", "ids")))[
        "ids"
    ]
    reassembled = fragments.groupBy("shard", "doc_id", "offset", "n_tokens").agg(
        F.aggregate(
            sorted_fragments, F.lit(b""), lambda acc, fragment: F.concat(acc, fragment)
        ).alias("ids")
    )
    documents = complete.drop("piece_offset").unionByName(reassembled)
    if doc_ids:
        documents = documents.filter(F.col("doc_id").between(*doc_ids))
    shard_starts = (
        read_chunk_index(spark, path)
        .filter(F.col("offset") == 0)
        .select("shard", "start")
    )
    joined = join_materialized(documents, shard_starts, ["shard"])
    return joined.select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )


class _Document(NamedTuple):
    doc_id: int | None
    offset: int
    n_tokens: int


class _ShardBuffer:
    """Buffers token ids and their document metadata until they are flushed as blocks."""

    def __init__(self, layout: BlockLayout):
        self._layout = layout
        self._offset = 0
        self._ids = np.empty(0, "<u4")
        self._documents: deque[_Document] = deque()

    def add(
        self, doc_ids: list[int | None], token_counts: np.ndarray, ids: np.ndarray
    ) -> None:
        offsets = self._offset + len(self._ids) + sizes_to_offsets(token_counts)
        self._documents.extend(
            map(_Document, doc_ids, offsets.tolist(), token_counts.tolist())
        )
        self._ids = np.concatenate([self._ids, ids], dtype="<u4")

    def blocks(self, at_least: int) -> Iterator[Columns]:
        """Yield compressed blocks while the buffer holds `at_least` or more token ids."""
        while len(self._ids) >= at_least:
            ids, self._ids = np.split(self._ids, [self._layout.block_ids])
            start, self._offset = self._offset, self._offset + len(ids)
            documents = list(
                takewhile(
                    lambda document: document.offset < self._offset, self._documents
                )
            )
            while (
                self._documents
                and self._documents[0].offset + self._documents[0].n_tokens
                <= self._offset
            ):
                self._documents.popleft()
            non_null_doc_ids = [
                document.doc_id for document in documents if document.doc_id is not None
            ]
            yield {
                "offset": [start],
                "n_ids": [len(ids)],
                "plane_bits": [self._layout.plane_bits],
                "planes": [compress_block(ids, self._layout)],
                "crc32": [crc32(ids)],
                "first_doc_id": [min(non_null_doc_ids, default=None)],
                "last_doc_id": [max(non_null_doc_ids, default=None)],
                "documents": [documents],
            }


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{CHUNK_SCHEMA}, shard int").parquet(
        escape_glob(f"{path}/chunks")
    )


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    """Compute each block's stream position. The unpartitioned window only sees one row per shard (write task)."""
    blocks = chunks.select(
        "shard", "offset", "n_ids", "first_doc_id", "last_doc_id", "_metadata.file_name"
    )
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    joined = join_materialized(
        blocks,
        checkpoint(shard_sizes.select("shard", shard_start.alias("before"))),
        ["shard"],
    )
    start = (F.col("before") + F.col("offset")).alias("start")
    file = F.col("file_name").alias("file")
    return joined.select(
        "shard", "offset", start, "n_ids", "first_doc_id", "last_doc_id", file
    )


def _split_blocks_by_document(
    batches: Iterator[pa.RecordBatch], whole: bool
) -> Iterator[pa.RecordBatch]:
    """Split blocks by document. Yield complete documents if `whole`, otherwise fragments of multi-block ones."""
    for batch in batches:
        for block in batch.to_struct_array():
            offset = block["offset"].as_py()
            n_ids = block["n_ids"].as_py()
            ids = decompress_block(
                block["planes"].as_py(), n_ids, block["plane_bits"].as_py()
            )
            if crc32(ids) != block["crc32"].as_py():
                raise ValueError(
                    f"The block at offset {offset} of shard {block['shard']} is damaged"
                )
            doc_ids, offsets, n_tokens = block["documents"].values.flatten()
            boundaries = np.append(np.maximum(offsets.to_numpy() - offset, 0), n_ids)
            pieces = {
                "shard": pa.repeat(block["shard"], len(doc_ids)),
                "doc_id": doc_ids,
                "offset": offsets,
                "n_tokens": n_tokens,
                "piece_offset": offset + boundaries[:-1],
                "ids": to_binary_array(ids.view(np.uint8), 4 * boundaries).cast(
                    pa.binary()
                ),
            }
            yield pa.record_batch(pieces).filter(
                (np.diff(boundaries) == n_tokens.to_numpy()) == whole
            )
