"""List, read and write files on the executors, so large file counts do not bottleneck the driver.

Tasks access files through PyArrow, which supports local and mounted folders, HDFS, S3, Google Cloud Storage and Azure.
A location is a fully qualified URI, including the scheme, as returned by `Folder.address`.
"""

import io
import re
from collections.abc import Iterator
from functools import cache
from itertools import batched, groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from platewise.schemas import LONG, TEXT, TIMESTAMP, struct_of
from platewise.session import add_package_to_worker_path
from platewise.sources.storage import checkpoint

FILE_ENTRY_SCHEMA = struct_of(location=TEXT, size_bytes=LONG, modified_at=TIMESTAMP)
TEMP_FILE_SCHEMA = struct_of(location=TEXT, name=TEXT)
URI_PATTERN = re.compile(
    r"(?P<store>(?P<scheme>[\w+.-]+):(?P<authority>//[^/]*)?)(?P<path>.*)", re.DOTALL
)

# Hadoop URI schemes mapped to their PyArrow equivalents.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

TASKS_PER_CORE = 2
CHARACTERS_PER_BATCH = 4 << 20
TEMP_FILES_PER_BATCH = 1_000


@cache
def _get_file_system(scheme: str, authority: str | None) -> tuple[fs.FileSystem, str]:
    """Return the file system and its required path prefix, such as the bucket name."""
    file_system, prefix = fs.FileSystem.from_uri(
        f"{SCHEME_ALIASES.get(scheme, scheme)}:{authority or '//'}/"
    )
    return file_system, prefix.rstrip("/")


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    uri = URI_PATTERN.fullmatch(location)
    file_system, prefix = _get_file_system(uri["scheme"], uri["authority"])
    return file_system, prefix + uri["path"]


def open_file(location: str) -> pa.NativeFile:
    """Open the file as a buffered binary input stream."""
    file_system, path = _resolve_location(location)
    return file_system.open_input_stream(path, buffer_size=1 << 20)


def _list_entries(location: str, recursive: bool, must_exist: bool) -> list[tuple]:
    uri = URI_PATTERN.fullmatch(location)
    file_system, prefix = _get_file_system(uri["scheme"], uri["authority"])
    root_info = file_system.get_file_info(prefix + uri["path"])
    selector = fs.FileSelector(
        root_info.path, allow_not_found=not must_exist, recursive=recursive
    )
    return [
        (
            uri["store"] + entry.path.removeprefix(prefix),
            entry.size,
            entry.mtime_ns and entry.mtime_ns // 1000,
        )
        for entry in (
            [root_info] if root_info.is_file else file_system.get_file_info(selector)
        )
        if (entry.is_file or not recursive)
        and not re.search("/[_.]", entry.path.removeprefix(root_info.path))
    ]


def explode_file_entries(
    df: DataFrame, recursive: bool = True, must_exist: bool = True
) -> DataFrame:
    """Return one row per `entry` at each `location`: the file itself, or all files under the folder, even empty ones.

    If not `recursive`, list only a folder's immediate files and subfolders. Names starting with `_` or `.` are skipped.
    """
    add_package_to_worker_path(df.sparkSession)

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry_lists = [
                _list_entries(location, recursive, must_exist)
                for location in batch["location"].to_pylist()
            ]
            entries = pa.array(entry_lists, pa.list_(to_arrow_type(FILE_ENTRY_SCHEMA)))
            yield batch.take(entries.value_parent_indices()).append_column(
                "entry", entries.flatten()
            )

    return df.mapInArrow(
        explode_partition,
        StructType([*df.schema, StructField("entry", FILE_ENTRY_SCHEMA)]),
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing across all cores, since Spark cannot estimate the I/O cost from row size."""
    return files.repartition(
        TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    )


def list_part_files(files: DataFrame) -> DataFrame:
    """Expand each `location` into one row per file, with the file's URI as `location`, and repartition across cores."""
    return repartition_files(
        explode_file_entries(repartition_files(files)).select(
            "entry.location", *files.drop("location").columns
        )
    )


def read_lines(files: DataFrame) -> DataFrame:
    """Read the UTF-8 files at or under each `location`, returning one row per `line`."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (
            location for batch in batches for location in batch["location"].to_pylist()
        ):
            with io.TextIOWrapper(open_file(location), encoding="utf-8") as stream:
                while lines := stream.readlines(CHARACTERS_PER_BATCH):
                    yield pa.record_batch({"line": lines})

    return list_part_files(files.select("location")).mapInArrow(
        read_partition, struct_of(line=TEXT)
    )


def _iter_byte_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield (location, bytes) for each run of consecutive lines with the same location within a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["location"])
        for location, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield location, b"".join(batch["line"][start:end].to_pylist())


def _commit_temp_file(draft: Row) -> None:
    """Rename a temporary file to its final name, unless an earlier task attempt already committed it."""
    file_system, folder = _resolve_location(draft.location)
    if not file_system.get_file_info(f"{folder}/{draft.name}").is_file:
        file_system.move(f"{folder}/_{draft.name}", f"{folder}/{draft.name}")


def write_lines(lines: DataFrame, extension: str, header: str | None = None) -> None:
    """Write each `line` to a new part file under its `location`. Consecutive lines in a task share a part file.

    Output goes to hidden temporary files until all are complete. Failed or duplicate task attempts are never committed.
    """
    add_package_to_worker_path(lines.sparkSession)

    def write_temp_file(
        location: str, chunks: Iterator[tuple[str, bytes]]
    ) -> dict[str, str]:
        (file_system, folder), name = (
            _resolve_location(location),
            f"part-{uuid4().hex}.{extension}",
        )
        file_system.create_dir(folder)
        with file_system.open_output_stream(f"{folder}/_{name}") as stream:
            if header:
                stream.write(f"{header}\n".encode())
            for _, chunk in chunks:
                stream.write(chunk)
        return {"location": location, "name": name}

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_files = (
            write_temp_file(*group)
            for group in groupby(_iter_byte_chunks(batches), itemgetter(0))
        )
        for file_batch in batched(temp_files, TEMP_FILES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(file_batch))

    encoded_lines = lines.select(
        "location", F.concat_ws("", "line", F.lit("\n")).cast("binary").alias("line")
    )
    checkpoint(encoded_lines.mapInArrow(write_partition, TEMP_FILE_SCHEMA)).foreach(
        _commit_temp_file
    )
