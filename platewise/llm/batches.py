"""Vectorised processing of each partition's texts in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.session import add_package_to_worker_path

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 1 << 20

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * SLICE_BYTES

Columns = Mapping[str, pa.Array | np.ndarray | list]


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and set a small Arrow batch size unless one is configured.

    Both the JVM and the Python worker retain the off-heap memory allocated for their largest batch.
    """
    add_package_to_worker_path(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last element, is at most `limit`."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `SLICE_BYTES` of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in bounded_ranges(sizes, SLICE_BYTES):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of sliced batches and build a DataFrame from the yielded columns."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(slice_text_batches(batches)):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each sliced batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def to_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, count: int
) -> pa.ListArray:
    """Group `values` into a list array of `count` rows. The input must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(count + 1)).astype(np.int32), values
    )


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into row indices and values. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), pc.list_flatten(lists).to_numpy()
