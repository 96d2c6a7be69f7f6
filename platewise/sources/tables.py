"""Readers for input tables, each stored as a `<name>.parquet` file or folder in the data directory."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.schemas import TABLES
from platewise.sources.storage import escape_glob

# By default, a file stream ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "3650000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_table_as_found(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its inferred schema for type validation, adding missing columns as nulls."""
    df = spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"), mergeSchema=True)
    missing_fields = (field for field in TABLES[name] if field.name not in df.columns)
    return df.select(
        "*",
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ),
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 32 << 30
) -> DataFrame:
    """Read an input table as a file stream, with about `batch_bytes` per micro-batch.

    The limit splits a backlog across micro-batches. No file is skipped because of its age.
    """
    # The file stream source requires a directory unless the path is a glob. This glob also matches a single file.
    glob_pattern = escape_glob(f"{data_dir}/") + "{" + name + ".parquet}"
    reader = spark.readStream.schema(TABLES[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    return reader.parquet(glob_pattern)


def create_settings_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of settings or run records. Spark knows its exact size and needs no job to read it."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
