"""Read and write CSV snapshots: UTF-8 with a header, quotes escaped by doubling, whitespace preserved."""

import csv
import io
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from platewise.functions.numeric import nan_to_null
from platewise.operators.keyed import union_batches
from platewise.schemas import DOUBLE, SNAPSHOT_LAYOUTS, TEXT
from platewise.sources.files import (
    CHARACTERS_PER_BATCH,
    open_file,
    list_part_files,
    repartition_files,
    explode_file_entries,
)
from platewise.sources.folders import file_location, snapshot_name, write_files
from platewise.sources.storage import Folder, checkpoint

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Strings that represent null in snapshots.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

MAX_FIELD_SIZE = 2**31 - 1


def write_snapshot_csv(
    df: DataFrame,
    root: str,
    entity: str,
    family: str | None,
    city_col: str = "city",
    order_by: Sequence[str] = (),
) -> None:
    """Write one snapshot per city and `snapshot_ts`, using the column layout for the entity and family.

    A run with no rows produces no snapshot. Rewriting a run overwrites only that run's snapshot.
    """
    file_name = snapshot_name(entity, family, F.col("snapshot_ts"))
    columns = SNAPSHOT_LAYOUTS[entity, family]
    write_files(
        df,
        root,
        F.col(city_col),
        file_name,
        columns,
        order_by,
        format="csv",
        emptyValue="",
        **WRITE_OPTIONS
    )


def empty_snapshot_csv(
    runs: Mapping[tuple[str, str | None], DataFrame], root: str
) -> None:
    """Truncate any existing snapshots of the given runs, keeping only the header.

    `runs` maps each (entity, family) to a DataFrame of `city` and `snapshot_ts` values.
    """
    targets = union_batches(
        df.select(
            "city",
            snapshot_name(*layout, F.col("snapshot_ts")).alias("name"),
            F.lit(",".join(SNAPSHOT_LAYOUTS[layout])).alias("header"),
        )
        for layout, df in runs.items()
    )
    if not Folder(targets.sparkSession, root).exists():
        return
    city, file_name = F.col("city"), F.col("name")
    locations = repartition_files(
        targets.select("*", file_location(targets.sparkSession, root, city, file_name))
    )
    existing_files = checkpoint(
        explode_file_entries(locations, must_exist=False)
        .select(targets.columns)
        .distinct()
    )
    if not existing_files.isEmpty():
        write_files(existing_files, root, city, file_name, ["header"], format="text")


def _batch_records(records: Iterator[list]) -> Iterator[list[list]]:
    batch, char_count = [], 0
    for record in records:
        batch.append(record)
        char_count += len(record) + sum(map(len, filter(None, record)))
        if char_count >= CHARACTERS_PER_BATCH:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch


def _read_column_batches(
    location: str, defaults: Mapping[str, str | None]
) -> Iterator[dict[str, pa.Array]]:
    """Read the columns named in `defaults` from one file as string arrays, batched by character count.

    Each record may end in LF or CRLF. Blank lines are skipped. For duplicate column names, the first column is used.
    """
    csv.field_size_limit(MAX_FIELD_SIZE)
    with io.TextIOWrapper(
        open_file(location), encoding="utf-8-sig", errors="replace", newline=""
    ) as stream:
        records = filter(None, csv.reader(stream, quoting=csv.QUOTE_NOTNULL))
        header = next(records, [])
        for batch in _batch_records(records):
            columns = {
                name: values
                for name, *values in reversed(list(zip_longest(header, *batch)))
            }
            yield {
                name: pa.array(columns.get(name, [default] * len(batch)), pa.string())
                for name, default in defaults.items()
            }


@dataclass(frozen=True)
class SnapshotReader:
    """CSV reader that maps columns to `schema` by header name, so files can have different layouts.

    Missing columns are filled from `defaults`, or with null. Empty fields, values listed in `missing`
    and numbers that cannot be cast to their column's type are read as null.
    """

    schema: StructType
    defaults: Mapping[str, str] = field(default_factory=dict)
    missing: Sequence[str] = NULL_TOKENS

    def read(self, files: DataFrame) -> DataFrame:
        """Read the CSV records at each `location` in `files`. Only those files are opened, once each, on executors.

        Columns present in `files`, such as the city, take precedence over the values in the CSV file.
        """
        metadata_columns = [
            column.name for column in self.schema if column.name in files.columns
        ]
        csv_fields = [
            column for column in self.schema if column.name not in files.columns
        ]
        defaults = {
            column.name: self.defaults.get(column.name) for column in csv_fields
        }

        def parse_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part_file in batch.to_struct_array():
                    for records in map(
                        pa.record_batch,
                        _read_column_batches(part_file["location"].as_py(), defaults),
                    ):
                        for name in metadata_columns:
                            records = records.append_column(
                                name, pa.repeat(part_file[name], len(records))
                            )
                        yield records

        part_files = list_part_files(files.select("location", *metadata_columns))
        schema = StructType(
            [
                *(StructField(name, TEXT) for name in defaults),
                *part_files.drop("location").schema,
            ]
        )
        # Multiline CSV is not splittable, so rebalance right after parsing to spread a large file across partitions.
        df = part_files.mapInArrow(parse_partition, schema).hint("rebalance")
        return df.withColumns(
            {column.name: self._typed(column) for column in csv_fields}
        ).select(*self.schema.names)

    def _typed(self, column: StructField) -> Column:
        raw_value = F.col(column.name)
        data_type = column.dataType
        if data_type == TEXT:
            return (
                F.when(~raw_value.isin(*self.missing), raw_value)
                if self.missing
                else raw_value
            )
        if data_type == DOUBLE:
            return nan_to_null(raw_value.try_cast(data_type))
        if isinstance(data_type, IntegralType):
            # Writers that store nullable integer columns as floats serialise 2 as "2.0".
            number = raw_value.try_cast("decimal(38,18)")
            return F.coalesce(
                raw_value.try_cast(data_type),
                F.when(number % 1 == 0, number.try_cast(data_type)),
            )
        return raw_value.try_cast(data_type)
