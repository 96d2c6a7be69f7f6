"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from platewise.schemas import TABLES
from platewise.sources.tables import create_settings_table


def make_table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dicts using the named input table's schema. Missing columns are null."""
    return create_settings_table(spark, rows, TABLES[table_name])


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows of the named input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name])), path
    )


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB database with the input tables registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    sorted_rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    )


def _to_sorted_tuples(table: pa.Table, columns: Sequence[str]) -> list[tuple]:
    def normalize_nan(value):
        return math.inf if isinstance(value, float) and math.isnan(value) else value

    return sorted(
        zip(*(map(normalize_nan, table[name].to_pylist()) for name in columns)),
        key=_sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignore: Sequence[str] = (),
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a tolerance to allow for summation error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual_fields, expected_fields = (
        [(field.name, field.type) for field in table.schema if field.name not in ignore]
        for table in (actual, expected)
    )
    assert (
        actual_fields == expected_fields
    ), f"columns differ: {set(actual_fields) ^ set(expected_fields) or 'in order'}"
    actual_rows, expected_rows = (
        _to_sorted_tuples(table, [name for name, _ in actual_fields])
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
