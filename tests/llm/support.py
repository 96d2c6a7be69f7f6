"""Helpers for testing with small synthetic corpora."""

import io
import random
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.sources.tables import create_settings_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "checksum row count score kept n_words spans size copies group bucket start end rank host path verdict toxic "
    "origin shard anchors votes weight item_ids _position _lookup_doc_id"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "É\u00a0é 日本語 😀 a\x00b\x1fc",
    "x" * 200_000,
)


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples, split across three partitions."""
    schema = StructType.fromDDL(schema_ddl)
    return create_settings_table(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    ).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("other")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def collect_sorted_by_key(df: DataFrame, *columns: str, key: str = "doc_id") -> list:
    """Collect `columns` sorted by `key`, nulls first. Return scalars for a single column, otherwise tuples."""
    rows = [tuple(row) for row in df.orderBy(key, *columns).select(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that are shuffled in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput.*", plan.getvalue())
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def generate_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random alphabetic words."""
    syllables = [consonant + vowel for consonant in "bdfklmnprs" for vowel in "aeiou"]
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    return [
        syllables[word_id % 50]
        + syllables[word_id // 50 % 50]
        + "n" * (word_id // 2500)
        for word_id in word_ids
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_sample_column(sample_data: Path, table_name: str, column: str) -> list:
    """Read one column of a sample table. Sample tables are already sorted by ID."""
    return pq.read_table(sample_data / "sf0.01" / f"{table_name}.parquet")[
        column
    ].to_pylist()
