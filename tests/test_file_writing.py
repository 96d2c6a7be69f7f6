"""Tests that Spark tasks write each new file directly, in a single step. The edge-case strings are synthetic."""

import itertools
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from platewise.queries import loading
from platewise.sources import folders
from platewise.sources.csv_snapshots import WRITE_OPTIONS
from tests.samples import make_listing, review, make_snapshot_file
from tests.support import make_table, values, write_rows

TEXT_FORMAT = {"columns": ["text"], "format": "text"}
FORMATS = [
    TEXT_FORMAT,
    {
        "columns": ["text", "rating", "author_name"],
        "format": "csv",
        "emptyValue": "",
        **WRITE_OPTIONS,
    },
    {"columns": ["text", "rating", "author_name"], "format": "json"},
]


def read_file_contents(root: Path, pattern: str = "*") -> dict[str, list[bytes]]:
    """Return the bytes of the files matching `pattern` in each `file=` partition, at any depth under `root`."""
    partition_dirs = root.rglob("file=*")
    return {
        f"{path.parent.name}/{path.name}": [
            part.read_bytes() for part in path.glob(pattern)
        ]
        for path in partition_dirs
    }


@pytest.fixture
def run_on_archive(spark, tmp_path, monkeypatch):
    """Run a query on two archived files and assert that each is written as one part file with no sidecar files."""
    archive = [
        make_snapshot_file(
            "restaurants_standard_20240630_080000.csv", [make_listing(name="Chez Test")]
        ),
        make_snapshot_file(
            "reviews_standard_20240630_080000.csv", [review(text='two\n"lines"')]
        ),
    ]
    write_rows(tmp_path / "snapshot_files.parquet", "snapshot_files", archive)
    monkeypatch.setattr(
        "platewise.sources.warehouse.scratch_folder",
        lambda *_: str(tmp_path / "warehouse"),
    )

    def run_query(query):
        result_df = query(spark, str(tmp_path))
        assert sorted(read_file_contents(tmp_path).values()) == sorted(
            [f"{file['content']}\n".encode()] for file in archive
        )
        return result_df

    return run_query


@pytest.mark.parametrize("layout", FORMATS, ids=lambda layout: layout["format"])
def test_new_files_match_spark_writer_output_without_sidecar_files(
    spark, tmp_path, layout
):
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in itertools.product('",\n\r\\ \t#é🍜', repeat=length)
        ),
    ]
    cities = itertools.cycle(["Lyon", None, "a/b=é"])
    reviews = [
        review(city=next(cities), text=text, author_name=text, time=i)
        for i, text in enumerate(texts)
    ]
    reviews_df = make_table(spark, "raw_reviews", reviews).withColumns(
        {"folder": F.col("city"), "file": F.lit("f")}
    )
    options = {name: value for name, value in layout.items() if name != "columns"}
    sorted_df = (
        reviews_df.coalesce(1)
        .sortWithinPartitions("folder", "time")
        .select("folder", "file", *layout["columns"])
    )
    sorted_df.write.partitionBy("folder", "file").save(
        str(tmp_path / "wanted"), **options
    )

    folders.write_files(
        reviews_df,
        str(tmp_path / "got"),
        F.col("city"),
        F.lit("f"),
        order=["time"],
        **layout,
    )

    assert read_file_contents(tmp_path / "got") == read_file_contents(
        tmp_path / "wanted", "part-*"
    )


def test_partial_write_failure_leaves_no_visible_files(spark, tmp_path):
    reviews_df = make_table(
        spark,
        "raw_reviews",
        [review(city=city) for city in ("Lyon", "Nice", "too long" * 99)],
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        folders.write_files(
            reviews_df,
            str(tmp_path / "files"),
            F.col("city"),
            F.lit("f"),
            **TEXT_FORMAT,
        )
    assert folders.list_files(spark, str(tmp_path / "files")).isEmpty()


def test_rebuild_writes_each_file_directly(run_on_archive):
    mart_df = run_on_archive(loading.rebuild_warehouse)
    assert values(mart_df, "restaurant_name", "reviews_collected") == [("Chez Test", 1)]


def test_loading_restaurants_writes_each_file_directly(run_on_archive):
    assert values(run_on_archive(loading.load_latest_restaurants), "name") == [
        "Chez Test"
    ]


def test_overwrite_is_used_only_for_existing_files(spark, tmp_path):
    def write_reviews(text: str, *cities: str | None) -> None:
        reviews_df = make_table(
            spark, "raw_reviews", [review(city=city, text=text) for city in cities]
        )
        folders.write_files(
            reviews_df,
            str(tmp_path),
            F.col("city"),
            F.lit("f"),
            ["text"],
            format="csv",
            **WRITE_OPTIONS,
        )

    write_reviews("first", "kept", "changed", None)
    write_reviews("second", "changed", "added", None)

    assert read_file_contents(tmp_path, "part-*") == {
        "folder=kept/file=f": [b"text\nfirst\n"],
        **{
            f"folder={city}/file=f": [b"text\nsecond\n"]
            for city in ("changed", "added", folders.DEFAULT_PARTITION_NAME)
        },
    }
    assert read_file_contents(tmp_path)["folder=added/file=f"] == [b"text\nsecond\n"]


def test_loading_reviews_writes_each_file_directly(run_on_archive):
    assert values(run_on_archive(loading.load_latest_reviews), "text") == [
        'two\n"lines"'
    ]


def test_backfill_writes_each_file_directly(run_on_archive):
    assert values(
        run_on_archive(loading.backfill_snapshot_reviews), "family", "text"
    ) == [("standard", 'two\n"lines"')]
