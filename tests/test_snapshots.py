"""Test CSV snapshot selection and loading. Edge-case and malformed inputs are synthetic."""

import itertools
import os
from datetime import UTC, date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from platewise.operators.quality import check_freshness
from platewise.plans import collect, load
from platewise.schemas import RAW_RESTAURANTS, RAW_REVIEWS
from platewise.sources import folders
from platewise.sources.csv_snapshots import NULL_TOKENS, SnapshotReader
from tests.samples import NOW, to_csv_text, make_listing, review, make_snapshot_file
from tests.support import assert_same_rows, make_table, values

CSV_EDGE_CASES = [
    "".join(text)
    for size in (1, 2, 3)
    for text in itertools.product('",\n\r\\ \t#é🍜', repeat=size)
]


@pytest.fixture
def on_disk(spark, tmp_path):
    """Return a helper that writes archive rows to disk as plain files and lists them."""

    def write_files(*files: dict):
        for file in files:
            path = tmp_path / "files" / file["path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file["content"].encode())
            os.utime(path, (0, file["modified_at"].replace(tzinfo=UTC).timestamp()))
        return folders.list_files(spark, str(tmp_path / "files"))

    return write_files


def test_special_characters_in_text_and_city_names_round_trip(spark, tmp_path):
    cities = itertools.cycle(
        [
            "",
            "a/b=c",
            "50% + [x]{y}*?",
            "_hidden",
            ".dot",
            "É t\\é",
            "007",
            "'\"#^:\t🍜",
        ]
    )
    rows = [
        review(place_id=text, city=next(cities), text=text, data_source=text)
        for text in [*CSV_EDGE_CASES, "x" * 100_000]
    ]
    reviews = make_table(spark, "raw_reviews", [*rows, {"city": "007"}])

    root = collect.publish_snapshot(reviews, "reviews", NOW, str(tmp_path))

    files = folders.list_files(spark, root)
    assert_same_rows(SnapshotReader(RAW_REVIEWS).read(files), reviews)
    assert files.filter(
        files.location
        != folders.file_location(spark, root, files.city, files.file_name)
    ).isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_externally_written_csv_losslessly(spark, on_disk, line_end):
    rows = [{"city": "Lyon", "place_id": text, "text": text} for text in CSV_EDGE_CASES]
    content = to_csv_text(["place_id", "text"], rows, line_end) + line_end
    loaded = SnapshotReader(RAW_REVIEWS).read(
        on_disk(make_snapshot_file("reviews.csv", content))
    )
    assert_same_rows(loaded, make_table(spark, "raw_reviews", rows))


def test_quoted_and_unquoted_null_tokens_parse_as_null(on_disk):
    lines = [f'{token},"{token}"' for token in (*NULL_TOKENS, " N/A", "none")]
    loaded = SnapshotReader(RAW_REVIEWS).read(
        on_disk(make_snapshot_file("r.csv", "\n".join(["text,language", *lines])))
    )
    assert (
        values(loaded, "text")
        == values(loaded, "language")
        == [None] * len(NULL_TOKENS) + [" N/A", "none"]
    )


def test_numbers_invalid_for_column_type_parse_as_null(on_disk):
    cases = {
        "2.0": (2.0, 2),
        "2.5": (2.5, None),
        '"4,5"': (None, None),
        "NAN": (None, None),
        "3e9": (3e9, None),
    }
    content = "name,rating,price_level\n" + "".join(
        f"{n},{cell},{cell}\n" for n, cell in enumerate(cases)
    )
    loaded = SnapshotReader(RAW_RESTAURANTS).read(
        on_disk(make_snapshot_file("r.csv", content))
    )
    assert [row[1:] for row in values(loaded, "name", "rating", "price_level")] == list(
        cases.values()
    )


def test_reads_mixed_line_endings_and_quoted_headers(on_disk):
    files = on_disk(
        make_snapshot_file("a.csv", "name,website\r\nA,x\nB,x\n"),
        make_snapshot_file("b.csv", 'name,website\nC,x\r\nD,"x\r\n"\nE,x'),
        make_snapshot_file(
            "c.csv", '"a,b","line\n""two""",name,website\n1,2,F,x,surplus\n'
        ),
    )
    loaded = dict(
        values(SnapshotReader(RAW_RESTAURANTS).read(files), "name", "website")
    )
    assert loaded == {**dict.fromkeys("ABCEF", "x"), "D": "x\r\n"}


def test_read_is_lazy_and_triggers_no_spark_job(spark, on_disk):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=-1)
    SnapshotReader(RAW_RESTAURANTS).read(
        on_disk(make_snapshot_file("a.csv", "name\nA\n"))
    )
    assert max(get_job_ids(), default=-1) == last_job_id


def test_columns_resolve_by_name_and_only_missing_columns_get_defaults(on_disk):
    files = on_disk(
        make_snapshot_file("a.csv", "name,rating,data_source\nA,1,\n"),
        make_snapshot_file(
            "b.csv",
            '\N{BYTE ORDER MARK}rating,extra,"name",name\r\n2,x,B,ignored\r\n',
            "Nice",
        ),
        make_snapshot_file("c.csv", "name,rating\n"),
        make_snapshot_file("d.csv", "\n"),
        make_snapshot_file("e.csv", "name,rating,data_source\nE\n"),
    )
    reader = SnapshotReader(RAW_RESTAURANTS, load.metadata_defaults(NOW))
    assert values(
        reader.read(files), "name", "city", "rating", "data_source", "collected_at"
    ) == [
        ("A", "Lyon", 1.0, None, "2024-07-01 00:00:00"),
        ("B", "Nice", 2.0, "places", "2024-07-01 00:00:00"),
        ("E", "Lyon", None, None, "2024-07-01 00:00:00"),
    ]


@pytest.fixture
def two_cities(on_disk):
    return on_disk(
        make_snapshot_file(
            "restaurants_diverse_20240603_080000.csv",
            [make_listing(name="monday")],
            day=-5,
        ),
        make_snapshot_file(
            "restaurants_diverse_20240601_080000.csv",
            [make_listing(name="copied late")],
            day=-4,
        ),
        make_snapshot_file(
            "restaurants_standard_20240630_080000.csv",
            [make_listing(name="friday")],
            day=-1,
        ),
        make_snapshot_file(
            "reviews_standard_20240602_080000.csv",
            [review(text="tie, greater name")],
            day=-2,
        ),
        make_snapshot_file(
            "reviews_standard_20240601_080000.csv", [review(text="tie")] * 2, day=-2
        ),
        make_snapshot_file(
            "reviews_diverse_20240630_080000.csv.tmp", [review(text="unfinished")]
        ),
        make_snapshot_file(
            "restaurants_standard_20240630_080000.csv",
            [make_listing()],
            "Nice",
            day=-0.99,
        ),
    )


def test_load_selects_files_by_family_priority_then_modification_time(
    two_cities, warehouse
):
    selection = folders.latest_snapshot(two_cities)
    load.load_snapshots(selection, warehouse, NOW)
    result = load.load_snapshots(selection, warehouse, NOW)

    assert values(warehouse.read("raw_restaurants"), "city", "name") == [
        ("Lyon", "copied late")
    ]
    assert values(warehouse.read("raw_reviews"), "text") == ["tie", "tie"]
    assert result.row_counts == {"restaurants": 1, "reviews": 2}
    assert values(result.skipped_cities, "city", "reviews_file") == [("Nice", None)]


def test_only_selected_files_are_scanned(two_cities):
    is_selected = F.col("file_name") == "reviews_standard_20240601_080000.csv"

    def read_with_missing_files(is_missing):
        files = two_cities.withColumn(
            "location", F.concat("location", F.when(is_missing, ".gone").otherwise(""))
        )
        return values(
            load.read_selected_files(folders.latest_snapshot(files), "reviews", NOW),
            "text",
        )

    assert read_with_missing_files(~is_selected) == ["tie", "tie"]
    with pytest.raises(PythonException, match="FileNotFoundError"):
        read_with_missing_files(is_selected)


def test_family_priority_is_configurable(two_cities):
    selection = folders.latest_snapshot(two_cities, families=["standard", "diverse"])
    assert values(load.read_selected_files(selection, "restaurants", NOW), "name") == [
        "friday"
    ]


def test_latest_run_excludes_reviews_from_earlier_runs(two_cities, warehouse):
    result = load.load_snapshots(folders.latest_run(two_cities), warehouse, NOW)
    assert result.row_counts == {"restaurants": 2, "reviews": 0}


def test_load_without_loadable_cities_raises_and_preserves_tables(
    two_cities, warehouse
):
    load.load_snapshots(folders.latest_snapshot(two_cities), warehouse, NOW)
    with pytest.raises(load.NothingToLoad):
        load.load_snapshots(
            folders.latest_snapshot(two_cities.filter("city = 'Nice'")), warehouse, NOW
        )
    assert warehouse.read("raw_reviews").count() == 2


def test_file_exactly_at_max_age_is_stale(two_cities):
    assert values(check_freshness(two_cities, NOW), "city", "status") == [
        ("Lyon", "warning"),
        ("Nice", "fresh"),
    ]
    assert values(
        check_freshness(two_cities, NOW, timedelta(hours=25)), "recent_files"
    ) == [1, 1]


def test_backfill_is_idempotent_and_partitions_by_day(two_cities, warehouse):
    load.backfill_reviews(two_cities.filter("file_name LIKE '%0601%'"), warehouse, NOW)
    load.backfill_reviews(two_cities, warehouse, NOW)
    history = load.backfill_reviews(two_cities, warehouse, NOW)

    assert values(history, "snapshot_day") == [
        date(2024, 6, 1),
        date(2024, 6, 1),
        date(2024, 6, 2),
    ]
    assert (
        len(
            list(
                Path(warehouse.root).glob(
                    "tables/review_history/*/snapshot_day=2024-06-02"
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize("place", ["archive", "folder"])
def test_latest_file_is_selected_even_if_empty(spark, warehouse, on_disk, place):
    archive = [
        make_snapshot_file("restaurants_standard_1.csv", [make_listing()]),
        make_snapshot_file("reviews_standard_1.csv", [review()], day=-1),
        make_snapshot_file("reviews_standard_2.csv", ""),
    ]
    table = make_table(spark, "snapshot_files", archive)
    files = (
        on_disk(*archive)
        if place == "folder"
        else folders.unpack_files(table, warehouse.folder("files"))
    )
    result = load.load_snapshots(folders.latest_snapshot(files), warehouse, NOW)
    assert result.row_counts == {"restaurants": 1, "reviews": 0}
