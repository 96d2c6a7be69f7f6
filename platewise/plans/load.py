"""Jobs that load CSV snapshots into the warehouse's raw tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.functions.times import parse_run_stamp
from platewise.operators.flatten import STANDARD_SOURCE
from platewise.schemas import RAW_REVIEWS, TABLES, TEXT, TIMESTAMP, struct_of
from platewise.session import run_concurrently
from platewise.sources import folders
from platewise.sources.csv_snapshots import WRITE_OPTIONS, SnapshotReader
from platewise.sources.folders import ENTITIES
from platewise.sources.storage import Folder, checkpoint
from platewise.sources.tables import create_settings_table
from platewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REVIEW_SNAPSHOT_PATTERN = r"^reviews_(standard|diverse)_(\d{8}_\d{6})\.csv\z"
REVIEW_HISTORY_SCHEMA = StructType(
    [*struct_of(path=TEXT, family=TEXT, snapshot_ts=TIMESTAMP), *RAW_REVIEWS]
)
COLD_START_MARKER = "_started_from.txt"


class NothingToLoad(RuntimeError):
    """Raised when no city has the files required for a load."""


@dataclass(frozen=True)
class LoadResult:
    """The row count of each raw table after a load, and the cities skipped because of a missing file."""

    row_counts: dict[str, int]
    skipped_cities: DataFrame


def metadata_defaults(now: datetime) -> dict[str, str]:
    """Return defaults for the two metadata columns missing from older snapshots."""
    return {"collected_at": now.isoformat(sep=" "), "data_source": STANDARD_SOURCE}


def read_selected_files(
    file_selection: DataFrame, entity: str, now: datetime
) -> DataFrame:
    """Read the entity's selected file for every loadable city, using the raw table's schema."""
    reader = SnapshotReader(TABLES[f"raw_{entity}"], metadata_defaults(now))
    return reader.read(folders.get_selected_files(file_selection, entity))


def load_snapshots(
    file_selection: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    entities: Sequence[str] = ENTITIES,
    allow_empty: bool = False,
) -> LoadResult:
    """Overwrite the raw tables with the selected files, and record each city's files in `chosen_files`.

    If no city is loadable, raise `NothingToLoad` instead of emptying the raw tables, unless `allow_empty` is set.
    """
    file_selection = checkpoint(file_selection)
    loadable_count, city_count = file_selection.agg(
        F.count_if("loadable"), F.count("*")
    ).first()
    if not loadable_count and not allow_empty:
        raise NothingToLoad(
            f"None of {city_count} cities has both a restaurants and a reviews snapshot"
        )

    def load_entity(entity: str) -> int:
        row_count = warehouse.replace(
            f"raw_{entity}", read_selected_files(file_selection, entity, now)
        ).count()
        log.info("Loaded %d %s of %d cities", row_count, entity, loadable_count)
        return row_count

    report, *row_counts = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.replace,
            "chosen_files",
            folders.describe_file_selection(file_selection),
        ),
        *(partial(load_entity, entity) for entity in entities),
    )
    if loadable_count < city_count:
        log.warning(
            "%d cities lack a restaurants or reviews file; see the table chosen_files",
            city_count - loadable_count,
        )
    return LoadResult(
        dict(zip(entities, row_counts)), report.filter(~F.col("loadable"))
    )


def backfill_reviews(
    listing: DataFrame, warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Append review snapshots that have not been loaded yet to the history table, and return that table.

    The table is partitioned by `snapshot_day`. Each file is loaded in a single write, so the table's
    `path` column is enough to track which files have been loaded.
    """
    history = warehouse.table("review_history", partition_by=["snapshot_day"])
    family, run_stamp = (
        F.regexp_extract("file_name", REVIEW_SNAPSHOT_PATTERN, group)
        for group in (1, 2)
    )
    files = listing.select(
        "path",
        "city",
        "location",
        family.alias("family"),
        parse_run_stamp(run_stamp).alias("snapshot_ts"),
    ).filter(F.isnotnull("snapshot_ts"))
    if history.exists():
        files = checkpoint(
            files.join(history.read().select("path").distinct(), "path", "left_anti")
        )
    reviews = SnapshotReader(REVIEW_HISTORY_SCHEMA, metadata_defaults(now)).read(files)
    history.append(
        reviews.withColumn("snapshot_day", F.col("snapshot_ts").cast("date"))
    )
    return history.read()


def write_starter_files(
    restaurants: DataFrame, reviews: DataFrame, folder: str
) -> None:
    """Export the two raw tables as `restaurants.csv` and `reviews.csv` for bootstrapping a new warehouse."""
    run_concurrently(
        restaurants.sparkSession,
        partial(restaurants.write.csv, f"{folder}/restaurants.csv", **WRITE_OPTIONS),
        partial(reviews.write.csv, f"{folder}/reviews.csv", **WRITE_OPTIONS),
    )


def bootstrap_from_starter_files(warehouse: Warehouse, folder: str) -> bool:
    """Create the raw tables if the warehouse is empty and both starter files exist. Return whether they were created.

    Both tables are required, so a bootstrap that was interrupted after writing only one is rerun. Unlike snapshots,
    starter files have no missing-value markers: only an empty, unquoted field is null.
    """
    starter_folder = Folder(warehouse.spark, folder)
    root = Folder(warehouse.spark, warehouse.root)
    existing_tables = set(warehouse.table_names())
    has_marker = root.exists(COLD_START_MARKER)
    is_incomplete = has_marker and existing_tables < {
        f"raw_{entity}" for entity in ENTITIES
    }
    if (existing_tables and not is_incomplete) or not all(
        starter_folder.exists(f"{entity}.csv") for entity in ENTITIES
    ):
        return False
    if not has_marker:
        root.create_text(COLD_START_MARKER, folder)

    def load_entity(entity: str) -> None:
        file_rows = [{"location": starter_folder.address(f"{entity}.csv")}]
        reader = SnapshotReader(TABLES[f"raw_{entity}"], missing=())
        warehouse.replace(
            f"raw_{entity}",
            reader.read(
                create_settings_table(
                    warehouse.spark, file_rows, struct_of(location=TEXT)
                )
            ),
        )

    run_concurrently(
        warehouse.spark, *(partial(load_entity, entity) for entity in ENTITIES)
    )
    return True
