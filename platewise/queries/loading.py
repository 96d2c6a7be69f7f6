"""Queries that select, load and publish snapshot files and refresh the scorecard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import quality
from platewise.plans import collect, inventory, load, refresh
from platewise.plans.build import MART_TABLE
from platewise.queries import AS_OF
from platewise.schemas import RAW_REVIEWS
from platewise.sources import folders
from platewise.sources.csv_snapshots import SnapshotReader
from platewise.sources.storage import scratch_folder
from platewise.sources.tables import read_table, read_tables
from platewise.sources.warehouse import Warehouse


def _unpack_snapshot_files(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Extract the archived files into warehouse data folders and return the file listing."""
    return folders.unpack_files(
        read_table(warehouse.spark, data_dir, "snapshot_files"),
        warehouse.folder("files"),
    )


def _load_latest(
    spark: SparkSession, data_dir: str, entity: str, now: datetime
) -> DataFrame:
    warehouse = Warehouse(spark)
    selected_files = folders.latest_snapshot(
        _unpack_snapshot_files(warehouse, data_dir)
    )
    load.load_snapshots(selected_files, warehouse, now, [entity], allow_empty=True)
    return warehouse.read(f"raw_{entity}")


def latest_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants file and reviews file that a load would select for each city."""
    return folders.describe_file_selection(
        folders.latest_snapshot(read_table(spark, data_dir, "snapshot_files"))
    )


def snapshot_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Check which city folders received a new data file in the last 24 hours."""
    return quality.check_freshness(read_table(spark, data_dir, "snapshot_files"), now)


def load_latest_restaurants(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Overwrite the raw restaurants table with each city's latest snapshot and return it."""
    return _load_latest(spark, data_dir, "restaurants", now)


def load_latest_reviews(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Overwrite the raw reviews table with each city's latest snapshot and return it."""
    return _load_latest(spark, data_dir, "reviews", now)


def backfill_snapshot_reviews(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Backfill all review snapshots into one history table that records each row's source file."""
    warehouse = Warehouse(spark)
    return load.backfill_reviews(
        _unpack_snapshot_files(warehouse, data_dir), warehouse, now
    ).drop("snapshot_day")


def publish_snapshot_csv(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Publish all reviews as one CSV snapshot per city and read them back as a consumer would."""
    reviews = read_table(spark, data_dir, "raw_reviews")
    root = collect.publish_snapshot(
        reviews, "reviews", now, scratch_folder(spark, "published")
    )
    return SnapshotReader(RAW_REVIEWS).read(folders.list_files(spark, root))


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load the latest snapshot files, rebuild and validate the warehouse, and return its scorecard."""
    warehouse = Warehouse(spark)
    refresh.rebuild_warehouse(
        _unpack_snapshot_files(warehouse, data_dir), warehouse, now, allow_empty=True
    )
    return warehouse.read(MART_TABLE)


def daily_refresh(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the full daily pipeline, from landed API responses through CSV snapshots, and return the scorecard."""
    warehouse = Warehouse(spark)
    refresh.daily_refresh(
        read_table(spark, data_dir, "api_responses"), warehouse, now, allow_empty=True
    )
    return warehouse.read(MART_TABLE)


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, build and test the warehouse, and return the run log. Any failed check fails the run."""
    raw_tables = read_tables(spark, data_dir, "raw_restaurants", "raw_reviews")
    run = refresh.gated_refresh(*raw_tables, Warehouse(spark))
    return run.rows().select(
        "step_no", "step", "status", "amount", "overall_status", "duration_seconds"
    )


def query_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a warehouse with batch and streaming jobs, reopen it, and count rows and places per table in SQL."""
    warehouse = Warehouse(spark)
    table_names = (
        "raw_restaurants",
        "raw_reviews",
        "restaurant_snapshots",
        "function_invocations",
    )
    inventory.populate_warehouse(*read_tables(spark, data_dir, *table_names), warehouse)
    return inventory.reconcile(spark, warehouse.root, inventory.PUBLISHED_TABLES)
