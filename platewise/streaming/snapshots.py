"""Streaming queries for snapshots, which may arrive out of order."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.functions.times import utc_now
from platewise.operators import history
from platewise.plans.build import build_models, run_checks
from platewise.plans.load import read_selected_files
from platewise.session import run_concurrently
from platewise.sources import folders
from platewise.sources.storage import checkpoint
from platewise.sources.warehouse import Warehouse
from platewise.streaming.runner import start_stream

SIGNIFICANT_DROP_THRESHOLD = 0.25


def track_rating_drops(
    observations: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    threshold: float = SIGNIFICANT_DROP_THRESHOLD,
) -> StreamingQuery:
    """Flag places whose rating fell by more than `threshold` between their two latest runs.

    Only the two latest ratings per place are stored. Each micro-batch re-evaluates the places it contains
    and sets or clears their flags.
    """
    recent_ratings_table = warehouse.table("recent_ratings", history.two_latest_ratings)

    def update_flags(batch_df: DataFrame, batch_id: int) -> None:
        recent_ratings_table.merge(batch_df, batch_id)
        affected_places = batch_df.select("place_id").distinct()
        rating_pairs = history.pair_latest_ratings(
            recent_ratings_table.read(
                lambda df: df.join(affected_places, "place_id", "left_semi")
            )
        )
        is_significant_drop = F.col("previous_rating") - F.col("rating") > threshold
        warehouse.table("rating_flags").upsert(
            rating_pairs.withColumn("is_raised", is_significant_drop), batch_id
        )

    ratings = observations.select("place_id", "snapshot_ts", "observation_id", "rating")
    return start_stream(ratings, warehouse, "rating_flags", update_flags, every)


def rating_drops(warehouse: Warehouse) -> DataFrame:
    """Return the places currently flagged for a rating drop."""
    return warehouse.read("rating_flags").filter("is_raised").drop("is_raised")


def _reload_cities(
    changed: DataFrame, entity: str, warehouse: Warehouse, now: datetime
) -> None:
    """Overwrite the changed cities' rows from their newly selected files. No other rows are read or written."""
    raw_table = warehouse.table(f"raw_{entity}")
    parsed_df = read_selected_files(changed, entity, now)
    if raw_table.exists():
        raw_table.replace_groups(parsed_df, changed.select("city"))
    else:
        raw_table.replace(parsed_df)


def apply_arrivals(
    files: DataFrame, batch_id: int, warehouse: Warehouse, now: datetime | None = None
) -> None:
    """Ingest a batch of snapshot files with their content, and rebuild the models if any city's selected files change.

    `loaded_files` is written last to make replays safe. Before that write, a replay finds the same stale cities
    and reprocesses them; after it, a replay finds none.
    """
    best_files_table = warehouse.table("best_files", folders.best_choice)
    loaded_files_table = warehouse.table("loaded_files")
    best_in_batch = folders.latest_snapshot(files).select(
        F.inline(F.array(*folders.ENTITIES))
    )
    candidate_files = files.join(best_in_batch.select("path"), "path", "left_semi")
    unpacked_files = folders.unpack_files(
        candidate_files, warehouse.folder(f"arrivals/{batch_id}")
    )
    best_files_table.merge(folders.latest_snapshot(unpacked_files), batch_id)

    selected_files = changed = best_files_table.read().filter("loadable")
    if loaded_files_table.exists():
        changed = checkpoint(selected_files.subtract(loaded_files_table.read()))
        if changed.isEmpty():
            return
    reload_entity = partial(
        _reload_cities, changed, warehouse=warehouse, now=now or utc_now()
    )
    run_concurrently(
        warehouse.spark,
        *(partial(reload_entity, entity) for entity in folders.ENTITIES),
    )
    run_checks(warehouse, build_models(warehouse))
    loaded_files_table.replace(selected_files)


def refresh_on_arrival(
    files: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    now: datetime | None = None,
) -> StreamingQuery:
    """Keep the raw tables and the mart in sync with the best files seen so far. Failed quality checks only warn."""
    return start_stream(
        files,
        warehouse,
        "arrivals",
        partial(apply_arrivals, warehouse=warehouse, now=now),
        every,
    )
