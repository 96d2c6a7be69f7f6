"""Upsert keys and merge rules that reduce each keyed table's batches to its current rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators import history
from platewise.operators.keyed import latest_per_key
from platewise.operators.mart import LISTING_COLUMNS
from platewise.sources.folders import best_choice
from platewise.sources.responses import RUN_KEY

# Internal column identifying the upsert that wrote a row. Dropped on read.
REVISION_COLUMN = "_revision"

# Key columns of the tables with last-write-wins semantics.
UPSERT_KEYS = {
    "collected_runs": RUN_KEY,
    "collection_rejects": ["response_id"],
    "error_slots": ["function_name", "slot"],
    "live_scorecard": LISTING_COLUMNS,
    "rating_flags": ["place_id"],
    "run_metrics": ["function_name", "window_start"],
    "weekly_sentiment": ["city", "window_start"],
}


def _get_latest_revisions(key: list[str], rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, key, REVISION_COLUMN)


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("responses", "records"))
    return counts.groupBy("endpoint", "received_date", "outcome").agg(*sums)


MERGE_RULES = {
    **{name: partial(_get_latest_revisions, key) for name, key in UPSERT_KEYS.items()},
    "best_files": best_choice,
    "current_restaurants": history.combine_current_restaurants,
    "current_reviews": history.combine_current_reviews,
    "recent_ratings": history.two_latest_ratings,
    "response_counts": _sum_daily_counts,
    "unmerged_restaurants": _deduplicate,
    "unmerged_reviews": _deduplicate,
}
