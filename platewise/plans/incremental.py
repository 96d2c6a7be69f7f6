"""Incremental collection of runs that are new or have new responses.

The `collected_runs` state table records the inputs of each completed run. Change detection reads only the keys of the
landed responses, so unchanged runs are not parsed and their snapshots are not rewritten. The state table is written
last: after an interruption, the same runs are still pending and their snapshots are overwritten.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import or_default
from platewise.functions.times import timestamp_ntz_literal
from platewise.operators import enrichment
from platewise.operators.keyed import broadcast_if_small, skew_safe_join, union_batches
from platewise.operators.selection import DEFAULT_BUSINESS_LIMIT, STANDARD_CAP
from platewise.plans.collect import (
    BUSINESS_COLLECTOR,
    DIVERSE_COLLECTOR,
    STANDARD_COLLECTOR,
    CollectionResult,
    Collector,
    get_output_roots,
)
from platewise.plans.merge import cumulative_periods
from platewise.session import run_concurrently
from platewise.sources.csv_snapshots import empty_snapshot_csv
from platewise.sources.folders import ENTITIES, file_location, snapshot_name
from platewise.sources.responses import (
    RUN_KEY,
    validate_and_materialize,
    get_rejected_responses,
)
from platewise.sources.storage import checkpoint
from platewise.sources.warehouse import Warehouse

COLLECTED_RUNS_TABLE = "collected_runs"
REJECTS_TABLE = "collection_rejects"

# A run is up to date if its stored state matches the landed responses on all of these columns.
RUN_STATE_COLUMNS = (*RUN_KEY, "responses", "last_response_id", "settings")


@dataclass(frozen=True)
class CollectionSpec:
    """A collector, its function for selecting places from responses, and that function's serialized `settings`."""

    collector: Collector
    select: Callable[[DataFrame], DataFrame]
    settings: str


def standard(cap: int = STANDARD_CAP) -> CollectionSpec:
    """Return the spec for standard runs, limited to `cap` places each."""
    return CollectionSpec(
        STANDARD_COLLECTOR, partial(enrichment.standard_places, cap=cap), f"cap={cap}"
    )


def diverse(strategies: DataFrame) -> CollectionSpec:
    """Return the spec for diverse runs. `strategies` is collected to the driver, so it must be small."""
    digest = hashlib.sha256(repr(sorted(strategies.collect())).encode()).hexdigest()[
        :16
    ]
    return CollectionSpec(
        DIVERSE_COLLECTOR,
        partial(enrichment.diverse_places, strategies=strategies),
        f"strategies={digest}",
    )


def business(keep: int = DEFAULT_BUSINESS_LIMIT) -> CollectionSpec:
    """Return the spec for runs against the secondary source, limited to the top `keep` businesses each."""
    return CollectionSpec(
        BUSINESS_COLLECTOR,
        partial(enrichment.reviewed_businesses, count=keep),
        f"keep={keep}",
    )


def collect_new_runs(
    responses: DataFrame,
    specs: Sequence[CollectionSpec],
    warehouse: Warehouse,
    destination: str | None = None,
) -> DataFrame:
    """Collect runs with new responses or changed settings, and return their updated state rows.

    For each run, `responses` must contain either all landed responses or none; omitted runs are left for a later call.
    Invalid responses are written to `collection_rejects`. A snapshot is truncated if its run no longer has any rows.
    """
    spark = warehouse.spark
    pending_runs = checkpoint(
        _find_pending_runs(responses, specs, warehouse, destination)
    )
    # Old runs rarely change, so this lower bound lets the scan skip their files.
    min_snapshot_ts = pending_runs.agg(F.min("snapshot_ts")).first()[0]
    recent_responses = (
        responses.filter(F.col("snapshot_ts") >= timestamp_ntz_literal(min_snapshot_ts))
        if min_snapshot_ts
        else responses.limit(0)
    )
    endpoints = list(
        dict.fromkeys(
            endpoint for spec in specs for endpoint in spec.collector.endpoints
        )
    )
    validated = validate_and_materialize(
        skew_safe_join(
            recent_responses,
            broadcast_if_small(pending_runs.select(*RUN_KEY)),
            RUN_KEY,
            "left_semi",
        ),
        endpoints,
    )
    should_write = (
        bool(min_snapshot_ts) or not warehouse.table(COLLECTED_RUNS_TABLE).exists()
    )

    def run_collector(spec: CollectionSpec) -> CollectionResult:
        roots = list(
            dict.fromkeys(
                get_output_roots(warehouse, spec.collector.prefix, destination)
            )
        )
        result = CollectionResult(
            spec.collector, checkpoint(spec.select(validated)), roots[0]
        )
        if should_write:
            run_concurrently(
                spark,
                *(
                    partial(result.write, entity, root)
                    for entity in ENTITIES
                    for root in roots
                ),
            )
        return result

    rejected, *results = run_concurrently(
        spark,
        partial(checkpoint, get_rejected_responses(validated)),
        *(partial(run_collector, spec) for spec in specs),
    )
    completed_runs = checkpoint(_summarize_runs(pending_runs, rejected, results))
    if should_write:
        truncate_jobs = _build_truncate_jobs(
            results, completed_runs, warehouse, destination
        )
        run_concurrently(
            spark,
            partial(warehouse.table(REJECTS_TABLE).upsert, rejected),
            *truncate_jobs,
        )
        warehouse.table(COLLECTED_RUNS_TABLE).upsert(completed_runs)
    return completed_runs


def catch_up(
    responses: DataFrame,
    specs: Sequence[CollectionSpec],
    warehouse: Warehouse,
    batches: int,
) -> DataFrame:
    """Collect a backlog in `batches` arrival-time periods and return the state of all runs."""
    for cumulative_batch in cumulative_periods(responses, "received_at", batches):
        collect_new_runs(cumulative_batch, specs, warehouse)
    return warehouse.read(COLLECTED_RUNS_TABLE)


def current_snapshots(warehouse: Warehouse, collector: Collector) -> DataFrame:
    """List the collector's non-empty snapshots from the state table, using the run timestamp as `modified_at`.

    An empty snapshot yields a row with a null `file_name`, so every city with a run is listed.
    """
    city = F.col("city")
    snapshot_ts = F.col("snapshot_ts")
    file_name = F.col("file_name")
    file_names = (
        F.when(F.col(entity) > 0, snapshot_name(entity, collector.family, snapshot_ts))
        for entity in ENTITIES
    )
    runs = enrichment.filter_by_collector(
        warehouse.read(COLLECTED_RUNS_TABLE), collector.name
    )
    return runs.select(
        city,
        snapshot_ts.alias("modified_at"),
        F.explode(F.array(*file_names)).alias("file_name"),
    ).select(
        "*",
        F.concat_ws("/", city, file_name).alias("path"),
        file_location(
            warehouse.spark, warehouse.folder(collector.prefix), city, file_name
        ),
    )


def _find_pending_runs(
    responses: DataFrame,
    specs: Sequence[CollectionSpec],
    warehouse: Warehouse,
    destination: str | None,
) -> DataFrame:
    """Return `RUN_STATE_COLUMNS` for runs that are new or were recorded with fewer responses or different settings."""
    settings_cases = (
        F.when(F.col("collector") == spec.collector.name, spec.settings)
        for spec in specs
    )
    landed_runs = (
        responses.filter(
            F.col("collector").isin([spec.collector.name for spec in specs])
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.count_distinct("response_id").alias("responses"),
            F.max("response_id").alias("last_response_id"),
        )
        .withColumn(
            "settings",
            F.concat_ws(" to ", F.coalesce(*settings_cases), F.lit(destination)),
        )
    )
    if not warehouse.table(COLLECTED_RUNS_TABLE).exists():
        return landed_runs
    recorded_runs = warehouse.read(COLLECTED_RUNS_TABLE).select(
        *RUN_KEY, "settings", F.col("responses").alias("recorded")
    )
    joined = landed_runs.join(recorded_runs, [*RUN_KEY, "settings"], "left")
    return joined.filter(F.col("responses") > or_default("recorded", 0)).select(
        *RUN_STATE_COLUMNS
    )


def _summarize_runs(
    pending_runs: DataFrame, rejected: DataFrame, results: Sequence[CollectionResult]
) -> DataFrame:
    """Add the rejected response count, snapshot row counts and status to each pending run."""
    indicator_dfs = [rejected.select(*RUN_KEY, F.lit(1).alias("rejected"))]
    for result in results:
        run_columns = F.lit(result.collector.name).alias("collector"), F.col(
            result.collector.city
        ).alias("city")
        indicator_dfs += [
            getattr(result, name).select(
                *run_columns, "snapshot_ts", F.lit(1).alias(name)
            )
            for name in ENTITIES
        ]
    count_columns = ("rejected", *ENTITIES)
    counts = (
        union_batches(indicator_dfs)
        .groupBy(*RUN_KEY)
        .agg(*(F.count(name).alias(name) for name in count_columns))
    )
    status = F.when(F.col("restaurants") > 0, "collected").otherwise("empty")
    return (
        pending_runs.join(counts, list(RUN_KEY), "left")
        .fillna(0, count_columns)
        .withColumn("status", status)
    )


def _build_truncate_jobs(
    results: Sequence[CollectionResult],
    completed_runs: DataFrame,
    warehouse: Warehouse,
    destination: str | None,
) -> list[Callable[[], None]]:
    """Build one job per output root to truncate the snapshots for which a run produced no rows."""
    empty_runs_by_root: dict[str, dict[tuple[str, str | None], DataFrame]] = {}
    for collector in (result.collector for result in results):
        runs = enrichment.filter_by_collector(completed_runs, collector.name)
        empty_runs = {
            (entity, collector.family): runs.filter(F.col(entity) == 0)
            for entity in ENTITIES
        }
        for root in get_output_roots(warehouse, collector.prefix, destination):
            empty_runs_by_root.setdefault(root, {}).update(empty_runs)
    return [
        partial(empty_snapshot_csv, empty_runs, root)
        for root, empty_runs in empty_runs_by_root.items()
    ]
