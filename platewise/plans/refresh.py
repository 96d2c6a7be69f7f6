"""End-to-end pipelines that build and validate the scorecard.

An error in a step aborts the run before the next step writes anything, and is raised after the run status has been
recorded. Every step overwrites its output, so an interrupted run is safe to restart.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators import quality
from platewise.operators.declared_checks import WAREHOUSE_CHECKS
from platewise.operators.selection import STANDARD_CAP
from platewise.operators.staging import LENIENT, StagingProfile
from platewise.operators.suites import Check
from platewise.plans import incremental
from platewise.plans.build import MART_TABLE, build_models, run_checks
from platewise.plans.collect import STANDARD_COLLECTOR
from platewise.plans.load import load_snapshots
from platewise.plans.run_record import RunRecord, Step
from platewise.sources import folders
from platewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_LOGGED_CITIES = 20


def _warn_if_any(step: Step, issue_count: int) -> None:
    step.amount, step.status = issue_count, "warning" if issue_count else "success"


def _load_build_and_check(
    run: RunRecord,
    file_selection: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    profile: StagingProfile,
    allow_empty: bool,
) -> None:
    with run.step("load") as step:
        step.amount = sum(
            load_snapshots(
                file_selection, warehouse, now, allow_empty=allow_empty
            ).row_counts.values()
        )
    with run.step("build") as step:
        models = build_models(warehouse, profile)
        step.amount = models[MART_TABLE].count()
    with run.step("test", advisory=True) as step:
        _warn_if_any(step, len(run_checks(warehouse, models).failing))


def rebuild_warehouse(
    listing: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    profile: StagingProfile = LENIENT,
    allow_empty: bool = False,
) -> RunRecord:
    """Load each city's latest snapshot files, rebuild the mart and report failed checks as warnings."""
    with RunRecord(warehouse, "rebuild", ["load", "build", "test"]) as run:
        _load_build_and_check(
            run, folders.latest_snapshot(listing), warehouse, now, profile, allow_empty
        )
    return run


def daily_refresh(
    responses: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    cap: int = STANDARD_CAP,
    destination: str | None = None,
    profile: StagingProfile = LENIENT,
    allow_empty: bool = False,
) -> RunRecord:
    """Collect new or changed standard runs, load each city's latest run, then rebuild and validate the mart.

    Files are selected from the run state table rather than a directory listing. Failed checks only produce warnings,
    as do stale cities, whose latest snapshot timestamp is over a day old. The `freshness` table lists all stale cities.
    """
    with RunRecord(
        warehouse, "daily", ["collect", "load", "build", "test", "freshness"]
    ) as run:
        with run.step("collect") as step:
            collected_runs = incremental.collect_new_runs(
                responses, [incremental.standard(cap)], warehouse, destination
            )
            step.amount = collected_runs.agg(F.sum("restaurants")).first()[0] or 0
        manifest = incremental.current_snapshots(warehouse, STANDARD_COLLECTOR)
        _load_build_and_check(
            run, folders.latest_run(manifest), warehouse, now, profile, allow_empty
        )
        with run.step("freshness", advisory=True) as step:
            freshness = warehouse.replace(
                "freshness", quality.check_freshness(manifest, now)
            )
            stale_cities = freshness.filter(F.col("status") == "warning")
            _warn_if_any(step, stale_cities.count())
            if step.amount:
                city_names = ", ".join(
                    row.city
                    for row in stale_cities.orderBy("city").take(MAX_LOGGED_CITIES)
                )
                log.warning(
                    "%d cities have no recent snapshot, among them: %s",
                    step.amount,
                    city_names,
                )
    return run


def gated_refresh(
    restaurants: DataFrame,
    reviews: DataFrame,
    warehouse: Warehouse,
    profile: StagingProfile = LENIENT,
    suite: Sequence[Check] = WAREHOUSE_CHECKS,
) -> RunRecord:
    """Overwrite both raw tables, then rebuild and validate the mart. A failed check fails and stops the run."""
    with RunRecord(warehouse, "gated", ["load", "build", "test", "sanity"]) as run:
        with run.step("load") as step:
            raw_tables = warehouse.replace_all(
                raw_restaurants=restaurants, raw_reviews=reviews
            )
            step.amount = sum(df.count() for df in raw_tables.values())
        with run.step("build") as step:
            models = build_models(warehouse, profile)
            step.amount = models[MART_TABLE].count()
        with run.step("test") as step:
            step.amount = len(run_checks(warehouse, models, suite).failing)
            if step.amount:
                step.status, run.succeeded = "failed", False
        if run.succeeded:
            with run.step("sanity") as step:
                result = quality.sanity_checks(
                    models[MART_TABLE], models["stg_reviews"]
                ).first()
                step.amount, step.status = (
                    result.sentiment_consistency_issues,
                    result.status,
                )
    return run
