"""Build the warehouse models from the raw tables and run data quality checks."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from threading import RLock
from typing import Literal

from pyspark.sql import DataFrame

from platewise.operators import staging, suites
from platewise.operators.declared_checks import WAREHOUSE_CHECKS
from platewise.operators.mart import mart_top_restaurants
from platewise.operators.staging import LENIENT, StagingProfile
from platewise.operators.suites import Check, Tables
from platewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MART_TABLE = "mart_top_restaurants"
SEVERITIES = ("warn", "error")

Severity = Literal["warn", "error"]

# Temp view names are shared across a session. Hold this lock from registering a warehouse's views until they are resolved.
VIEW_LOCK = RLock()


class ChecksFailed(RuntimeError):
    """Raised when data quality checks fail with severity `error`."""


@dataclass(frozen=True)
class SuiteResult:
    """The stored report of a suite, and the names of its failing checks."""

    report: DataFrame
    failing: list[str]


def _build_staging_models(
    warehouse: Warehouse, profile: StagingProfile
) -> dict[str, DataFrame]:
    return {
        "stg_restaurants": staging.stg_restaurants(
            warehouse.read("raw_restaurants"), profile
        ),
        "stg_reviews": staging.stg_reviews(warehouse.read("raw_reviews"), profile),
    }


def _register_views(models: Tables, profile: StagingProfile = LENIENT) -> Tables:
    with VIEW_LOCK:
        for name, df in models.items():
            df.createOrReplaceTempView(f"`{name}{profile.suffix}`")
    return models


def build_models(warehouse: Warehouse, profile: StagingProfile = LENIENT) -> Tables:
    """Overwrite the mart table, and register it and both staging models as temp views.

    The staging models are not materialized. Returns all three models keyed by name.
    """
    staging_models = _build_staging_models(warehouse, profile)
    mart = warehouse.replace(
        MART_TABLE + profile.suffix, mart_top_restaurants(*staging_models.values())
    )
    return _register_views({**staging_models, MART_TABLE: mart}, profile)


def register_models(warehouse: Warehouse, profile: StagingProfile = LENIENT) -> Tables:
    """Register the models from a previous build as temp views, and return them keyed by name."""
    return _register_views(
        {
            **_build_staging_models(warehouse, profile),
            MART_TABLE: warehouse.read(MART_TABLE + profile.suffix),
        },
        profile,
    )


def register_tables(
    warehouse: Warehouse, profile: StagingProfile = LENIENT
) -> dict[str, str]:
    """Register temp views for every warehouse table and for each staging model whose raw table exists.

    Returns a mapping from each name to its type, `table` or `view`. Nothing is written.
    """
    table_types = dict.fromkeys(
        [*warehouse.input_names(), *warehouse.table_names()], "table"
    )
    _register_views({name: warehouse.read(name) for name in table_types})
    for entity, staging_fn in (
        ("restaurants", staging.stg_restaurants),
        ("reviews", staging.stg_reviews),
    ):
        if f"raw_{entity}" in table_types:
            _register_views(
                {f"stg_{entity}": staging_fn(warehouse.read(f"raw_{entity}"), profile)},
                profile,
            )
            table_types[f"stg_{entity}{profile.suffix}"] = "view"
    return table_types


def resolve_suite_tables(
    warehouse: Warehouse, suite: Sequence[Check], profile: StagingProfile = LENIENT
) -> Tables:
    """Return the models and stored or input tables that a suite references, keyed by name and without casting."""
    names = dict.fromkeys(name for check in suite for name in check.tables)
    models = (
        register_models(warehouse, profile)
        if names.keys() & {"stg_restaurants", "stg_reviews", MART_TABLE}
        else {}
    )
    return {
        name: models[name] if name in models else warehouse.read(name, as_found=True)
        for name in names
    }


def store_failures(
    warehouse: Warehouse, tables: Tables, suite: Sequence[Check] = WAREHOUSE_CHECKS
) -> DataFrame:
    """Replace the table of violations. It is partitioned by `check`, as in `stg_reviews.not_null.place_id`."""
    return warehouse.replace(
        "check_failures", suites.failures(tables, suite), partition_by=["check"]
    )


def run_checks(
    warehouse: Warehouse,
    tables: Tables,
    suite: Sequence[Check] = WAREHOUSE_CHECKS,
    severity: Severity = "warn",
    keep_failures: bool = True,
) -> SuiteResult:
    """Run a suite and store its report, along with the failing records if `keep_failures` is set.

    With severity `warn`, failing checks are logged. With `error`, they raise `ChecksFailed` after all results are stored.
    """
    if severity not in SEVERITIES:
        raise ValueError(
            f"Unknown severity {severity!r}; choose from {', '.join(SEVERITIES)}"
        )
    if keep_failures:
        report = suites.report_from_failures(
            store_failures(warehouse, tables, suite), suite
        )
    else:
        report = suites.quality_report(tables, suite)
    report = warehouse.replace("check_report", report)
    failing_names = sorted(
        f"{row.table_name}.{row.check_name}.{row.column_name}"
        for row in report.collect()
        if row.failures
    )
    if failing_names:
        message = f"{len(failing_names)} of {len(suite)} checks fail: {', '.join(failing_names)}"
        if severity == "error":
            raise ChecksFailed(message)
        log.warning(message)
    return SuiteResult(report, failing_names)
