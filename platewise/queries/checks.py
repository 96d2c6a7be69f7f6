"""Data quality checks for the raw tables and the models built from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import mart, quality, staging, suites
from platewise.operators.declared_checks import RAW_CHECKS, WAREHOUSE_CHECKS
from platewise.operators.suites import Check
from platewise.plans import build
from platewise.sources.tables import read_table, read_tables
from platewise.sources.warehouse import Warehouse


def quality_report(
    spark: SparkSession,
    data_dir: str,
    suite: Sequence[Check] = WAREHOUSE_CHECKS,
    severity: build.Severity = "warn",
) -> DataFrame:
    """Return the result of every declared check on both staging models and the mart."""
    warehouse = Warehouse(spark, data_dir=data_dir)
    return build.run_checks(
        warehouse, build.build_models(warehouse), suite, severity, keep_failures=False
    ).report


def store_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the violations of every declared check, and return them."""
    warehouse = Warehouse(spark, data_dir=data_dir)
    return build.store_failures(warehouse, build.build_models(warehouse)).drop("check")


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results for the raw tables of both sources."""
    tables = build.resolve_suite_tables(Warehouse(spark, data_dir=data_dir), RAW_CHECKS)
    return suites.quality_report(tables, RAW_CHECKS)


def warehouse_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, then check that the mart is non-empty and sentiment labels match star ratings."""
    models = build.build_models(Warehouse(spark, data_dir=data_dir))
    return quality.sanity_checks(models[build.MART_TABLE], models["stg_reviews"])


def unused_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw reviews that are excluded from the scorecard, and count them by restaurant and reason."""
    unused = mart.unused_reviews(
        *read_tables(spark, data_dir, "raw_restaurants", "raw_reviews")
    )
    quarantined = Warehouse(spark).replace("quarantined_reviews", unused)
    return quarantined.groupBy("city", "place_id", "restaurant_name", "reason").agg(
        F.count("*").alias("reviews")
    )


def undated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine valid reviews with no usable date for time-series reports, and count them by city and reason."""
    undated = staging.undated_reviews(read_table(spark, data_dir, "raw_reviews"))
    quarantined = Warehouse(spark).replace("undated_reviews", undated)
    return quarantined.groupBy("city", "reason").agg(F.count("*").alias("reviews"))
