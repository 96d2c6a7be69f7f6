"""Populate a new warehouse from a backlog and reconcile the tables it exposes to SQL."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.text import or_default
from platewise.functions.times import parse_timestamp
from platewise.operators.keyed import skew_safe_join, union_batches
from platewise.plans import build, merge
from platewise.plans.build import MART_TABLE
from platewise.schemas import BOOLEAN, LONG, TEXT, struct_of
from platewise.session import run_concurrently
from platewise.sources.tables import create_settings_table
from platewise.sources.warehouse import Warehouse
from platewise.streaming.invocations import track_run_metrics
from platewise.streaming.reviews import track_scorecard
from platewise.streaming.runner import feed_backlog

# Analyst-facing tables created by `populate_warehouse`. Its other tables hold internal job state.
PUBLISHED_TABLES = (
    "raw_restaurants",
    "raw_reviews",
    "stg_restaurants",
    "stg_reviews",
    MART_TABLE,
    "check_failures",
    "current_restaurants",
    "run_metrics",
    "live_scorecard",
)


def populate_warehouse(
    restaurants: DataFrame,
    reviews: DataFrame,
    observations: DataFrame,
    invocations: DataFrame,
    warehouse: Warehouse,
    batches: int = 2,
) -> None:
    """Build and check the models in a new warehouse, and backfill its merged tables in the given number of batches."""

    def build_and_check() -> None:
        build.store_failures(warehouse, build.build_models(warehouse))

    def merge_observations() -> None:
        for batch in merge.split_into_periods(observations, "arrived_at", batches):
            merge.merge_observations(batch, warehouse)

    warehouse.replace_all(raw_restaurants=restaurants, raw_reviews=reviews)
    timestamped_reviews = reviews.withColumn(
        "arrived_at", parse_timestamp(F.col("collected_at"))
    )
    streams = (
        (invocations, "function_invocations", track_run_metrics),
        (timestamped_reviews, "raw_reviews", track_scorecard),
    )
    replay_jobs = (
        partial(
            feed_backlog,
            merge.split_into_periods(df, "arrived_at", batches),
            table,
            warehouse,
            start_stream,
        )
        for df, table, start_stream in streams
    )
    run_concurrently(warehouse.spark, build_and_check, merge_observations, *replay_jobs)


def reconcile(
    spark: SparkSession, root: str, table_names: Sequence[str] | None = None
) -> DataFrame:
    """Register the warehouse at `root` for SQL and return counts for the given tables (all by default).

    Each table is reported with its `kind` and `n_rows`. For tables with a `place_id` column, `places` counts its
    distinct values and `places_in_mart` counts those that also appear in the scorecard.
    """
    with build.VIEW_LOCK:
        table_kinds = build.register_tables(Warehouse(spark, root))
        tables = {name: spark.sql(f"SELECT * FROM `{name}`") for name in table_kinds}
    has_place_id = {
        name: "place_id" in tables[name].columns for name in table_names or table_kinds
    }

    def count_rows_by_place(name: str) -> DataFrame:
        place_id = (
            F.col("place_id") if "place_id" in tables[name].columns else F.lit(None)
        ).cast(TEXT)
        return (
            tables[name]
            .groupBy(F.lit(name).alias("table_name"), place_id.alias("place_id"))
            .count()
        )

    metadata_rows = (
        {"table_name": name, "kind": table_kinds[name], "has_places": has_column}
        for name, has_column in has_place_id.items()
    )
    schema = struct_of(
        table_name=TEXT, kind=TEXT, has_places=BOOLEAN, place_id=TEXT, count=LONG
    )
    table_metadata = create_settings_table(spark, metadata_rows, schema)
    scored_places = (
        tables.get(MART_TABLE, table_metadata)
        .select("place_id", F.lit(True).alias("is_scored"))
        .distinct()
    )
    return (
        skew_safe_join(
            union_batches([table_metadata, *map(count_rows_by_place, has_place_id)]),
            scored_places,
            ["place_id"],
        )
        .groupBy("table_name")
        .agg(
            F.max("kind").alias("kind"),
            or_default(F.sum("count"), 0).alias("n_rows"),
            F.when(F.bool_or("has_places"), F.count("place_id")).alias("places"),
            F.when(F.bool_or("has_places"), F.count("is_scored")).alias(
                "places_in_mart"
            ),
        )
    )
