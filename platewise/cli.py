"""Run the platewise jobs. The exit status is 0 if the job succeeded and 1 if it failed."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.times import timestamp_ntz_literal, utc_now
from platewise.operators import (
    listing,
    mart,
    selection,
    staging,
    suites,
    venues,
    work_list,
)
from platewise.operators.declared_checks import RAW_CHECKS, WAREHOUSE_CHECKS
from platewise.plans import (
    build,
    collect,
    dashboard,
    incremental,
    inventory,
    learn,
    load,
    merge,
    refresh,
)
from platewise.queries.catalog import all_queries
from platewise.schemas import SEARCH_STRATEGIES
from platewise.session import build_session
from platewise.sources import folders
from platewise.sources.storage import scratch_folder
from platewise.sources.tables import read_table, create_settings_table, stream_table
from platewise.sources.warehouse import Warehouse
from platewise.streaming import invocations, responses, reviews, snapshots
from platewise.streaming.runner import await_all

log = logging.getLogger(__name__)

# Job name -> (input table, functions that start its streaming queries).
STREAMING_JOBS = {
    "run-metrics": ("function_invocations", [invocations.track_run_metrics]),
    "error-bursts": ("function_invocations", [invocations.track_errors]),
    "responses": ("api_responses", [responses.ingest_responses]),
    "hit-detail-pairs": ("api_responses", [responses.pair_hits_with_details]),
    "unique-reviews": (
        "raw_reviews",
        [reviews.pass_unique_reviews, reviews.set_invalid_reviews_aside],
    ),
    "scorecard": ("raw_reviews", [reviews.track_scorecard]),
    "weekly-sentiment": (
        "raw_reviews",
        [reviews.track_weekly_sentiment, reviews.set_undated_reviews_aside],
    ),
    "rating-drops": ("restaurant_snapshots", [snapshots.track_rating_drops]),
    "arrivals": ("snapshot_files", [snapshots.refresh_on_arrival]),
}
COLLECTORS = ("standard", "diverse", "business")
REVIEW_MODELS = {
    "sentiment": learn.train_sentiment,
    "ratings": learn.train_rating_predictor,
    "topics": learn.discover_topics,
    "aspects": learn.rate_aspects,
}

ARGUMENTS = {
    "--data-dir": {"help": "folder with the input tables as <name>.parquet"},
    "--warehouse": {
        "required": True,
        "help": "folder for stored tables, snapshots and stream checkpoints",
    },
    "--files": {
        "help": "root of the data folders; without it, the snapshot_files table is unpacked"
    },
    "--destination": {
        "help": "file-system address to publish to; without it, nothing is published"
    },
    "--collectors": {
        "nargs": "+",
        "choices": COLLECTORS,
        "default": COLLECTORS,
        "help": "whose runs to collect",
    },
    "--city": {"help": "only the runs of this city"},
    "--since": {
        "type": datetime.fromisoformat,
        "help": "only the runs stamped at this time in UTC or later",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "only the runs stamped before this time in UTC",
    },
    "--cap": {
        "type": int,
        "default": selection.STANDARD_CAP,
        "help": "most places per standard run",
    },
    "--keep": {
        "type": int,
        "default": selection.DEFAULT_BUSINESS_LIMIT,
        "help": "businesses per run, 50 at most",
    },
    "--strategies": {
        "help": "JSON file of search strategies; without it, the search_strategies table"
    },
    "--profile": {
        "choices": staging.PROFILES,
        "default": "lenient",
        "help": "how demanding staging is",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the run's time in UTC, if not the present",
    },
    "--by-run": {
        "action": "store_true",
        "help": "take each city's latest standard run, not its newest files",
    },
    "--suite": {
        "help": "'raw' for the raw tables' checks, or a JSON file; without it, the models' checks"
    },
    "--severity": {
        "choices": build.SEVERITIES,
        "default": "error",
        "help": "what a failing check means",
    },
    "--starters": {
        "help": "folder with restaurants.csv and reviews.csv, for an empty warehouse"
    },
    "--category": {"default": listing.ALL, "help": "rating category to list"},
    "--tier": {"default": listing.ALL, "help": "tier to list"},
    "--min-rating": {"type": float, "default": 0.0, "help": "lowest rating to list"},
    "--search": {"default": "", "help": "piece of the names to list"},
    "--batches": {"type": int, "default": 1, "help": "periods to cut the input into"},
    "--every": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it, the first rows are shown"
    },
    "entity": {"choices": folders.ENTITIES},
    "model": {"choices": [*REVIEW_MODELS, "segments"]},
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "report": {"help": "new folder for the CSV report"},
    "statement": {"help": "a query over the names that the command 'tables' lists"},
    "stream": {"choices": STREAMING_JOBS},
}
STORAGE_ARGS = ("--warehouse", "--data-dir")
SCOPE_ARGS = ("--city", "--since", "--until")
FILTER_ARGS = ("--category", "--tier", "--min-rating", "--search")

Command = Callable[[Namespace, Warehouse], None]
COMMANDS: list[tuple[str, Command, Sequence[str]]] = []


def command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand that accepts the named `ARGUMENTS`. Its docstring becomes the help text."""

    def register(handler: Command) -> Command:
        COMMANDS.append((name, handler, arg_names))
        return handler

    return register


def _data_dir(given: Namespace) -> str:
    if not given.data_dir:
        raise ValueError("This command needs --data-dir")
    return given.data_dir


def _read_input(given: Namespace, warehouse: Warehouse, table_name: str) -> DataFrame:
    return read_table(warehouse.spark, _data_dir(given), table_name)


def _read_responses(given: Namespace, warehouse: Warehouse) -> DataFrame:
    """Read the API responses, filtered by the requested city and time range."""
    responses_df = _read_input(given, warehouse, "api_responses")
    if given.city is not None:
        responses_df = responses_df.filter(F.col("city") == given.city)
    if given.since:
        responses_df = responses_df.filter(
            F.col("snapshot_ts") >= timestamp_ntz_literal(given.since)
        )
    if given.until:
        responses_df = responses_df.filter(
            F.col("snapshot_ts") < timestamp_ntz_literal(given.until)
        )
    return responses_df


def _read_strategies(given: Namespace, warehouse: Warehouse) -> DataFrame:
    if given.strategies:
        strategies = json.loads(Path(given.strategies).read_text(encoding="utf-8"))
        return create_settings_table(warehouse.spark, strategies, SEARCH_STRATEGIES)
    return _read_input(given, warehouse, "search_strategies")


def _list_snapshot_files(given: Namespace, warehouse: Warehouse) -> DataFrame:
    if given.files:
        return folders.list_files(warehouse.spark, given.files)
    archive_df = _read_input(given, warehouse, "snapshot_files")
    return folders.unpack_files(archive_df, scratch_folder(warehouse.spark, "files"))


def _build_filters(given: Namespace) -> listing.Filters:
    return listing.Filters(given.category, given.tier, given.min_rating, given.search)


def _write_or_show(
    df: DataFrame, output_path: str | None, rows_shown: int = 20
) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(rows_shown, truncate=60)


@command(
    "collect",
    *STORAGE_ARGS,
    *SCOPE_ARGS,
    "--collectors",
    "--cap",
    "--strategies",
    "--keep",
    "--destination",
)
def _collect(given: Namespace, warehouse: Warehouse) -> None:
    """Write snapshots for runs that are new or have new responses, and mark those runs as complete."""
    collector_factories = {
        "standard": lambda: incremental.standard(given.cap),
        "diverse": lambda: incremental.diverse(_read_strategies(given, warehouse)),
        "business": lambda: incremental.business(given.keep),
    }
    collectors = [
        factory()
        for name, factory in collector_factories.items()
        if name in given.collectors
    ]
    incremental.collect_new_runs(
        _read_responses(given, warehouse), collectors, warehouse, given.destination
    )


@command("collect-standard", *STORAGE_ARGS, *SCOPE_ARGS, "--cap", "--destination")
def _collect_standard(given: Namespace, warehouse: Warehouse) -> None:
    """Convert responses from standard runs to CSV snapshots, including runs that were already processed."""
    collect.collect_standard(
        _read_responses(given, warehouse), warehouse, given.cap, given.destination
    )


@command("collect-diverse", *STORAGE_ARGS, *SCOPE_ARGS, "--strategies", "--destination")
def _collect_diverse(given: Namespace, warehouse: Warehouse) -> None:
    """Convert responses from diverse runs to CSV snapshots and a diversity report."""
    collect.collect_diverse(
        _read_responses(given, warehouse),
        _read_strategies(given, warehouse),
        warehouse,
        given.destination,
    )


@command("collect-businesses", *STORAGE_ARGS, *SCOPE_ARGS, "--keep", "--destination")
def _collect_businesses(given: Namespace, warehouse: Warehouse) -> None:
    """Convert responses from the business source to CSV snapshots."""
    collect.collect_businesses(
        _read_responses(given, warehouse), warehouse, given.keep, given.destination
    )


@command("outstanding", *STORAGE_ARGS, *SCOPE_ARGS, "--cap", "--strategies", "--keep")
def _write_pending_requests(given: Namespace, warehouse: Warehouse) -> None:
    """Write each run's pending API requests to the fetcher's work list."""
    inputs = _read_responses(given, warehouse), _read_strategies(given, warehouse)
    warehouse.replace(
        "outstanding_requests",
        work_list.outstanding_requests(*inputs, given.cap, given.keep),
    )


@command(
    "export-bundles", *STORAGE_ARGS, *SCOPE_ARGS, "--cap", "--keep", "--destination"
)
def _export_bundles(given: Namespace, warehouse: Warehouse) -> None:
    """Write one nested JSON document per run."""
    responses_df = _read_responses(given, warehouse)
    summary_df = collect.export_json_bundles(
        responses_df, warehouse, given.destination, given.cap, given.keep
    )
    warehouse.replace("bundle_summary", summary_df)


@command("publish", "entity", *STORAGE_ARGS, "--destination", "--now")
def _publish(given: Namespace, warehouse: Warehouse) -> None:
    """Publish a raw table as one CSV snapshot per city."""
    raw_df = warehouse.read(f"raw_{given.entity}")
    published_path = collect.publish_snapshot(
        raw_df, given.entity, given.now, given.destination
    )
    log.info(
        "Published to %s", published_path or "nowhere, because no destination is set"
    )


@command("load", *STORAGE_ARGS, "--files", "--by-run", "--now")
def _load(given: Namespace, warehouse: Warehouse) -> None:
    """Overwrite the raw tables with each city's latest snapshot files."""
    select_latest = folders.latest_run if given.by_run else folders.latest_snapshot
    load.load_snapshots(
        select_latest(_list_snapshot_files(given, warehouse)), warehouse, given.now
    )


@command("backfill", *STORAGE_ARGS, "--files", "--now")
def _backfill(given: Namespace, warehouse: Warehouse) -> None:
    """Backfill missing review snapshots into the history table."""
    load.backfill_reviews(_list_snapshot_files(given, warehouse), warehouse, given.now)


@command("merge", "entity", *STORAGE_ARGS, "--batches")
def _merge(given: Namespace, warehouse: Warehouse) -> None:
    """Merge restaurant snapshots or reviews into their current-state table."""
    if given.entity == "restaurants":
        merge.catch_up_restaurants(
            _read_input(given, warehouse, "restaurant_snapshots"),
            warehouse,
            given.batches,
        )
    else:
        staged_df = staging.stg_reviews(_read_input(given, warehouse, "raw_reviews"))
        merge.catch_up_reviews(staged_df, warehouse, given.batches)


@command("build", *STORAGE_ARGS, "--profile")
def _build(given: Namespace, warehouse: Warehouse) -> None:
    """Rebuild the scorecard from the raw tables."""
    build.build_models(warehouse, given.profile)


@command("venues", *STORAGE_ARGS)
def _build_venues(given: Namespace, warehouse: Warehouse) -> None:
    """Rebuild the venue scorecard, deduplicating venues across both sources."""
    raw_dfs = map(
        warehouse.read,
        ("raw_restaurants", "raw_reviews", "raw_businesses", "raw_business_reviews"),
    )
    warehouse.replace("venue_scorecard", venues.venue_scorecard(*raw_dfs))


@command("check", *STORAGE_ARGS, "--profile", "--suite", "--severity")
def _check(given: Namespace, warehouse: Warehouse) -> None:
    """Run data quality checks and write the report and violations."""
    builtin_suites = {None: WAREHOUSE_CHECKS, "raw": RAW_CHECKS}
    suite = builtin_suites.get(given.suite) or suites.load_suite(given.suite)
    build.run_checks(
        warehouse,
        build.resolve_suite_tables(warehouse, suite, given.profile),
        suite,
        given.severity,
    )


@command("rebuild", *STORAGE_ARGS, "--files", "--profile", "--now")
def _rebuild(given: Namespace, warehouse: Warehouse) -> None:
    """Load the latest files, build the models, and run checks in warn-only mode."""
    refresh.rebuild_warehouse(
        _list_snapshot_files(given, warehouse), warehouse, given.now, given.profile
    )


@command(
    "daily", *STORAGE_ARGS, *SCOPE_ARGS, "--cap", "--destination", "--profile", "--now"
)
def _run_daily(given: Namespace, warehouse: Warehouse) -> None:
    """Collect new standard runs, load the snapshots, build the models, and run checks in warn-only mode."""
    responses_df = _read_responses(given, warehouse)
    refresh.daily_refresh(
        responses_df, warehouse, given.now, given.cap, given.destination, given.profile
    )


@command("gated", *STORAGE_ARGS, "--profile")
def _run_gated_build(given: Namespace, warehouse: Warehouse) -> None:
    """Write the raw tables, build the models, and fail if any check fails."""
    raw_dfs = (
        _read_input(given, warehouse, f"raw_{entity}") for entity in folders.ENTITIES
    )
    if not refresh.gated_refresh(*raw_dfs, warehouse, given.profile).succeeded:
        raise build.ChecksFailed(
            "Checks fail; see the tables check_report and check_failures"
        )


@command("dashboard", *STORAGE_ARGS, "--starters", *FILTER_ARGS)
def _build_dashboard(given: Namespace, warehouse: Warehouse) -> None:
    """Write all dashboard panels and show the summary metrics."""
    if given.starters:
        load.bootstrap_from_starter_files(warehouse, given.starters)
    dashboard.write_dashboard(warehouse, _build_filters(given)).show()


@command("export-listing", "report", *STORAGE_ARGS, *FILTER_ARGS)
def _export_listing(given: Namespace, warehouse: Warehouse) -> None:
    """Export the filtered restaurant list as CSV, sorted by descending score."""
    dashboard.export_listing(
        dashboard.load_dashboard(warehouse).restaurants,
        given.report,
        _build_filters(given),
    )


@command("stream", "stream", *STORAGE_ARGS, "--every")
def _run_stream(given: Namespace, warehouse: Warehouse) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    table_name, start_fns = STREAMING_JOBS[given.stream]
    stream_df = stream_table(warehouse.spark, _data_dir(given), table_name)
    await_all(*(start_fn(stream_df, warehouse, given.every) for start_fn in start_fns))


@command("train", "model", *STORAGE_ARGS)
def _train(given: Namespace, warehouse: Warehouse) -> None:
    """Train a model on the raw tables and save it with its results."""
    raw_reviews = warehouse.read("raw_reviews")
    if given.model == "segments":
        learn.segment_restaurants(
            mart.build_scorecard(warehouse.read("raw_restaurants"), raw_reviews),
            warehouse,
        )
    else:
        REVIEW_MODELS[given.model](raw_reviews, warehouse)


@command("sql", "statement", *STORAGE_ARGS, "--profile", "--output")
def _run_sql(given: Namespace, warehouse: Warehouse) -> None:
    """Run a Spark SQL query against the warehouse tables and staging models."""
    build.register_tables(warehouse, given.profile)
    _write_or_show(warehouse.spark.sql(given.statement), given.output)


@command("tables", "--warehouse", "--output")
def _list_tables(given: Namespace, warehouse: Warehouse) -> None:
    """List the queryable tables with their row and place counts."""
    _write_or_show(
        inventory.reconcile(warehouse.spark, warehouse.root),
        given.output,
        rows_shown=1000,
    )


@command("query", "query", "--data-dir", "--output")
def _run_query(given: Namespace, warehouse: Warehouse) -> None:
    """Run a predefined query against a data directory."""
    _write_or_show(
        all_queries()[given.query](warehouse.spark, _data_dir(given)), given.output
    )


@command("superseded", "--warehouse")
def _list_superseded_versions(given: Namespace, warehouse: Warehouse) -> None:
    """Print the directories of superseded table versions, which a retention policy may expire."""
    for table_name in warehouse.table_names():
        for version_dir in warehouse.table(table_name).superseded():
            print(version_dir)


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser(prog="platewise", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; without it, the one given to spark-submit"
    )
    parser.set_defaults(warehouse=None, data_dir=None, now=None, profile="lenient")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler, arg_names in COMMANDS:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    args.now, args.profile = args.now or utc_now(), staging.PROFILES[args.profile]
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command named in `argv`, and return the exit status."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("platewise").setLevel(logging.INFO)
    try:
        args.run(
            args, Warehouse(build_session(args.master), args.warehouse, args.data_dir)
        )
    except (
        build.ChecksFailed,
        load.NothingToLoad,
        FileNotFoundError,
        ValueError,
    ) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
