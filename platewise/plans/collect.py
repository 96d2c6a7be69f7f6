"""Collection jobs that convert landed responses to CSV snapshots and JSON bundles, processing all runs in one batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.functions.times import timestamp_ntz_literal
from platewise.operators import enrichment, flatten, rating_reports
from platewise.operators.keyed import union_batches
from platewise.operators.selection import DEFAULT_BUSINESS_LIMIT, STANDARD_CAP
from platewise.session import run_concurrently
from platewise.sources import json_bundles
from platewise.sources.csv_snapshots import write_snapshot_csv
from platewise.sources.folders import ENTITIES
from platewise.sources.responses import validate_and_materialize, get_rejected_responses
from platewise.sources.storage import checkpoint
from platewise.sources.warehouse import Warehouse

# Path prefixes under which each source's files are stored and published.
PLACES_PREFIX = "places-data"
BUSINESS_PREFIX = "business-data"


@dataclass(frozen=True)
class Collector:
    """Configuration for flattening a collector's nested places into snapshots. `order` lists the sort columns within a run."""

    name: str
    prefix: str
    family: str | None
    restaurants: Callable[[DataFrame], DataFrame]
    reviews: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...] = ("seq",)
    city: str = "city"
    endpoints: tuple[str, ...] = ("place_search", "place_details")


STANDARD_COLLECTOR = Collector(
    name="standard",
    prefix=PLACES_PREFIX,
    family="standard",
    restaurants=flatten.flatten_places,
    reviews=flatten.explode_place_reviews,
)
DIVERSE_COLLECTOR = Collector(
    name="diverse",
    prefix=PLACES_PREFIX,
    family="diverse",
    restaurants=flatten.flatten_diverse_places,
    reviews=flatten.explode_diverse_reviews,
    order=("query_idx", "pos"),
)
BUSINESS_COLLECTOR = Collector(
    name="business",
    prefix=BUSINESS_PREFIX,
    family=None,
    restaurants=flatten.flatten_businesses,
    reviews=flatten.flatten_business_reviews,
    city="run_city",
    endpoints=("business_search", "business_reviews"),
)


@dataclass(frozen=True)
class CollectionResult:
    """The places that a collector selected and stored, and the root folder of its snapshots."""

    collector: Collector
    kept: DataFrame
    folder: str

    @property
    def restaurants(self) -> DataFrame:
        """The flattened rows of the restaurant snapshots."""
        return self.collector.restaurants(self.kept)

    @property
    def reviews(self) -> DataFrame:
        """The flattened rows of the review snapshots."""
        return self.collector.reviews(self.kept)

    def write(self, entity: str, root: str) -> None:
        """Write each run's snapshot of `entity` (`restaurants` or `reviews`) under `root`."""
        collector = self.collector
        sort_order = (
            (*collector.order, "review_pos") if entity == "reviews" else collector.order
        )
        write_snapshot_csv(
            getattr(self, entity),
            root,
            entity,
            collector.family,
            collector.city,
            sort_order,
        )


def get_output_roots(
    warehouse: Warehouse, prefix: str, destination: str | None
) -> list[str]:
    """Return the warehouse output root, followed by the publish root if `destination` is set."""
    publish_roots = [f"{destination.rstrip('/')}/{prefix}"] if destination else []
    return [warehouse.folder(prefix), *publish_roots]


def _collect(
    collector: Collector,
    responses: DataFrame,
    select_places: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    destination: str | None,
    entities: Sequence[str],
) -> CollectionResult:
    """Parse each response body once, store the selected places and rejected responses, and write the snapshots."""
    validated = validate_and_materialize(
        enrichment.filter_by_collector(responses, collector.name), collector.endpoints
    )
    selected, _ = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.replace, f"{collector.name}_collected", select_places(validated)
        ),
        partial(
            warehouse.replace,
            f"{collector.name}_rejected_responses",
            get_rejected_responses(validated),
        ),
    )
    roots = get_output_roots(warehouse, collector.prefix, destination)
    collection = CollectionResult(collector, selected, roots[0])
    for entity in entities:
        run_concurrently(
            warehouse.spark,
            *(partial(collection.write, entity, root) for root in roots),
        )
    return collection


def collect_standard(
    responses: DataFrame,
    warehouse: Warehouse,
    cap: int = STANDARD_CAP,
    destination: str | None = None,
    entities: Sequence[str] = ENTITIES,
) -> CollectionResult:
    """Write snapshots for every standard run, with at most `cap` places each."""
    select_places = partial(enrichment.standard_places, cap=cap)
    return _collect(
        STANDARD_COLLECTOR, responses, select_places, warehouse, destination, entities
    )


def collect_diverse(
    responses: DataFrame,
    strategies: DataFrame,
    warehouse: Warehouse,
    destination: str | None = None,
    entities: Sequence[str] = ENTITIES,
) -> CollectionResult:
    """Write snapshots for every diverse run, plus a diversity report if `entities` includes restaurants."""
    select_places = partial(enrichment.diverse_places, strategies=strategies)
    collection = _collect(
        DIVERSE_COLLECTOR, responses, select_places, warehouse, destination, entities
    )
    if "restaurants" in entities:
        warehouse.replace(
            "run_diversity", rating_reports.run_diversity(collection.restaurants)
        )
    return collection


def collect_businesses(
    responses: DataFrame,
    warehouse: Warehouse,
    business_limit: int = DEFAULT_BUSINESS_LIMIT,
    destination: str | None = None,
    entities: Sequence[str] = ENTITIES,
) -> CollectionResult:
    """Write snapshots for every business run, each with its top `business_limit` businesses.

    Reviews come from separate requests, whose responses are parsed only if `entities` includes reviews.
    """
    collector = BUSINESS_COLLECTOR
    select_places = enrichment.reviewed_businesses
    if "reviews" not in entities:
        collector = replace(BUSINESS_COLLECTOR, endpoints=("business_search",))
        select_places = enrichment.kept_businesses
    return _collect(
        collector,
        responses,
        partial(select_places, count=business_limit),
        warehouse,
        destination,
        entities,
    )


def export_json_bundles(
    responses: DataFrame,
    warehouse: Warehouse,
    destination: str | None = None,
    cap: int = STANDARD_CAP,
    business_limit: int = DEFAULT_BUSINESS_LIMIT,
) -> DataFrame:
    """Write one JSON document per standard and business run, then read them back and return a summary."""

    def write_and_summarize(
        collector: Collector, bundles: DataFrame, schema: StructType
    ) -> DataFrame:
        bundles = checkpoint(bundles)
        roots = get_output_roots(warehouse, collector.prefix, destination)
        for root in roots:
            json_bundles.write_json_bundles(bundles, root)
        stored_bundles = json_bundles.read_json_bundles(bundles, roots[0], schema)
        return json_bundles.summarize_collections(stored_bundles).select(
            F.lit(collector.name).alias("collector"), "*"
        )

    standard_responses, business_responses = (
        enrichment.filter_by_collector(responses, collector.name)
        for collector in (STANDARD_COLLECTOR, BUSINESS_COLLECTOR)
    )
    place_bundles = json_bundles.build_place_bundles(
        enrichment.standard_places(standard_responses, cap),
        standard_responses,
        flatten.STANDARD_SOURCE,
    )
    business_bundles = json_bundles.build_business_bundles(
        enrichment.reviewed_businesses(business_responses, business_limit),
        business_responses,
    )
    return union_batches(
        run_concurrently(
            warehouse.spark,
            partial(
                write_and_summarize,
                STANDARD_COLLECTOR,
                place_bundles,
                json_bundles.PLACE_BUNDLE_SCHEMA,
            ),
            partial(
                write_and_summarize,
                BUSINESS_COLLECTOR,
                business_bundles,
                json_bundles.BUSINESS_BUNDLE_SCHEMA,
            ),
        )
    )


def publish_snapshot(
    df: DataFrame,
    entity: str,
    snapshot_ts: datetime,
    destination: str | None,
    family: str | None = "standard",
    prefix: str = PLACES_PREFIX,
) -> str | None:
    """Publish a raw table as one CSV snapshot per city, and return the output root.

    `destination` can be any filesystem path or URI. If it is not set, nothing is written.
    """
    if not destination:
        return None
    root = f"{destination.rstrip('/')}/{prefix}"
    write_snapshot_csv(
        df.withColumn("snapshot_ts", timestamp_ntz_literal(snapshot_ts)),
        root,
        entity,
        family,
    )
    return root
