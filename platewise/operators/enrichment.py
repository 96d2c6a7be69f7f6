"""Select each collector's places from landed responses and enrich the nested records with details and reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import list_length, or_default
from platewise.operators import selection
from platewise.operators.keyed import union_batches
from platewise.schemas import PLACE
from platewise.sources import responses as landed
from platewise.sources.responses import ITEM_REQUEST_KEY, RUN_KEY
from platewise.sources.storage import checkpoint


def filter_by_collector(responses: DataFrame, collector: str) -> DataFrame:
    """Return the responses from the given collector's runs."""
    return responses.filter(F.col("collector") == collector)


def _join_responses(
    items: DataFrame,
    id_column: str,
    responses: DataFrame,
    payload_column: str,
    how: str,
) -> DataFrame:
    """Join items to their responses. The join key is not skewed: hits are capped per run, with one response per request."""
    keyed_items = items.withColumn("request_id", F.nullif(id_column, F.lit("")))
    return keyed_items.join(
        responses.select(*ITEM_REQUEST_KEY, payload_column), list(ITEM_REQUEST_KEY), how
    ).drop("request_id")


def overlay_details(hits: DataFrame, details: DataFrame) -> DataFrame:
    """Overwrite each hit's top-level fields with non-null values from its details. Hits without details keep their values."""
    merged = F.struct(
        *(
            F.coalesce(f"details.{name}", f"place.{name}").alias(name)
            for name in PLACE.names
        )
    )
    joined = _join_responses(hits, "place.place_id", details, "details", "left")
    return joined.withColumns(
        {"place": merged, "has_details": F.isnotnull("details")}
    ).drop("details")


def replace_with_details(
    hits: DataFrame, details: DataFrame, keep_id: bool = True
) -> DataFrame:
    """Replace each hit with its details, and drop hits that have none.

    The diverse collector's details have no id, so the hit's id is preserved unless `keep_id` is False.
    """
    place = (
        F.col("details").withField("place_id", F.col("place.place_id"))
        if keep_id
        else F.col("details")
    )
    joined = _join_responses(hits, "place.place_id", details, "details", "inner")
    return joined.withColumn("place", place).drop("details")


def attach_business_reviews(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join each selected business to its `reviews` array (null if missing). Unmatched reviews are dropped."""
    return _join_responses(businesses, "business.id", reviews, "reviews", "left")


def get_followed_pages(responses: DataFrame) -> DataFrame:
    """Return the search pages that standard runs reach through pagination."""
    return selection.limit_pages(
        landed.parse_place_search_pages(filter_by_collector(responses, "standard"))
    )


def get_standard_hits(
    followed_pages: DataFrame, cap: int = selection.STANDARD_CAP
) -> DataFrame:
    """Deduplicate and cap the hits on each standard run's followed pages, then drop hits without an id."""
    deduplicated = selection.dedupe_across_queries(
        landed.explode_page_hits(followed_pages)
    )
    return selection.drop_missing_ids(selection.cap_results(deduplicated, cap))


def standard_places(
    responses: DataFrame, cap: int = selection.STANDARD_CAP
) -> DataFrame:
    """Return each standard run's places: its selected hits, merged with their details."""
    details = landed.parse_place_details(filter_by_collector(responses, "standard"))
    return overlay_details(
        get_standard_hits(get_followed_pages(responses), cap), details
    )


def get_diverse_hits(responses: DataFrame, strategies: DataFrame) -> DataFrame:
    """Sample the hits of each diverse run up to each strategy's quota."""
    return selection.quota_sample(
        landed.parse_place_search_pages(filter_by_collector(responses, "diverse")),
        strategies,
    )


def diverse_places(responses: DataFrame, strategies: DataFrame) -> DataFrame:
    """Return each diverse run's places: the details of its sampled hits, tagged with their strategy."""
    details = landed.parse_place_details(filter_by_collector(responses, "diverse"))
    return replace_with_details(
        selection.drop_missing_ids(get_diverse_hits(responses, strategies)), details
    )


def kept_businesses(
    responses: DataFrame, count: int = selection.DEFAULT_BUSINESS_LIMIT
) -> DataFrame:
    """Return the top-rated businesses from each run of the business collector."""
    return selection.top_businesses(
        landed.parse_business_search(filter_by_collector(responses, "business")), count
    )


def reviewed_businesses(
    responses: DataFrame, count: int = selection.DEFAULT_BUSINESS_LIMIT
) -> DataFrame:
    """Return the selected businesses with their reviews."""
    reviews = landed.parse_business_reviews(filter_by_collector(responses, "business"))
    return attach_business_reviews(kept_businesses(responses, count), reviews)


def collection_funnel(
    responses: DataFrame, cap: int = selection.STANDARD_CAP
) -> DataFrame:
    """Count the responses and hits remaining after each collection stage, per standard run."""
    standard_responses = filter_by_collector(responses, "standard")
    attempts = (
        landed.validate_responses(standard_responses)
        .select(*RUN_KEY, "response_id", "reason")
        .distinct()
    )
    pages = checkpoint(landed.parse_place_search_pages(standard_responses))
    followed_pages = selection.limit_pages(pages)
    places = overlay_details(
        get_standard_hits(followed_pages, cap),
        landed.parse_place_details(standard_responses),
    )

    one = F.lit(1)
    has_details = F.col("has_details").cast("int")
    stages = [
        (attempts, {"responses": one, "rejected": F.isnotnull("reason").cast("int")}),
        (pages, {"hits_landed": F.col("hits")}),
        (followed_pages, {"hits_followed": F.col("hits")}),
        (
            places,
            {
                "hits_kept": one,
                "with_details": has_details,
                "reviews": list_length("place.reviews"),
            },
        ),
    ]
    stage_counts = union_batches(
        df.select(
            "city",
            "snapshot_ts",
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        for df, metrics in stages
    )
    return stage_counts.groupBy("city", "snapshot_ts").agg(
        *(or_default(F.sum(name), 0).alias(name) for name in stage_counts.columns[2:])
    )
