"""Build the fetcher's work list: requests required by collection runs that failed or have no landed response."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import or_default
from platewise.operators import enrichment, selection
from platewise.operators.keyed import skew_safe_join, union_batches
from platewise.sources import responses as landed
from platewise.sources.responses import REQUEST_KEY, HIT_SUMMARY_SCHEMAS, RUN_KEY

STANDARD_QUERY_COUNT = 6
MAX_ATTEMPTS = 3


def _initial_search_requests(validated: DataFrame, strategies: DataFrame) -> DataFrame:
    """Return each run's first-page search requests. `strategies` is a small config table, so it is safe to collect."""
    searches = {
        "standard": ("place_search", list(range(STANDARD_QUERY_COUNT))),
        "diverse": (
            "place_search",
            [row.query_idx for row in strategies.select("query_idx").collect()],
        ),
        "business": ("business_search", [0]),
    }
    return union_batches(
        enrichment.filter_by_collector(validated, collector)
        .select(*RUN_KEY, F.lit(endpoint).alias("endpoint"), F.lit(1).alias("page"))
        .distinct()
        .withColumn("query_idx", F.explode(F.lit(query_indices).cast("array<long>")))
        for collector, (endpoint, query_indices) in searches.items()
    )


def _needed(
    validated: DataFrame, strategies: DataFrame, cap: int, business_limit: int
) -> DataFrame:
    """Return all requests that each run requires, based on the responses received so far."""
    followed_pages = enrichment.get_followed_pages(validated)
    capped_hits = selection.cap_results(
        selection.dedupe_across_queries(landed.explode_page_hits(followed_pages)), cap
    )
    next_pages = followed_pages.filter(
        F.col("has_next") & (F.col("page") < selection.MAX_PAGES)
    ).select(
        *selection.QUERY_KEY,
        F.lit("place_search").alias("endpoint"),
        (F.col("page") + 1).alias("page"),
        F.col("next_page_token").alias("page_token"),
    )
    search_position = F.struct("query_idx", "page")
    cap_positions = capped_hits.filter(F.col("seq") == cap).select(
        *RUN_KEY, search_position.alias("filled_at")
    )
    searches = union_batches(
        [_initial_search_requests(validated, strategies), next_pages]
    ).join(cap_positions, list(RUN_KEY), "left")
    required_searches = searches.filter(
        F.isnull("filled_at") | (search_position <= F.col("filled_at"))
    ).drop("filled_at")

    item_sources = (
        (capped_hits, "place_details", "place.place_id"),
        (
            enrichment.get_diverse_hits(validated, strategies),
            "place_details",
            "place.place_id",
        ),
        (
            enrichment.kept_businesses(validated, business_limit),
            "business_reviews",
            "business.id",
        ),
    )
    item_requests = union_batches(
        hits.select(
            *RUN_KEY,
            F.lit(endpoint).alias("endpoint"),
            F.col(id_col).alias("request_id"),
        )
        for hits, endpoint, id_col in item_sources
    )
    return union_batches(
        [required_searches, item_requests.filter(F.col("request_id") != "")]
    ).distinct()


def _summarize_attempts(validated: DataFrame) -> DataFrame:
    """Return the number of `attempts` and the outcome of the `last` one for each request made."""
    is_search = F.col("endpoint").isin(*HIT_SUMMARY_SCHEMAS)
    key_conditions = {
        "query_idx": is_search,
        "page": is_search,
        "request_id": ~is_search,
    }
    outcome = F.struct(
        "reason",
        F.when(F.col("reason") == "api_status", F.col("payload.status")).alias(
            "api_status"
        ),
    )
    return (
        validated.withColumns(
            {
                name: F.when(condition, F.col(name))
                for name, condition in key_conditions.items()
            }
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count_distinct("response_id").alias("attempts"),
            F.max_by(outcome, "response_id").alias("last"),
        )
    )


def outstanding_requests(
    responses: DataFrame,
    strategies: DataFrame,
    cap: int = selection.STANDARD_CAP,
    business_limit: int = selection.DEFAULT_BUSINESS_LIMIT,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return one row per required request that is `missing` or whose last attempt was rejected, with the `reason`.

    A standard run requires no searches after the page on which it reached its cap. A request is marked `exhausted`
    after `max_attempts`. Requests for subsequent pages include their `page_token`.
    """
    validated = landed.validate_and_materialize(
        responses, list(HIT_SUMMARY_SCHEMAS), HIT_SUMMARY_SCHEMAS
    )
    attempts = or_default("attempts", 0)
    requests = skew_safe_join(
        _needed(validated, strategies, cap, business_limit),
        _summarize_attempts(validated),
        REQUEST_KEY,
        nulls_match=True,
    ).select(
        *REQUEST_KEY,
        "page_token",
        F.when(attempts == 0, "missing")
        .otherwise(F.col("last.reason"))
        .alias("reason"),
        "last.api_status",
        attempts.alias("attempts"),
        (attempts >= max_attempts).alias("exhausted"),
    )
    return requests.filter(F.isnotnull("reason"))
