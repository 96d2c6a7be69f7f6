"""Filtering, deduplication and sampling of search hits for each collection run.

Arrival order is always defined by `query_idx`, `page` and `pos`, never by physical row order. All runs are
processed in one job.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.text import or_default
from platewise.operators.keyed import top_n_per_key
from platewise.sources.responses import RUN_KEY

QUERY_KEY = (*RUN_KEY, "query_idx")
ARRIVAL_ORDER = ("query_idx", "page", "pos")

# Default collector limits, and the maximum number of businesses the second source returns per search.
MAX_PAGES = 6
STANDARD_CAP = 60
DEFAULT_BUSINESS_LIMIT = 20
MAX_BUSINESS_LIMIT = 50


def limit_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Keep valid pages up to `max_pages` whose preceding pages are all present and have a next-page token."""
    preceding_pages = (
        Window.partitionBy(*QUERY_KEY)
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pages.filter(F.col("page").between(1, max_pages))
        .withColumn("tokens_before", F.count_if("has_next").over(preceding_pages))
        .filter(F.col("tokens_before") == F.col("page") - 1)
        .drop("tokens_before")
    )


def dedupe_across_queries(hits: DataFrame) -> DataFrame:
    """Drop first-page hits whose ID was returned by an earlier query in the run. Null IDs are treated as equal.

    Duplicates within a query and all hits on later pages are kept. Ranking first and unioning the later
    pages back lets Spark discard a hot key's lower-ranked hits before the shuffle.
    """
    window = Window.partitionBy(*RUN_KEY, "place.place_id").orderBy("query_idx")
    earliest_hits = (
        hits.withColumn("finder", F.rank().over(window))
        .filter(F.col("finder") == 1)
        .drop("finder")
    )
    return earliest_hits.filter(F.col("page") == 1).union(
        hits.filter(F.col("page") > 1)
    )


def cap_results(hits: DataFrame, cap: int = STANDARD_CAP) -> DataFrame:
    """Return the first `cap` hits per run, numbered as `seq`."""
    return top_n_per_key(hits, RUN_KEY, ARRIVAL_ORDER, cap, "seq")


def drop_missing_ids(hits: DataFrame) -> DataFrame:
    """Drop hits with a null or empty ID. This step runs last, so they still count towards the limit."""
    return hits.filter(F.col("place.place_id") != "")


def top_businesses(hits: DataFrame, count: int = DEFAULT_BUSINESS_LIMIT) -> DataFrame:
    """Return the `count` highest-rated businesses per run, numbered as `seq`. Ties are broken by arrival order."""
    if not 1 <= count <= MAX_BUSINESS_LIMIT:
        raise ValueError(
            f"Between 1 and {MAX_BUSINESS_LIMIT} businesses can be kept per run, not {count}"
        )
    return top_n_per_key(
        hits,
        RUN_KEY,
        [F.desc_nulls_last("business.rating"), *ARRIVAL_ORDER],
        count,
        "seq",
    )


def _fill_quota(accepted: Column, search: Column) -> Column:
    """Append unseen hits from `search` to `accepted`, up to the search's quota."""

    def is_unseen(candidate: Column) -> Column:
        place_id = candidate["place"]["place_id"]
        name = or_default(candidate["place"]["name"], "")
        return ~F.exists(
            accepted["place"],
            lambda seen: seen["place_id"].eqNullSafe(place_id)
            | seen["name"].eqNullSafe(name),
        )

    quota = F.greatest(search["quota"], F.lit(0))
    return F.concat(accepted, F.slice(F.filter(search["hits"], is_unseen), 1, quota))


def quota_sample(pages: DataFrame, strategies: DataFrame) -> DataFrame:
    """Fill each strategy's quota in order, skipping hits whose ID or name an earlier strategy accepted.

    A hit that exceeds one quota stays eligible for the next, so strategies must be processed sequentially. Each
    run is a small group with one first page per strategy, regardless of how many responses were ingested.
    """
    fields = ("query_idx", "search_strategy", "expected_rating_range")
    hits = F.transform(
        "results",
        lambda place, idx: F.struct(
            *fields, (idx + 1).alias("pos"), place.alias("place")
        ),
    )
    searches = (
        pages.filter((F.col("page") == 1) & (F.col("hits") > 0))
        .join(strategies, "query_idx")
        .groupBy(*RUN_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("query_idx", "quota", hits.alias("hits")))
            ).alias("searches")
        )
    )
    empty_hits = F.slice(F.col("searches")[0]["hits"], 1, 0)
    return searches.select(
        *RUN_KEY, F.inline(F.aggregate("searches", empty_hits, _fill_quota))
    )


def preview_hits(sample: DataFrame, count: int = 3) -> DataFrame:
    """Return the first `count` accepted places per run and strategy, with the strategy's total accepted count."""
    with_counts = sample.withColumn(
        "accepted", F.count("*").over(Window.partitionBy(*QUERY_KEY))
    )
    return top_n_per_key(with_counts, QUERY_KEY, ["pos"], count, "preview_no").select(
        "city",
        "snapshot_ts",
        "query_idx",
        "preview_no",
        "search_strategy",
        or_default("place.name", "Unknown").alias("name"),
        "place.rating",
        or_default("place.user_ratings_total", 0).alias("user_ratings_total"),
        "accepted",
    )
