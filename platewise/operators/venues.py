"""Venue scorecard: one row per venue, with listings deduplicated across both sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.scoring import score_columns
from platewise.functions.text import or_default
from platewise.operators import mart, staging
from platewise.operators.keyed import top_n_per_key, skew_safe_join, union_batches
from platewise.operators.linking import duplicate_listing_clusters, listing_key
from platewise.sources.storage import checkpoint


def _union_with_listing_key(**sources: DataFrame) -> DataFrame:
    """Union the sources, adding `source` and the `listing` key. Rows with a null or empty `place_id` are dropped."""
    keyed_dfs = (
        df.withColumns(
            {"source": F.lit(source), "listing": listing_key(source, "place_id")}
        )
        for source, df in sources.items()
    )
    return union_batches(keyed_dfs).filter(F.col("place_id") != "")


def venue_scorecard(
    raw_restaurants: DataFrame,
    raw_reviews: DataFrame,
    businesses: DataFrame,
    business_reviews: DataFrame,
) -> DataFrame:
    """Score each cluster of duplicate listings using its lead listing's rating and the reviews of all its listings.

    The lead is the named listing with the highest review count, with ties broken by rating. Clusters with no named
    listing are dropped. Unlike in the mart, duplicate listing rows cause no join fan-out, and reviews without an id
    never match.
    """
    clusters = checkpoint(duplicate_listing_clusters(raw_restaurants, businesses))
    staged_listings = _union_with_listing_key(
        places=staging.stg_restaurants(raw_restaurants),
        business=staging.stg_restaurants(staging.businesses_as_restaurants(businesses)),
    )
    sort_order = [
        F.desc("total_reviews_count"),
        F.desc("rating"),
        "listing",
        "restaurant_name",
        F.asc_nulls_last("city"),
    ]
    lead_listings = top_n_per_key(
        skew_safe_join(staged_listings, clusters, ["listing"], "inner"),
        ["cluster_id"],
        sort_order,
        1,
        "rank",
    )

    review_totals = _union_with_listing_key(
        places=mart.review_totals(staging.stg_reviews(raw_reviews)),
        business=mart.review_totals(
            staging.stg_reviews(staging.business_reviews_as_reviews(business_reviews))
        ),
    ).withColumn(
        "business_reviews", F.when(F.col("source") == "business", F.col("reviews"))
    )
    sum_cols = review_totals.drop(*mart.MATCH_KEY, "source", "listing").columns
    cluster_totals = (
        review_totals.join(clusters, "listing")
        .groupBy("cluster_id")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )

    review_count, *other_metrics = mart.review_metric_columns()
    venues = lead_listings.join(cluster_totals, "cluster_id", "left").select(
        "cluster_id",
        "cluster_size",
        F.col("listing").alias("lead_listing"),
        "restaurant_name",
        "city",
        "rating",
        "total_reviews_count",
        review_count,
        or_default("business_reviews", 0).alias("business_reviews"),
        *other_metrics,
    )
    return venues.withColumns(score_columns())
