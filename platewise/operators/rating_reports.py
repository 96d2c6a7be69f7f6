"""KPIs and rating breakdowns for listings and the scorecard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.geo import is_valid_coordinate
from platewise.functions.labels import valid_rating_or_null
from platewise.functions.numeric import nan_to_null, rounded_mean
from platewise.operators.keyed import combine_summaries

# Maps each KPI to the column it averages and the number of decimal places shown on the dashboard.
KPI_AVERAGES = {
    "avg_rating": ("rating", 2),
    "avg_positive_pct": ("positive_sentiment_pct", 1),
    "avg_quality_score": ("quality_score", 1),
}


def kpi_summary(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row with the restaurant and review counts and the unweighted KPI averages.

    The average rating is 0 if the rating column is missing. Other averages are null if their column is missing.
    """
    if "rating" not in restaurants.columns:
        restaurants = restaurants.withColumn("rating", F.lit(0.0))
    means = [
        rounded_mean(
            F.col(column) if column in restaurants.columns else F.lit(None), digits
        ).alias(name)
        for name, (column, digits) in KPI_AVERAGES.items()
    ]
    return combine_summaries(
        restaurants.agg(F.count("*").alias("restaurants"), *means),
        reviews.agg(F.count("*").alias("reviews")),
    ).select("restaurants", "reviews", *KPI_AVERAGES)


def rating_histogram(restaurants: DataFrame, bins: int = 20) -> DataFrame:
    """Count restaurants in equal-width bins from 0 to 5 stars, including empty bins. The last bin includes 5."""
    rating, bin_number = F.col("rating"), F.col("bin")
    bucket = F.least(F.floor(rating / (5 / bins)) + 1, F.lit(bins))
    binned = restaurants.filter(rating.between(0, 5)).select(
        bucket.alias("bin"), F.lit(1).alias("rows")
    )
    empty_bins = restaurants.sparkSession.range(1, bins + 1, numPartitions=1).select(
        "id", F.lit(0)
    )
    return (
        binned.union(empty_bins)
        .groupBy(bin_number.cast("int").alias("bin"))
        .agg(F.sum("rows").alias("restaurants"))
        .select(
            bin_number,
            ((bin_number - 1) * 5 / bins).alias("bin_low"),
            (bin_number * 5 / bins).alias("bin_high"),
            "restaurants",
        )
    )


def city_tier_rollup(mart: DataFrame) -> DataFrame:
    """Aggregate KPIs by city and tier, by each separately, and overall; `level` identifies the grouping.

    The mart is pre-aggregated by city and tier, so the cube only expands those totals.
    """
    pre_aggregated = mart.groupBy("city", "restaurant_tier").agg(
        F.count("*").alias("restaurants"),
        F.sum("reviews_collected").alias("reviews"),
        F.count_if(F.col("recommendation") == "Highly Recommended").alias(
            "highly_recommended"
        ),
        *(F.sum(column).alias(column) for column, _ in KPI_AVERAGES.values()),
    )
    levels = F.lit(["city_tier", "city", "tier", "all"])
    count_columns = ("restaurants", "reviews", "highly_recommended")
    totals = pre_aggregated.cube("city", "restaurant_tier").agg(
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
        *(F.sum(name).alias(name) for name in count_columns),
        *(
            (F.sum(column) / F.sum("restaurants")).alias(name)
            for name, (column, _) in KPI_AVERAGES.items()
        ),
    )
    return totals.select(
        "level", "city", "restaurant_tier", *count_columns, *KPI_AVERAGES
    )


def ratings_by_price_level(restaurants: DataFrame) -> DataFrame:
    """Compute the mean, median and vote-weighted rating of staged listings per city and price category.

    The median is exact. Spark computes it from counts per distinct rating instead of buffering every row.
    """
    rating = valid_rating_or_null(F.col("rating"))
    vote_count = F.when(rating.isNotNull(), F.col("total_reviews_count"))
    return restaurants.groupBy("city", "price_category").agg(
        F.count("*").alias("restaurants"),
        F.count(rating).alias("rated"),
        F.avg(rating).alias("avg_rating"),
        F.median(rating).alias("median_rating"),
        F.try_divide(F.sum(rating * vote_count), F.sum(vote_count)).alias(
            "weighted_rating"
        ),
        F.count_if("is_highly_rated").alias("highly_rated"),
    )


def ratings_by_neighbourhood(mart: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Return the average rating, average score and top restaurant per grid cell (about 1 km high by default)."""
    top_restaurant = F.min(F.struct(-F.col("quality_score"), "restaurant_name"))
    return (
        mart.filter(is_valid_coordinate(F.col("latitude"), F.col("longitude")))
        .groupBy(
            F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
            F.floor(F.col("longitude") * cells_per_degree)
            .cast("int")
            .alias("cell_lng"),
        )
        .agg(
            F.count("*").alias("restaurants"),
            F.avg(valid_rating_or_null(F.col("rating"))).alias("avg_rating"),
            F.avg("quality_score").alias("avg_quality_score"),
            top_restaurant["restaurant_name"].alias("best_restaurant"),
        )
    )


def restaurant_rating_distribution(
    restaurants: DataFrame, group_columns: Sequence[str] = ("city",)
) -> DataFrame:
    """Count listing rows per group and exact rating."""
    rated = restaurants.filter(nan_to_null(F.col("rating")).isNotNull())
    return rated.groupBy(*group_columns, "rating").agg(
        F.count("*").alias("restaurants")
    )


def strategy_stats(
    restaurants: DataFrame, group_columns: Sequence[str] = ("city",)
) -> DataFrame:
    """Return the number of rated restaurants and their mean rating per group and search strategy."""
    rating = nan_to_null(F.col("rating"))
    return (
        restaurants.filter(F.isnotnull("search_strategy"))
        .groupBy(*group_columns, "search_strategy")
        .agg(
            F.count(rating).alias("rated_restaurants"),
            rounded_mean(rating, 2).alias("avg_rating"),
        )
    )


def diversity_summary(
    restaurants: DataFrame, group_columns: Sequence[str] = ("city",)
) -> DataFrame:
    """Return rating statistics and the distinct strategy count per group. Null counts as one strategy."""
    rating = nan_to_null(F.col("rating"))
    return restaurants.groupBy(*group_columns).agg(
        F.count("*").alias("total_restaurants"),
        F.avg(rating).alias("avg_rating"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
        (F.max(rating) - F.min(rating)).alias("rating_range"),
        F.count_distinct(F.struct("search_strategy")).alias("strategies"),
    )


def run_diversity(restaurants: DataFrame) -> DataFrame:
    """Report each run's rating diversity in three sections: overall `summary`, per `strategy` and per `rating`."""
    keys = ["city", "snapshot_ts"]
    rating = F.col("stars")
    by_strategy = F.grouping("search_strategy") == 0
    by_rating = F.grouping("rating") == 0
    is_summary = ~by_strategy & ~by_rating
    stats = {
        "min_rating": F.min(rating),
        "max_rating": F.max(rating),
        "rating_range": F.max(rating) - F.min(rating),
        "strategies": F.count_distinct(F.struct("strategy")),
    }
    clean_rating = nan_to_null(F.col("rating"))
    return (
        restaurants.withColumns(
            {
                "rating": clean_rating,
                "stars": clean_rating,
                "strategy": F.col("search_strategy"),
            }
        )
        .groupingSets(
            [keys, [*keys, "search_strategy"], [*keys, "rating"]],
            *keys,
            "search_strategy",
            "rating",
        )
        .agg(
            F.when(by_strategy, "strategy")
            .when(by_rating, "rating")
            .otherwise("summary")
            .alias("section"),
            F.count("*").alias("restaurants"),
            F.count(rating).alias("rated_restaurants"),
            F.when(is_summary, F.avg(rating))
            .when(by_strategy, rounded_mean(rating, 2))
            .alias("avg_rating"),
            *(F.when(is_summary, expr).alias(name) for name, expr in stats.items()),
        )
        .filter((F.col("section") != "rating") | F.isnotnull("rating"))
        .select(
            *keys,
            "section",
            "search_strategy",
            "rating",
            "restaurants",
            "rated_restaurants",
            "avg_rating",
            *stats,
        )
    )
