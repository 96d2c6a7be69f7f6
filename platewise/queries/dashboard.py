"""Restaurant dashboard queries: KPIs, rankings, listings and breakdowns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import listing, mart, ranking, rating_reports, staging
from platewise.operators.flatten import DIVERSE_SOURCE
from platewise.plans import dashboard, load
from platewise.plans.build import build_models
from platewise.sources.storage import checkpoint, scratch_folder
from platewise.sources.tables import read_table, read_tables
from platewise.sources.warehouse import Warehouse


def _build_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scorecard lazily, so Spark can prune the raw columns that a report does not need."""
    return mart.build_scorecard(
        *read_tables(spark, data_dir, "raw_restaurants", "raw_reviews")
    )


def _read_staged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_restaurants(read_table(spark, data_dir, "raw_restaurants"))


def _read_diverse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_restaurants").filter(
        F.col("data_source") == DIVERSE_SOURCE
    )


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, write every dashboard panel, and return the headline metrics."""
    warehouse = Warehouse(spark, data_dir=data_dir)
    build_models(warehouse)
    return dashboard.write_dashboard(warehouse)


def dashboard_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty warehouse from starter CSV files and return the headline metrics."""
    starter_dir = scratch_folder(spark, "starters")
    warehouse = Warehouse(spark)
    load.write_starter_files(
        *read_tables(spark, data_dir, "raw_restaurants", "raw_reviews"), starter_dir
    )
    load.bootstrap_from_starter_files(warehouse, starter_dir)
    dashboard_data = dashboard.load_dashboard(warehouse)
    return dashboard_data.headline().select(
        F.lit(dashboard_data.source).alias("source"), "*"
    )


def top_restaurants(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top restaurants by quality score."""
    return ranking.top_restaurants(_build_scorecard(spark, data_dir), count)


def top_restaurants_per_city(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top restaurants in each city by quality score."""
    return ranking.top_restaurants_per_city(_build_scorecard(spark, data_dir), count)


def rank_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants across all cities."""
    return ranking.rank_restaurants(
        checkpoint(_build_scorecard(spark, data_dir).select(*ranking.OUTPUT_COLUMNS))
    )


def restaurant_listing(
    spark: SparkSession,
    data_dir: str,
    category: str = "Very Good",
    tier: str = "Excellent",
    min_rating: float = 4.2,
) -> DataFrame:
    """Return restaurants filtered by rating category, tier and minimum rating."""
    return listing.restaurant_listing(
        _build_scorecard(spark, data_dir), listing.Filters(category, tier, min_rating)
    )


def search_and_export_listing(
    spark: SparkSession, data_dir: str, term: str = "café"
) -> DataFrame:
    """Export restaurants whose name contains `term` to a CSV report and return them."""
    report_dir = scratch_folder(spark, "listing")
    return dashboard.export_listing(
        _build_scorecard(spark, data_dir), report_dir, listing.Filters(search=term)
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating categories and tiers available as listing filters."""
    return listing.filter_options(_build_scorecard(spark, data_dir))


def filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the restaurants matching each filter combination, out of the total."""
    return listing.filter_counts(_build_scorecard(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Count scorecard restaurants in equal-width rating bins. Reviews do not affect the result and are not read."""
    return rating_reports.rating_histogram(
        mart.distinct_listings(_read_staged_listings(spark, data_dir)), bins
    )


def city_tier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headline metrics by city and tier, with subtotals."""
    return rating_reports.city_tier_rollup(_build_scorecard(spark, data_dir))


def ratings_by_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by city and price level."""
    return rating_reports.ratings_by_price_level(_read_staged_listings(spark, data_dir))


def ratings_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and scores by spatial grid cell."""
    return rating_reports.ratings_by_neighbourhood(_build_scorecard(spark, data_dir))


def restaurant_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating distribution of each city's diverse collection."""
    return rating_reports.restaurant_rating_distribution(
        _read_diverse_listings(spark, data_dir)
    )


def strategy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant count and mean rating by city and search strategy."""
    return rating_reports.strategy_stats(_read_diverse_listings(spark, data_dir))


def diversity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the range of ratings and search strategies in each city's diverse collection."""
    return rating_reports.diversity_summary(_read_diverse_listings(spark, data_dir))
