"""Geospatial and entity resolution queries over restaurant listings."""

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import linking, neighbours, venues
from platewise.sources.tables import read_table, read_tables
from platewise.sources.warehouse import Warehouse


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant with its competitors within 300 metres."""
    return neighbours.nearby_competitors(read_table(spark, data_dir, "raw_restaurants"))


def dining_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into districts by spatial density and return each place's role in the clustering."""
    return neighbours.dining_districts(read_table(spark, data_dir, "raw_restaurants"))


def recover_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing listing IDs from records with the same name and address."""
    return linking.recover_missing_ids(
        *read_tables(spark, data_dir, "raw_restaurants", "restaurant_snapshots")
    )


def match_businesses_to_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each business in the second source to the matching place in the first."""
    return linking.match_businesses_to_places(
        *read_tables(spark, data_dir, "raw_businesses", "raw_restaurants")
    )


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all listing IDs from both sources by venue."""
    return linking.duplicate_listing_clusters(
        *read_tables(spark, data_dir, "raw_restaurants", "raw_businesses")
    )


def venue_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one scorecard row per venue, combining its listings and reviews from both sources."""
    raw_tables = read_tables(
        spark,
        data_dir,
        "raw_restaurants",
        "raw_reviews",
        "raw_businesses",
        "raw_business_reviews",
    )
    return Warehouse(spark).replace(
        "venue_scorecard", venues.venue_scorecard(*raw_tables)
    )
