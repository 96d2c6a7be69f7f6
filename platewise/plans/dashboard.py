"""Compute the dashboard datasets from the available warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators import (
    listing,
    ranking,
    rating_reports,
    review_reports,
    staging,
)
from platewise.operators.fallback import fallback_scorecard
from platewise.plans.build import MART_TABLE
from platewise.sources.csv_snapshots import WRITE_OPTIONS
from platewise.sources.storage import checkpoint
from platewise.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dashboard:
    """The dashboard's scored restaurants and reviews. `source` is the origin of the restaurants: `mart` or `raw`."""

    source: str
    restaurants: DataFrame
    reviews: DataFrame

    def headline(self) -> DataFrame:
        """Return the single-row KPI summary. Listing filters do not apply to it."""
        return rating_reports.kpi_summary(self.restaurants, self.reviews)

    def panels(
        self, filters: listing.Filters = listing.UNFILTERED
    ) -> dict[str, DataFrame]:
        """Return all panels keyed by name. Raw reviews have no sentiment column, so that panel is omitted for them."""
        restaurants = (
            self.restaurants if self.source == "mart" else checkpoint(self.restaurants)
        )
        panels = {
            "headline": rating_reports.kpi_summary(restaurants, self.reviews),
            "top_restaurants": ranking.top_restaurants(restaurants),
            "rating_histogram": rating_reports.rating_histogram(restaurants),
            "star_distribution": review_reports.review_rating_distribution(
                self.reviews
            ),
            "filter_options": listing.filter_options(restaurants),
            "listing": listing.restaurant_listing(restaurants, filters),
            "listing_counts": listing.filtered_counts(restaurants, filters),
        }
        if "sentiment_simple" in self.reviews.columns:
            panels["sentiment_distribution"] = review_reports.sentiment_distribution(
                self.reviews
            )
        return panels


def load_dashboard(warehouse: Warehouse) -> Dashboard:
    """Load the mart and staged reviews. Each falls back to the raw tables if it is empty or has not been built."""
    reviews = raw_reviews = warehouse.read("raw_reviews")
    if warehouse.table(MART_TABLE).exists():
        staged_reviews = staging.stg_reviews(raw_reviews)
        mart = warehouse.read(MART_TABLE)
        reviews = raw_reviews if staged_reviews.isEmpty() else staged_reviews
        if not mart.isEmpty():
            return Dashboard("mart", mart, reviews)
    scorecard = fallback_scorecard(warehouse.read("raw_restaurants"), raw_reviews)
    return Dashboard(
        "raw", scorecard.withColumnRenamed("name", "restaurant_name"), reviews
    )


def write_dashboard(
    warehouse: Warehouse, filters: listing.Filters = listing.UNFILTERED
) -> DataFrame:
    """Write each panel to a `dashboard_<panel>` table, and return the stored KPI summary."""
    panels = load_dashboard(warehouse).panels(filters)
    stored_tables = warehouse.replace_all(
        **{f"dashboard_{name}": df for name, df in panels.items()}
    )
    return stored_tables["dashboard_headline"]


def export_listing(
    restaurants: DataFrame, path: str, filters: listing.Filters = listing.UNFILTERED
) -> DataFrame:
    """Write the filtered listing as a CSV report to a new folder, and return the listing.

    When the part files are read in filename order, rows are sorted by descending quality score.
    """
    filtered_listing = checkpoint(listing.restaurant_listing(restaurants, filters))
    tiebreak_cols = [
        name for name in filtered_listing.columns if name != "quality_score"
    ]
    report = filtered_listing.orderBy(
        F.desc("quality_score"), *tiebreak_cols
    ).withColumnsRenamed(listing.COLUMN_LABELS)
    report.write.csv(path, **WRITE_OPTIONS)
    return filtered_listing
