"""Track places and reviews across snapshots. Results are independent of arrival order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.labels import valid_rating_or_null
from platewise.operators.keyed import top_n_per_key, latest_per_key, skew_safe_join
from platewise.operators.timeline import as_of_join

# Columns compared to detect changes to a place.
TRACKED_COLUMNS = ("name", "rating", "price_level")
OBSERVATION_COLUMNS = (
    "observation_id",
    "city",
    "name",
    "rating",
    "user_ratings_total",
    "price_level",
    "formatted_address",
)
REVIEW_KEY = ("place_id", "author_name", "review_timestamp")


def deduplicate_observations(observations: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the last ingested observation per place and snapshot, dropping rows with a null `place_id`."""
    with_id = observations.filter(F.isnotnull("place_id"))
    return latest_per_key(
        with_id, [*extra_keys, "place_id", "snapshot_ts"], "observation_id"
    )


def as_current_restaurants(observations: DataFrame) -> DataFrame:
    """Map observations that have a `place_id` to the schema of the current restaurants table."""
    seen_at = F.col("snapshot_ts")
    with_id = observations.filter(F.isnotnull("place_id"))
    return with_id.select(
        "place_id",
        *OBSERVATION_COLUMNS,
        seen_at.alias("first_seen"),
        seen_at.alias("last_seen"),
    )


def combine_current_restaurants(rows: DataFrame) -> DataFrame:
    """Merge to one row per place, taking the earliest `first_seen` and all other columns from the latest row."""
    return (
        rows.groupBy("place_id")
        .agg(
            F.max(F.struct("last_seen", *OBSERVATION_COLUMNS)).alias("newest"),
            F.min("first_seen").alias("first_seen"),
        )
        .select(
            "place_id",
            *(f"newest.{name}" for name in OBSERVATION_COLUMNS),
            "first_seen",
            "newest.last_seen",
        )
    )


def has_review_key() -> Column:
    """Check whether a staged review has a valid key for deduplication across snapshots."""
    return F.isnotnull("place_id") & F.coalesce(
        F.col("review_timestamp") > 0, F.lit(False)
    )


def as_current_reviews(reviews: DataFrame) -> DataFrame:
    """Map staged reviews that have a valid key to the schema of the current reviews table."""
    collected_at = F.col("collected_at")
    return reviews.filter(has_review_key()).select(
        *REVIEW_KEY,
        "rating",
        "review_text",
        collected_at.alias("first_collected_at"),
        collected_at.alias("last_collected_at"),
    )


def combine_current_reviews(rows: DataFrame) -> DataFrame:
    """Merge to one row per review, keeping the latest version and the earliest `first_collected_at`."""
    return (
        rows.groupBy(*REVIEW_KEY)
        .agg(
            F.max(F.struct("last_collected_at", "rating", "review_text")).alias(
                "newest"
            ),
            F.min("first_collected_at").alias("first_collected_at"),
        )
        .select(
            *REVIEW_KEY,
            "newest.rating",
            "newest.review_text",
            "first_collected_at",
            "newest.last_collected_at",
        )
    )


def restaurant_history(observations: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each place's name, rating and price level.

    A new version starts when an observation differs from the previous one. Deduplication leaves one row
    per place and snapshot, so a place's full history fits in one window partition.
    """
    place_window = Window.partitionBy("place_id").orderBy("snapshot_ts")
    tracked = F.struct(*TRACKED_COLUMNS)
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("place_id").orderBy("version")
    )
    return (
        deduplicate_observations(observations)
        .withColumn("is_change", ~tracked.eqNullSafe(F.lag(tracked).over(place_window)))
        .withColumn("version", F.count_if("is_change").over(place_window).cast("int"))
        .groupBy("place_id", "version", *TRACKED_COLUMNS)
        .agg(
            F.min("snapshot_ts").alias("valid_from"), F.count("*").alias("observations")
        )
        .select(
            "place_id",
            "version",
            *TRACKED_COLUMNS,
            "valid_from",
            valid_to.alias("valid_to"),
            "observations",
        )
    )


def snapshot_changes(observations: DataFrame) -> DataFrame:
    """Return the places added, removed or changed between consecutive snapshots of each city.

    Each observation is exploded into two rows: the new side of its own snapshot's diff and the old side of
    the next one. Grouping by place and snapshot pair then pivots both sides into one row.
    """
    run_key = ["city", "snapshot_ts"]
    window = Window.partitionBy("city").orderBy("snapshot_ts")
    adjacent_ts = {
        "previous_ts": F.lag("snapshot_ts").over(window),
        "next_ts": F.lead("snapshot_ts").over(window),
    }
    runs = observations.select(*run_key).distinct().withColumns(adjacent_ts)
    joined = skew_safe_join(
        deduplicate_observations(observations, "city"), runs, run_key, "inner"
    )

    def diff_side(start: str, end: str, is_new: bool) -> Column:
        snapshot_pair = F.col(start).alias("previous_ts"), F.col(end).alias(
            "snapshot_ts"
        )
        return F.struct(*snapshot_pair, F.lit(is_new).alias("is_new"))

    sides = F.array(
        diff_side("previous_ts", "snapshot_ts", is_new=True),
        diff_side("snapshot_ts", "next_ts", is_new=False),
    )
    old = F.col("old")
    new = F.col("new")
    is_new = F.col("is_new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diff_key = ("city", "snapshot_ts", "place_id", "previous_ts")
    return (
        joined.select(
            "city",
            "place_id",
            F.struct(*TRACKED_COLUMNS).alias("values"),
            F.inline(sides),
        )
        .dropna(subset=["previous_ts", "snapshot_ts"])
        .groupBy(*diff_key)
        .agg(
            F.max(F.when(~is_new, F.col("values"))).alias("old"),
            F.max(F.when(is_new, F.col("values"))).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *diff_key,
            change_type.alias("change_type"),
            *(
                F.col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in TRACKED_COLUMNS
                for side in ("old", "new")
            ),
        )
    )


def rating_at_review_time(
    dated_reviews: DataFrame, observations: DataFrame
) -> DataFrame:
    """As-of join each review that has a `place_id` to the place's rating in the latest preceding snapshot."""
    reviews = dated_reviews.filter(F.isnotnull("place_id")).select(
        "place_id", "author_name", "reviewed_at", F.col("rating").alias("review_rating")
    )
    ratings = deduplicate_observations(observations).select(
        "place_id", "snapshot_ts", "rating"
    )
    return as_of_join(
        reviews, ratings, "place_id", "reviewed_at", "snapshot_ts"
    ).select(
        *reviews.columns,
        F.col("version.valid_from").alias("snapshot_ts"),
        F.col("version.rating").alias("listing_rating"),
    )


def two_latest_ratings(observations: DataFrame) -> DataFrame:
    """Return each place's two latest valid ratings, one per snapshot. This operation is idempotent."""
    rated = observations.filter(valid_rating_or_null(F.col("rating")).isNotNull())
    deduplicated = deduplicate_observations(
        rated.select("place_id", "snapshot_ts", "observation_id", "rating")
    )
    return top_n_per_key(
        deduplicated, ["place_id"], [F.desc("snapshot_ts")], 2, "recency"
    ).drop("recency")


def pair_latest_ratings(latest_ratings: DataFrame) -> DataFrame:
    """Pivot each place's two latest ratings into current and previous columns, dropping places with only one."""
    return (
        latest_ratings.groupBy("place_id")
        .agg(
            F.max("snapshot_ts").alias("snapshot_ts"),
            F.max_by("rating", "snapshot_ts").alias("rating"),
            F.min("snapshot_ts").alias("previous_ts"),
            F.min_by("rating", "snapshot_ts").alias("previous_rating"),
        )
        .filter(F.col("previous_ts") < F.col("snapshot_ts"))
    )
