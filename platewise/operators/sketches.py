"""Single-pass approximate aggregations over valid raw reviews that shuffle only fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.labels import review_length, sentiment_simple
from platewise.functions.text import or_default, words
from platewise.operators.keyed import union_batches

# Sketches for a few large groups are merged in two stages, so no single task receives one from every upstream task.
MERGE_FAN_IN = 64


def distinct_reviewers(reviews: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct author and place counts per city, plus an overall row with a null city.

    With 14 bits the standard error is 0.8 percent. The overall row is merged from the per-city sketches.
    """

    def sketch(column: str) -> Column:
        # Sketches ignore empty strings, so add a prefix to count them like any other value.
        return F.theta_sketch_agg(F.concat(F.lit("="), column), precision_bits).alias(
            column
        )

    per_city = reviews.groupBy("city").agg(
        F.count("*").alias("reviews"), sketch("author_url"), sketch("place_id")
    )
    overall = per_city.agg(
        or_default(F.sum("reviews"), 0).alias("reviews"),
        *(
            F.theta_union_agg(column, precision_bits).alias(column)
            for column in ("author_url", "place_id")
        ),
    )

    def estimate(column: str) -> Column:
        # A self-union trims the sketch to its nominal size, making the estimate independent of row order.
        return F.theta_sketch_estimate(F.theta_union(column, column, precision_bits))

    return union_batches([per_city, overall]).select(
        "city",
        "reviews",
        estimate("author_url").alias("reviewers"),
        estimate("place_id").alias("places"),
    )


def review_length_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p90 and p99 review length per star rating, with a relative rank error of 1 / `accuracy`."""
    length = review_length(F.col("text"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(length, list(quantiles.values()), accuracy)
    return reviews.groupBy("rating").agg(
        F.count("*").alias("reviews"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max(length).alias("max_length"),
    )


def frequent_words(
    reviews: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the words that account for at least `min_share` of each sentiment's total word count.

    There are no false negatives, and each count is accurate to within `tolerance` of the total. The sketch only
    overestimates, by less than 4 / `max_items_tracked` of the total.
    """
    max_items_tracked = round(8 / tolerance)
    top_k = int(1 / (min_share - tolerance)) + 1
    occurrences = reviews.select(
        sentiment_simple(F.col("rating")).alias("sentiment_simple"),
        F.pmod(F.spark_partition_id(), F.lit(MERGE_FAN_IN)).alias("lane"),
        "text",
    ).withColumn("word", F.explode(words(F.col("text"))))
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(max_items_tracked)
    )
    return (
        occurrences.groupBy("sentiment_simple", "lane")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "word", F.lit(max_items_tracked)
            ).alias("sketch"),
            F.count("*").alias("words"),
        )
        .groupBy("sentiment_simple")
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k)).alias(
                "top"
            ),
            F.sum("words").alias("total_words"),
        )
        .select(
            "sentiment_simple",
            F.inline("top").alias("word", "occurrences"),
            "total_words",
        )
        .filter(
            F.col("occurrences") >= F.col("total_words") * (min_share - tolerance / 2)
        )
    )
