"""Restaurant segmentation using k-means on rating, sentiment and popularity."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.sources.storage import checkpoint

METRIC_COLUMNS = ("rating", "positive_sentiment_pct", "total_reviews_count")


def _feature_columns() -> dict[str, Column]:
    return {
        "rating": F.col("rating"),
        "positive_sentiment_pct": F.col("positive_sentiment_pct"),
        "log_total_reviews": F.log1p("total_reviews_count"),
    }


def restaurant_segments(mart: DataFrame, count: int = 5, seed: int = 0) -> DataFrame:
    """Assign each rated and reviewed restaurant to a `segment`, numbered by ascending centroid rating.

    Features are standardized to mean 0 and variance 1. Restaurants with identical features are fitted as one
    weighted point. Ratings and percentages have one decimal place, so k-means iterates over far fewer rows than
    the mart contains.
    """
    is_eligible = (
        F.col("rating").between(1, 5)
        & (F.col("reviews_collected") > 0)
        & (F.col("total_reviews_count") >= 0)
    )
    restaurants = checkpoint(
        mart.filter(is_eligible).select(
            "city", "place_id", "restaurant_name", *METRIC_COLUMNS
        )
    )
    features = _feature_columns().values()
    stats = restaurants.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return restaurants.withColumn("segment", F.lit(0))

    scaled = [
        (feature - mean) / (stddev or math.inf)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    vector = array_to_vector(F.array(*scaled)).alias("features")
    points = checkpoint(
        restaurants.groupBy(*METRIC_COLUMNS)
        .count()
        .sortWithinPartitions(*METRIC_COLUMNS)
        .select(vector, "count")
    )
    model = KMeans(k=count, weightCol="count", seed=seed, maxIter=100, tol=1e-2).fit(
        points
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(restaurants.select("*", vector))
    return predictions.select(
        *restaurants.columns, F.get(segment_ids, "prediction").alias("segment")
    )


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, in unscaled feature units."""
    centroid = (
        F.avg(feature).alias(name) for name, feature in _feature_columns().items()
    )
    return segmented.groupBy("segment").agg(
        F.count("*").alias("restaurants"), *centroid
    )
