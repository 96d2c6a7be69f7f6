"""Restaurant rankings based on the scorecard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.keyed import top_n_per_key, skew_safe_join

RANKING_COLUMNS = ("quality_score", "rating", "positive_sentiment_pct")
TIE_BREAKERS = ("place_id", "restaurant_name", "formatted_address", "city")
OUTPUT_COLUMNS = (
    "city",
    "place_id",
    "restaurant_name",
    "formatted_address",
    *RANKING_COLUMNS,
)


def ranking_order() -> list[Column]:
    """Return the sort order for all rankings: metrics descending, then identifiers as deterministic tie-breakers."""
    return [*map(F.desc, RANKING_COLUMNS), *map(F.asc_nulls_last, TIE_BREAKERS)]


def top_restaurants(mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` restaurants with their `position`. Each task keeps only its local top N."""
    top_n = mart.select(*OUTPUT_COLUMNS).orderBy(*ranking_order()).limit(count)
    return top_n.select(
        F.row_number().over(Window.orderBy(*ranking_order())).alias("position"), "*"
    )


def top_restaurants_per_city(mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` restaurants per city with their `position` in that city."""
    top_n = top_n_per_key(
        mart.select(*OUTPUT_COLUMNS), ["city"], ranking_order(), count, "position"
    )
    return top_n.select("city", "position", *OUTPUT_COLUMNS[1:])


def rank_restaurants(mart: DataFrame) -> DataFrame:
    """Compute each restaurant's `overall_rank`: one plus the number of restaurants ranked strictly higher.

    To avoid sorting the whole table in one task, tied restaurants are counted first and those counts are ranked
    within score buckets of 0.1 points. Only the bucket totals (at most 1,003 rows) go through a global
    window. The input is read twice, so pass a materialized DataFrame.
    """
    tie_count = F.col("tied")
    bucket = F.floor(
        F.greatest(F.least(F.col("quality_score") * 10, F.lit(1001)), F.lit(-1))
    )
    tie_groups = (
        mart.groupBy(*RANKING_COLUMNS)
        .agg(F.count("*").alias("tied"))
        .withColumn("band", bucket)
    )
    bucket_offsets = (
        tie_groups.groupBy("band")
        .agg(F.sum(tie_count).alias("tied"))
        .select(
            "band",
            (F.sum(tie_count).over(Window.orderBy(F.desc("band"))) - tie_count).alias(
                "in_better_bands"
            ),
        )
    )
    bucket_window = Window.partitionBy("band").orderBy(*map(F.desc, RANKING_COLUMNS))
    ranks = (
        tie_groups.withColumn(
            "better_in_band", F.sum(tie_count).over(bucket_window) - tie_count
        )
        .join(bucket_offsets, "band")
        .select(
            *RANKING_COLUMNS,
            (F.col("in_better_bands") + F.col("better_in_band") + 1).alias(
                "overall_rank"
            )
        )
    )
    return skew_safe_join(mart, ranks, RANKING_COLUMNS, nulls_match=True).select(
        "overall_rank", *OUTPUT_COLUMNS
    )
