"""Review breakdowns by sentiment, rating, month, length and keyword."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.labels import KEYWORDS, WordLists, is_negative, is_positive
from platewise.functions.text import words
from platewise.operators.keyed import top_n_per_key, skew_safe_join, union_batches
from platewise.schemas import INT, TEXT, struct_of
from platewise.sources.tables import create_settings_table


def sentiment_aggregates() -> list[Column]:
    """Return aggregate expressions for the rated, positive and negative review counts and the mean rating."""
    rating = F.col("rating")
    return [
        F.count(rating).alias("reviews"),
        F.count_if(is_positive(rating)).alias("positive_reviews"),
        F.count_if(is_negative(rating)).alias("negative_reviews"),
        F.avg(rating).alias("avg_rating"),
    ]


def sentiment_distribution(reviews: DataFrame) -> DataFrame:
    """Return the count and share of staged reviews per sentiment. The global window covers at most three rows."""
    counts = reviews.groupBy("sentiment_simple").agg(F.count("*").alias("reviews"))
    return counts.withColumn(
        "share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy())
    )


def review_rating_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per star rating."""
    return (
        reviews.filter(F.isnotnull("rating"))
        .groupBy("rating")
        .agg(F.count("*").alias("reviews"))
    )


def review_length_analysis(reviews: DataFrame) -> DataFrame:
    """Aggregate staged reviews by length category and sentiment, with each group's share of its sentiment."""
    length_stats = reviews.groupBy("review_length_category", "sentiment_simple").agg(
        F.count("*").alias("reviews"),
        F.avg("review_length").alias("avg_length"),
        F.max("review_length").alias("max_length"),
        F.count_if("is_detailed_review").alias("detailed_reviews"),
    )
    sentiment_total = F.sum("reviews").over(Window.partitionBy("sentiment_simple"))
    return length_stats.withColumn(
        "share_of_sentiment", F.col("reviews") / sentiment_total
    )


def sentiment_trend_monthly(
    dated_reviews: DataFrame, trailing_months: int = 3
) -> DataFrame:
    """Compute monthly sentiment per city, with the positive share for the previous month and the trailing period.

    The windows use calendar-month ranges over each city's monthly totals, so missing months count towards the frame.
    """
    month = F.trunc(F.col("reviewed_at").cast("date"), "month").alias("review_month")
    month_window = Window.partitionBy("city").orderBy(
        F.year("review_month") * 12 + F.month("review_month")
    )

    def positive_share(start_offset: int, end_offset: int) -> Column:
        frame = month_window.rangeBetween(start_offset, end_offset)
        return F.sum("positive_reviews").over(frame) / F.sum("reviews").over(frame)

    return (
        dated_reviews.groupBy("city", month)
        .agg(*sentiment_aggregates())
        .select(
            "city",
            "review_month",
            "reviews",
            "avg_rating",
            F.try_divide("positive_reviews", "reviews").alias("positive_share"),
            F.try_divide("negative_reviews", "reviews").alias("negative_share"),
            positive_share(-1, -1).alias("previous_positive_share"),
            positive_share(1 - trailing_months, 0).alias("trailing_positive_share"),
        )
    )


def sliding_sentiment(dated_reviews: DataFrame, days: int = 7) -> DataFrame:
    """Aggregate sentiment per city over sliding windows of `days` days starting each midnight. Supports streaming."""
    windowed = dated_reviews.groupBy(
        "city", F.window("reviewed_at", f"{days} days", "1 day")
    )
    metrics = windowed.agg(*sentiment_aggregates())
    return metrics.select(
        "city", F.col("window.start").alias("window_start"), *metrics.columns[2:]
    )


def keyword_sentiment(reviews: DataFrame, keywords: WordLists = KEYWORDS) -> DataFrame:
    """Aggregate the sentiment of valid raw reviews that mention each keyword, in a single pass over the text."""
    pairs = list(
        dict.fromkeys(
            (word, group)
            for group, group_words in keywords.items()
            for word in group_words
        )
    )
    placeholder_rows = create_settings_table(
        reviews.sparkSession,
        ({"keyword": word, "keyword_group": group} for word, group in pairs),
        struct_of(keyword=TEXT, keyword_group=TEXT, rating=INT),
    )
    text = F.col("lower_text")
    match_exprs = [
        F.when(text.contains(word.lower()), F.struct(F.lit(word), F.lit(group)))
        for word, group in pairs
    ]
    matches = F.array(*match_exprs).cast(
        "array<struct<keyword: string, keyword_group: string>>"
    )
    mentions = (
        reviews.select("rating", F.lower("text").alias("lower_text"))
        .select("rating", F.inline(matches))
        .filter(F.isnotnull("keyword"))
    )
    return (
        union_batches([placeholder_rows, mentions])
        .groupBy("keyword", "keyword_group")
        .agg(*sentiment_aggregates())
    )


def restaurant_keywords(
    reviews: DataFrame, count: int = 3, min_reviews: int = 2
) -> DataFrame:
    """Return the `count` most distinctive words in each place's valid raw reviews.

    A word's score is the number of the place's reviews containing it, multiplied by the place's share of all
    reviews containing it. Word counts are pre-aggregated per place before any shuffle.
    """
    place_counts = (
        reviews.filter(F.isnotnull("place_id"))
        .select(
            "place_id", F.explode(F.array_distinct(words(F.col("text")))).alias("word")
        )
        .groupBy("place_id", "word")
        .agg(F.count("*").alias("place_reviews"))
    )
    totals = place_counts.groupBy("word").agg(
        F.sum("place_reviews").alias("all_reviews")
    )
    freq = F.col("place_reviews")
    scored = skew_safe_join(
        place_counts.filter(freq >= min_reviews), totals, ["word"], nulls_match=True
    ).withColumn("score", freq.cast("double") * freq / F.col("all_reviews"))
    top_words = top_n_per_key(
        scored, ["place_id"], [F.desc("score"), "word"], count, "position"
    )
    return top_words.select(
        "place_id", "position", "word", "place_reviews", "all_reviews", "score"
    )
