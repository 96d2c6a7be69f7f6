"""Tests that sketch estimates stay within their stated error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from platewise.operators import sketches
from platewise.queries import reviews as queries
from tests.support import assert_same_rows, run_sql

VALID_REVIEWS_SQL = "FROM raw_reviews WHERE rating BETWEEN 1 AND 5"


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.1")


def test_approx_distinct_counts_are_within_tolerance_on_sample_data(spark, data_dir):
    exact = run_sql(
        f"SELECT city, count(*), count(DISTINCT author_url), count(DISTINCT place_id) {VALID_REVIEWS_SQL} GROUP BY ROLLUP (city)",
        data_dir,
    )
    estimates = {
        row.city: row[1:]
        for row in queries.approx_distinct_reviewers(spark, data_dir).collect()
    }
    assert len(estimates) == exact.num_rows
    for city, row_count, *distinct_counts in (
        row.values() for row in exact.to_pylist()
    ):
        assert estimates[city][0] == row_count
        assert list(estimates[city][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=3
        )


def test_distinct_counts_above_sketch_capacity_ignore_duplicates_and_order(spark):
    reviews_df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, "small").otherwise("large").alias("city"),
        (F.col("id") % 200_000).cast("string").alias("author_url"),
        F.when(F.col("id") % 2 == 0, "").alias("place_id"),
    )
    estimates_df = sketches.distinct_reviewers(reviews_df)
    overall = estimates_df.filter("city IS NULL").first()
    assert (overall.reviewers, overall.places) == (pytest.approx(200_000, rel=0.05), 1)
    assert_same_rows(
        sketches.distinct_reviewers(reviews_df.union(reviews_df).repartition(5)),
        estimates_df,
        ignore=["reviews"],
    )


def test_length_quantiles_are_within_rank_tolerance(spark, data_dir):
    lengths = run_sql(
        f"SELECT rating, list_sort(list(coalesce(length(text), 0))) {VALID_REVIEWS_SQL} GROUP BY rating",
        data_dir,
    )
    lengths = dict(row.values() for row in lengths.to_pylist())
    estimates = queries.approx_review_length_quantiles(spark, data_dir).collect()
    assert sorted(row.rating for row in estimates) == sorted(lengths)
    for row in estimates:
        sorted_lengths = lengths[row.rating]
        rank_tolerance = int(0.002 * row.reviews)
        assert (row.reviews, row.max_length) == (
            len(sorted_lengths),
            sorted_lengths[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank = int(quantile * row.reviews)
            assert (
                estimate
                in sorted_lengths[rank - rank_tolerance - 1 : rank + rank_tolerance + 1]
            )


def test_finds_all_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    def encode_as_word(number):
        return F.translate(
            F.lpad(number.cast("string"), 7, "0"), "0123456789", "abcdefghij"
        )

    row_id = F.col("id")
    text = F.concat_ws(
        " ",
        encode_as_word(row_id + 1000),
        F.upper(encode_as_word(F.floor(1000 ** F.rand(1)))),
        F.lit("a b"),
    )
    rating = F.when(row_id % 4 == 0, 1).otherwise(5)
    reviews_df = spark.range(200_000, numPartitions=6).select(
        rating.alias("rating"), text.alias("text")
    )
    exact_counts = defaultdict(Counter)
    for review_rating, review_text in reviews_df.collect():
        exact_counts["Positive" if review_rating == 5 else "Negative"].update(
            review_text.lower().split()[:2]
        )

    estimates = sketches.frequent_words(reviews_df).collect()

    for label, counts in exact_counts.items():
        total, estimates_by_word = counts.total(), {
            row.word: row for row in estimates if row.sentiment_simple == label
        }
        assert (
            {word for word, count in counts.items() if count >= 0.005 * total}
            <= estimates_by_word.keys()
            != set()
        )
        for word, row in estimates_by_word.items():
            assert counts[word] >= 0.004 * total
            assert (row.occurrences, row.total_words) == (
                pytest.approx(counts[word], abs=0.001 * total),
                total,
            )
