"""Test ML models on held-out rows and data with known structure. Review texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.models import aspects, sentiment, subjects
from platewise.models.text_classifier import TextClassifier
from platewise.operators import mart
from platewise.plans import learn
from platewise.sources.tables import read_table
from platewise.sources.warehouse import Warehouse
from tests.samples import make_listing, review
from tests.support import assert_same_rows, make_table, values


@pytest.fixture(scope="module")
def sample(spark, sample_data):
    return lambda name: read_table(spark, str(sample_data / "sf0.01"), name)


def test_sentiment_macro_recall_on_held_out_reviews(spark, sample, warehouse):
    raw = sample("raw_reviews")
    predictions = learn.train_sentiment(raw, warehouse)

    held_out = raw.filter(
        "rating BETWEEN 1 AND 5 AND text <> '' AND time > 0 AND time % 5 = 0"
    )
    assert predictions.count() == held_out.count()
    assert (
        predictions.filter(~F.col("confidence").between(1 / 3 - 1e-9, 1)).count() == 0
    )
    recalls = values(warehouse.read("sentiment_recall"), "recall")
    assert len(recalls) == 3 and np.mean(recalls) > 0.6

    saved_model = TextClassifier.load(
        spark, warehouse.read("sentiment_recall").first().model
    )
    assert_same_rows(
        sentiment.predict_sentiment(
            saved_model, predictions.drop("predicted", "confidence")
        ),
        predictions,
    )


@pytest.mark.parametrize(
    ("train", "truth"),
    [(learn.train_sentiment, "label"), (learn.train_rating_predictor, "actual")],
)
def test_held_out_ratings_do_not_leak_into_predictions(spark, sample, train, truth):
    raw = sample("raw_reviews").withColumn(
        "time", F.abs(F.hash("author_url", "place_id").cast("long"))
    )
    flipped = raw.withColumn(
        "rating",
        F.when(F.col("time") % 5 == 0, 6 - F.col("rating")).otherwise(F.col("rating")),
    )
    assert_same_rows(
        train(flipped, Warehouse(spark)), train(raw, Warehouse(spark)), ignore=[truth]
    )


def test_label_without_training_examples_is_never_predicted(spark, warehouse):
    rows = [review(1, text="cold soup", time=1), review(5, text="fine soup", time=2)]
    rows += [review(3, text=text, time=5) for text in ("cold", "fine", "unseen", "…")]
    held_out = learn.train_sentiment(make_table(spark, "raw_reviews", rows), warehouse)
    predictions = dict(values(held_out, "text", "predicted"))
    assert (predictions["cold"], predictions["fine"]) == ("Negative", "Positive")
    assert len(predictions) == 4 and "Neutral" not in predictions.values()


def test_rating_predictor_beats_mean_baseline(sample, warehouse):
    predicted = values(
        learn.train_rating_predictor(sample("raw_reviews"), warehouse), "predicted"
    )
    metrics = warehouse.read("rating_error").first()
    assert metrics.pairs == len(predicted) > 500
    assert metrics.rmse < 0.95 * metrics.baseline_rmse
    assert 1 <= predicted[0] <= predicted[-1] <= 5


def test_cold_start_prediction_falls_back_to_global_mean(spark, warehouse):
    rows = [
        review(2, "a", author_url="x", time=1),
        review(5, "b", author_url="y", time=1),
    ]
    rows += [review(1, "c", author_url="z", time=5)]
    assert values(
        learn.train_rating_predictor(make_table(spark, "raw_reviews", rows), warehouse),
        "predicted",
    ) == [3.5]


def test_segments_are_compact_and_stable(sample, warehouse):
    scorecard = mart.build_scorecard(sample("raw_restaurants"), sample("raw_reviews"))
    rows = learn.segment_restaurants(scorecard, warehouse).toPandas()
    features = np.column_stack(
        [rows.rating, rows.positive_sentiment_pct, np.log1p(rows.total_reviews_count)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[rows.segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (
        distances[np.arange(len(rows)), rows.segment].sum()
        <= 0.42 * (features**2).sum()
    )
    assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.98
    sizes = sorted(rows.segment.value_counts().items())
    assert values(warehouse.read("segment_profiles"), "segment", "restaurants") == sizes


def test_identical_restaurants_form_one_segment(spark, warehouse):
    listings = make_table(
        spark, "raw_restaurants", [make_listing(place) for place in "abc"]
    )
    scorecard = mart.build_scorecard(
        listings, make_table(spark, "raw_reviews", [review(5, place) for place in "ab"])
    )
    assert values(
        learn.segment_restaurants(scorecard, warehouse), "place_id", "segment"
    ) == [("a", 0), ("b", 0)]


def test_topic_model_recovers_known_topics(spark, warehouse):
    topic_words = {
        "pizzeria": "pizza dough oven basil tomato crust mozzarella slice".split(),
        "pub": "beer pint darts stout barrel quiz lager cider".split(),
        "salon": "thé gâteau théière scone infusion tasse biscuit confiture".split(),
    }
    rng = random.Random(0)

    def make_topic_review(topic: str, place_id: str | None) -> dict:
        return review(
            4,
            place_id,
            text="The " + " and the ".join(rng.sample(topic_words[topic], 4)),
        )

    rows = [make_topic_review(topic, topic) for topic in topic_words for _ in range(60)]
    rows += [make_topic_review(topic, None) for topic in ("pub", "pub", "pub", "salon")]
    rows += [
        review(4, "terse", text="PIZZA!"),
        review(4, "silent", text=None),
        review(4, "silent", text="the 🍕"),
    ]

    mixtures = learn.discover_topics(
        make_table(spark, "raw_reviews", rows), warehouse, count=3
    )

    top_words = {
        row.place_id: set(row.top_words.split(", "))
        for row in mixtures.filter("share > 0.95").collect()
    }
    assert top_words == {
        **{topic: set(words) for topic, words in topic_words.items()},
        "terse": set(topic_words["pizzeria"]),
    }
    assert values(mixtures.filter("place_id IS NULL"), "share") == pytest.approx(
        [0, 0.25, 0.75], abs=0.01
    )


def test_topic_shares_sum_to_one_per_restaurant_even_with_rare_words(
    spark, sample, warehouse
):
    rare_rows = [
        review(5, "sushi", text="Nigiri wasabi"),
        review(5, "wordless", text="the 🍕"),
    ]
    raw = sample("raw_reviews").unionByName(make_table(spark, "raw_reviews", rare_rows))
    totals = (
        learn.discover_topics(raw, warehouse)
        .groupBy("place_id", "city", "restaurant_name")
        .agg(F.sum("share"))
    )
    restaurant_count = (
        subjects.filter_reviews_with_text(raw)
        .select(*mart.MATCH_KEY)
        .distinct()
        .count()
    )
    assert values(totals, "sum(share)") == pytest.approx([1] * restaurant_count)
    assert sum(
        values(warehouse.read("topic_words").filter("word = 'wasabi'"), "weight")
    ) == pytest.approx(1)


def test_aspects_in_one_sentence_are_scored_independently(spark, sample, warehouse):
    cases = {
        "The food was delicious and the service was terrible.": "+food -service",
        "Delicious food, terrible service.": "+food -service",
        "The waiter was rude, and the pasta was delicious": "+food -service",
        "The waiter was rude and the parking was perfect": "+general -service",
        "The waiter was rude and slow": "-service",
        "The food, the wine and the service were excellent": "+drinks +food +service",
        "Great food and service, awful prices": "+food -price +service",
        "Le repas était génial et le personnel lamentable": "+food -service",
        "In addition the pasta was delicious.": "+food",
        "L'addition était lamentable.": "-price",
        "料理は美味しくなかった。": "-food",
        "店員さんは親切ではありませんでした。": "-service",
        "待ち時間は長くなかったです。": "+waiting",
        "スープは美味しかったですが、店員は親切じゃない。": "+food -service",
        "料理が美味しくて待ち時間が長い": "+food -waiting",
    }
    test_reviews = make_table(
        spark, "raw_reviews", [review(3, text, text=text) for text in cases]
    )
    result = learn.rate_aspects(
        sample("raw_reviews").unionByName(test_reviews), warehouse
    )
    verdicts = values(
        result.filter(F.col("place_id").isin(*cases)), "place_id", "aspect", "verdict"
    )
    signs = {"Positive": "+", "Neutral": "=", "Negative": "-"}
    actual = {
        text: " ".join(
            signs[label] + aspect for place, aspect, label in verdicts if place == text
        )
        for text in cases
    }
    assert actual == cases


def test_aspect_sentiment_handles_negation_across_languages(spark, warehouse):
    positive = [
        "The {} was great",
        "The {} was not bad",
        "Le {} était génial",
        "Le {} n'était pas mauvais",
    ]
    negative = [
        "The {} was bad",
        "The {} wasn't great",
        "Le {} était mauvais",
        "Le {} n'était pas du tout génial",
    ]
    rows = [
        review(rating, "teacher", text=template.format(subject))
        for rating, templates in ((5, positive), (1, negative))
        for template in templates
        for subject in ("spicy food", "repas", "service", "personnel") * 10
    ]
    rows += [
        review(3, "english", text="The food was not bad but the service wasn't great."),
        review(
            3,
            "french",
            text="Le repas était mauvais. Le personnel n'était pas mauvais !",
        ),
        review(3, "unnamed", text="Spicy and great."),
    ]

    result = learn.rate_aspects(
        make_table(spark, "raw_reviews", rows), warehouse
    ).filter("place_id <> 'teacher'")

    assert values(result, "place_id", "aspect", "verdict") == [
        ("english", "food", "Positive"),
        ("english", "service", "Negative"),
        ("french", "food", "Negative"),
        ("french", "service", "Positive"),
        ("unnamed", "food", "Positive"),
    ]


def test_clause_opinions_agree_with_held_out_ratings(sample):
    is_held_out = (F.col("time") % 5 == 0) & F.col("rating").isin(1, 2, 4, 5)
    masked = sample("raw_reviews").withColumns(
        {
            "place_id": F.when(
                is_held_out, F.concat_ws(" ", F.col("rating") > 3, "time")
            ).otherwise("taught"),
            "rating": F.when(is_held_out, 3).otherwise(F.col("rating")),
        }
    )
    opinions = aspects.extract_clause_opinions(
        subjects.filter_reviews_with_text(masked)
    ).filter("place_id <> 'taught'")
    per_review = opinions.groupBy("place_id").agg(
        (F.avg("opinion") > 0).alias("seems_good")
    )
    is_positive = F.col("place_id").startswith("true")
    recalls = per_review.groupBy(is_positive).agg(
        F.avg((F.col("seems_good") == is_positive).cast("int")).alias("recall")
    )
    assert min(values(recalls, "recall")) > 0.75


def test_aspect_detection_generalizes_beyond_seed_words(sample):
    expected = {
        "duck": "food",
        "host": "service",
        "cidre": "drinks",
        "cutlery": "cleanliness",
        "colis": "delivery",
    }
    seeds = " ".join(
        words
        for by_aspect in aspects.ASPECT_SEEDS.values()
        for words in by_aspect.values()
    )
    assert not expected.keys() & set(seeds.split())

    opinions = aspects.extract_clause_opinions(
        subjects.filter_reviews_with_text(sample("raw_reviews"))
    )
    mentions = opinions.select("aspect", F.explode("terms").alias("word")).filter(
        F.col("word").isin(*expected)
    )

    assert (
        np.mean([expected[word] == aspect for aspect, word in mentions.collect()]) > 0.9
    )
