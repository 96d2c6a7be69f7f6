"""Tests that the classifier matches standard naive Bayes and trains in a single pass. All terms are synthetic."""

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from platewise.functions import language
from platewise.models.text_classifier import TextClassifier

EXAMPLES = [
    (["good", "good", "soup"], "yes", 2.0),
    (["fine"], "yes", 1.0),
    (["bad", "soup"], "no", 3.5),
]
IGNORED_EXAMPLES = [
    (["odd"], None, 1.0),
    (["odd"], "other", 1.0),
    ([], "yes", 1.0),
    (None, "no", 1.0),
]
SCHEMA = "terms array<string>, label string, weight double"


def test_examples_are_read_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    examples_rdd = spark.sparkContext.parallelize(EXAMPLES, 2).map(
        lambda row: read_count.add(1) or row
    )
    TextClassifier.fit(spark.createDataFrame(examples_rdd, SCHEMA), ["no", "yes"])
    assert read_count.value == len(EXAMPLES)


def test_model_and_confidence_match_standard_naive_bayes(spark):
    examples_df = spark.createDataFrame(EXAMPLES, SCHEMA)
    indexed_df = examples_df.withColumn("label", (F.col("label") == "yes").cast("int"))
    features_df = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=64
    ).transform(indexed_df)
    reference_model = NaiveBayes(weightCol="weight").fit(features_df)

    classifier = TextClassifier.fit(
        spark.createDataFrame(EXAMPLES + IGNORED_EXAMPLES, SCHEMA),
        ["no", "unseen", "yes"],
        64,
    )

    np.testing.assert_allclose(
        classifier.model.theta.toArray(), reference_model.theta.toArray()
    )
    actual = classifier.predict(examples_df).collect()
    expected = reference_model.transform(features_df).collect()
    assert [row.predicted for row in actual] == ["yes", "yes", "no"]
    assert [row.confidence for row in actual] == pytest.approx(
        [max(row.probability) for row in expected]
    )


def test_phrase_keeps_leading_comma_even_at_clause_start(spark):
    phrases_by_clause = F.transform(
        language.clauses(
            F.lit("Soup and tea, and pie but dear!, no. 安くて良いですが遅い")
        ),
        language.phrases,
    )
    assert spark.range(1).select(phrases_by_clause).first()[0] == [
        ["soup", "tea", ", and pie"],
        ["dear"],
        [", no"],
        [" 安くて", "良いです"],
        ["遅い"],
    ]
