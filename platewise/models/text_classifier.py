"""Multinomial naive Bayes over hashed terms, with single-pass training and a fixed model size."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from platewise.schemas import DOUBLE, TEXT, struct_of
from platewise.sources.storage import Folder, checkpoint
from platewise.sources.tables import create_settings_table

HASH_BUCKETS = 1 << 16
LABELS_FILE = "labels.json"

# Each task emits one count vector per label, so the number of tasks is capped in proportion to cluster size.
TASKS_PER_CORE = 4


def _hash_terms(
    df: DataFrame, buckets: int, terms: Column | str = "terms"
) -> DataFrame:
    hasher = HashingTF(
        inputCol="hashed_terms", outputCol="features", numFeatures=buckets
    )
    return hasher.transform(
        df.withColumn("hashed_terms", F.col(terms) if isinstance(terms, str) else terms)
    )


def _aggregate_by_label(
    examples: DataFrame, labels: Sequence[str], buckets: int
) -> DataFrame:
    """Compute sufficient statistics per `label`: total `weight`, weighted term count (`size`) and mean `features`.

    Invalid examples are grouped under a null label, since a filter would evaluate expensive labels and terms twice.
    """
    weight = (F.col("weight") if "weight" in examples.columns else F.lit(1)).cast(
        "double"
    )
    is_valid = F.col("label").isin(*labels) & (F.size("terms") > 0)
    return (
        _hash_terms(
            examples, buckets, F.when(is_valid, F.col("terms")).otherwise(F.array())
        )
        .coalesce(
            TASKS_PER_CORE * examples.sparkSession.sparkContext.defaultParallelism
        )
        .groupBy(F.when(is_valid, F.col("label")).alias("label"))
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * F.size("terms")).alias("size"),
            Summarizer.mean(F.col("features"), weight).alias("features"),
        )
    )


@dataclass(frozen=True)
class TextClassifier:
    """A naive Bayes classifier that predicts a label from a `terms` column."""

    model: NaiveBayesModel
    labels: list[str]

    @classmethod
    def fit(
        cls, examples: DataFrame, labels: Sequence[str], buckets: int = HASH_BUCKETS
    ) -> "TextClassifier":
        """Fit on the `terms` of examples whose `label` is in `labels`, using the `weight` column if present.

        Classes are balanced to the same total term weight so that frequent labels do not dominate. A label
        without examples is never predicted; if there are no examples at all, all labels are equally likely.
        """
        spark = examples.sparkSession
        label_stats = checkpoint(_aggregate_by_label(examples, labels, buckets)).dropna(
            subset=["label"]
        )
        class_sizes = dict(label_stats.select("label", "size").collect())
        model_labels = [label for label in labels if label in class_sizes] or list(
            labels
        )
        label_index = (
            F.array_position(F.lit(model_labels), F.col("label")).cast("int") - 1
        )
        if class_sizes:
            class_weights = [
                sum(class_sizes.values()) / len(class_sizes) / class_sizes[label]
                for label in model_labels
            ]
            label_stats = label_stats.withColumn(
                "weight", F.col("weight") * F.get(F.lit(class_weights), label_index)
            )
        else:
            placeholder_rows = (
                {"terms": [], "label": label, "weight": 1.0} for label in model_labels
            )
            schema = struct_of(terms=ArrayType(TEXT), label=TEXT, weight=DOUBLE)
            label_stats = _hash_terms(
                create_settings_table(spark, placeholder_rows, schema), buckets
            )
        return cls(
            NaiveBayes(weightCol="weight").fit(
                label_stats.withColumn("label", label_index)
            ),
            model_labels,
        )

    def predict(self, df: DataFrame, terms: Column | str = "terms") -> DataFrame:
        """Add the most likely label as `predicted`, and its probability as `confidence`."""
        # Each model output costs a vector UDT round trip, so derive the prediction and probability from the raw scores.
        scores_only_params = {
            self.model.probabilityCol: "",
            self.model.predictionCol: "",
        }
        scores = F.col("_scores")
        max_score = F.col("_best")
        return (
            self.model.transform(
                _hash_terms(df, self.model.numFeatures, terms), scores_only_params
            )
            .withColumn("_scores", F.unwrap_udt("rawPrediction")["values"])
            .withColumn("_best", F.array_max(scores))
            .select(
                *df.columns,
                F.get(
                    F.lit(self.labels),
                    F.array_position(scores, max_score).cast("int") - 1,
                ).alias("predicted"),
                (
                    1
                    / sum(
                        F.exp(scores[index] - max_score)
                        for index in range(len(self.labels))
                    )
                ).alias("confidence"),
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory."""
        self.model.save(path)
        Folder(spark, path).create_text(LABELS_FILE, json.dumps(self.labels))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a saved classifier."""
        return cls(
            NaiveBayesModel.load(path),
            json.loads(Folder(spark, path).read_text(LABELS_FILE)),
        )
