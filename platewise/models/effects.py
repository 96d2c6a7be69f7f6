"""Additive rating model: global mean + place effect + author effect.

The effects are fitted by alternating updates. Each is shrunk towards zero as if it had a few extra ratings equal to
the mean, which regularizes places and authors with few reviews. Effects are DataFrames, so they scale with the data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import fingerprint, or_default
from platewise.operators.keyed import skew_safe_join
from platewise.schemas import DOUBLE, struct_of
from platewise.sources.storage import checkpoint
from platewise.sources.tables import create_settings_table
from platewise.sources.warehouse import Warehouse

PLACE, AUTHOR = "place_id", "author_url"
SHRINKAGE = 5

# Iterations in one query plan reuse the same two shuffles of the pairs; lineage is truncated between plans.
PASSES_PER_PLAN = 5


def aggregate_author_place_ratings(reviews: DataFrame) -> DataFrame:
    """Aggregate valid raw reviews per author and place into a mean rating (`stars`) and earliest time (`first_time`)."""
    return (
        reviews.dropna(subset=[AUTHOR, PLACE])
        .groupBy(AUTHOR, PLACE)
        .agg(F.avg("rating").alias("stars"), F.min("time").alias("first_time"))
    )


def _author_key() -> Column:
    """Return a truncated hash of the author URL. It shuffles and sorts much faster than long URLs with a common prefix."""
    return F.substring(fingerprint(AUTHOR), 1, 16).alias("author")


def _estimate_effects(
    residuals: DataFrame, key: str, other_effects: DataFrame | None, shrinkage: float
) -> DataFrame:
    """Estimate the `effect` per `key`, after subtracting `other_effects` if provided."""
    residual = F.col("residual")
    if other_effects is not None:
        residuals = skew_safe_join(
            residuals, other_effects, other_effects.columns[:1], nulls_match=True
        )
        residual = residual - F.col("effect")
    return residuals.groupBy(key).agg(
        (F.sum(residual) / (F.count("*") + shrinkage)).alias("effect")
    )


@dataclass(frozen=True)
class RatingEffects:
    """A fitted rating model: the global mean and the `effect` of each place and author."""

    mean: float
    places: DataFrame
    authors: DataFrame

    @classmethod
    def fit(
        cls, pairs: DataFrame, iterations: int, shrinkage: float = SHRINKAGE
    ) -> "RatingEffects":
        """Fit the model on the materialized output of `aggregate_author_place_ratings`.

        Author effects start at zero. Each iteration updates the place effects, then the author effects.
        """
        if iterations < 1:
            raise ValueError("Fitting needs at least one pass")
        mean = pairs.agg(or_default(F.avg("stars"), 3.0)).first()[0]
        residuals = checkpoint(
            pairs.select(
                _author_key(), PLACE, (F.col("stars") - mean).alias("residual")
            )
        )
        author_effects = None
        for iteration in range(1, iterations + 1):
            place_effects = _estimate_effects(
                residuals, PLACE, author_effects, shrinkage
            )
            if iteration % PASSES_PER_PLAN == 0 or iteration == iterations:
                place_effects = checkpoint(place_effects)
            author_effects = _estimate_effects(
                residuals, "author", place_effects, shrinkage
            )
        return cls(mean, place_effects, author_effects)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the `predicted` rating, clamped to [1, 5]. Unseen authors and places have an effect of zero."""
        joined = skew_safe_join(
            pairs.select("*", _author_key()),
            self.places.toDF(PLACE, "place_effect"),
            [PLACE],
        )
        joined = skew_safe_join(
            joined, self.authors.toDF("author", "author_effect"), ["author"]
        )
        rating = (
            or_default("place_effect", 0.0)
            + or_default("author_effect", 0.0)
            + self.mean
        )
        return joined.select(
            *pairs.columns,
            F.greatest(F.least(rating, F.lit(5.0)), F.lit(1.0)).alias("predicted")
        )

    def save(self, warehouse: Warehouse) -> None:
        """Save the model as three warehouse tables."""
        mean_table = create_settings_table(
            warehouse.spark, [{"mean": self.mean}], struct_of(mean=DOUBLE)
        )
        warehouse.replace_all(
            rating_mean=mean_table,
            place_effects=self.places,
            author_effects=self.authors,
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> "RatingEffects":
        """Load a saved model from the warehouse."""
        mean = warehouse.read("rating_mean").first()[0]
        return cls(
            mean, warehouse.read("place_effects"), warehouse.read("author_effects")
        )


def compute_adjusted_ratings(reviews: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each place's mean rating, and its rating adjusted for author bias and small-sample noise."""
    pairs = checkpoint(aggregate_author_place_ratings(reviews).drop("first_time"))
    model = RatingEffects.fit(pairs, iterations)
    return (
        pairs.groupBy(PLACE)
        .agg(F.count("*").alias("reviewers"), F.avg("stars").alias("mean_rating"))
        .join(model.places, PLACE)
        .select(
            PLACE,
            "reviewers",
            "mean_rating",
            (F.col("effect") + model.mean).alias("adjusted_rating"),
        )
    )


def compute_rmse(predictions: DataFrame, baseline: float) -> DataFrame:
    """Return one row with the root mean squared error of the predictions and of a constant `baseline`."""

    def rmse(prediction: Column | float) -> Column:
        return F.sqrt(F.avg((F.col("actual") - prediction) ** 2))

    return predictions.agg(
        F.count("*").alias("pairs"),
        rmse(F.col("predicted")).alias("rmse"),
        rmse(baseline).alias("baseline_rmse"),
    )
