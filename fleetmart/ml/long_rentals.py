"""Predict whether a rental will be long, using features known at pickup."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, log, rint, zeroifnull

from fleetmart import star
from fleetmart.ml import linear
from fleetmart.operators.joins import skew_join
from fleetmart.sources.scratch import stage

# Pseudo-counts of one long and four short rentals smooth the odds of customers with little history.
_PRIOR_LONG, _PRIOR_SHORT = 1, 4

# Bin width for the ``habit`` log odds, so that customers with similar histories share a value.
_HABIT_BIN_WIDTH = 0.125


def build_labeled_rentals(
    facts: DataFrame, customer_dim: DataFrame, cars: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Return dated facts with only the label and pickup-time columns, keeping unmatched keys."""
    columns = (
        "rental_id",
        "car_key",
        "pickup_location_key",
        "start_date_key",
        "is_long_rental",
    )
    rentals = star.with_customer_id(facts, customer_dim, *columns, how="left")
    return star.with_car(star.with_date(rentals, date_dim), cars, "left")


@dataclass(frozen=True)
class LongRentalModel:
    """Logistic regression on branch, model, season and customer long/short counts (``habits``)."""

    pipeline: PipelineModel
    habits: DataFrame

    @classmethod
    def train(cls, rentals: DataFrame) -> "LongRentalModel":
        """Train on ``build_labeled_rentals`` output, using leave-one-out counts per customer."""
        rentals = stage(rentals)
        is_long = col("is_long_rental")
        customer_counts = stage(
            rentals.filter(isnotnull("customer_id"))
            .groupBy("customer_id")
            .agg(count_if(is_long).alias("long"), count_if(~is_long).alias("short"))
        )
        examples = skew_join(
            rentals, customer_counts, "customer_id", "left"
        ).withColumns(
            {
                "long": col("long") - is_long.cast("int"),
                "short": col("short") - (~is_long).cast("int"),
                "label": is_long,
            }
        )
        pipeline = linear.fit(
            _with_features(examples),
            LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4),
            ["habit"],
            list(linear.season_and_location_features()),
            merge_equal=True,
        )
        return cls(pipeline, customer_counts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LongRentalModel":
        """Load a saved model."""
        return cls(
            PipelineModel.load(f"{path}/pipeline"), spark.read.parquet(f"{path}/habits")
        )

    def save(self, path: str) -> None:
        """Save the model to a new folder."""
        self.habits.write.parquet(f"{path}/habits")
        self.pipeline.save(f"{path}/pipeline")

    def score(self, rentals: DataFrame) -> DataFrame:
        """Add the ``probability`` of a long rental. The label is not needed."""
        features = _with_features(
            skew_join(rentals, self.habits, "customer_id", "left")
        )
        scored = self.pipeline.transform(features)
        return scored.select(*rentals.columns, linear.positive_probability())


def _with_features(rentals: DataFrame) -> DataFrame:
    odds = (zeroifnull("long") + _PRIOR_LONG) / (zeroifnull("short") + _PRIOR_SHORT)
    binned_log_odds = rint(log(odds) / _HABIT_BIN_WIDTH) * _HABIT_BIN_WIDTH
    return rentals.withColumns(
        {**linear.season_and_location_features(), "habit": binned_log_odds}
    )
