"""Predict the expected price of a rental.

Prices are multiplicative: a car model's base rate times factors for car age, branch, season and
duration. The model is therefore a robust ridge regression on the log of the daily price.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    months_between,
    when,
    year,
)

from fleetmart import star
from fleetmart.ml import linear
from fleetmart.sources.scratch import stage

_TYPICAL_CAR_AGE = 3
_MAX_LOG_RATE = 100.0


def get_priced_rentals(
    facts: DataFrame, cars: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Return dated facts with a positive amount and duration, left-joined to the car dimension."""
    priced = facts.filter((col("amount") > 0) & (col("rental_duration_days") > 0))
    return star.with_car(star.with_date(priced, date_dim), cars, "left")


def train(
    rentals: DataFrame, huber_delta: float = 0.25, reweight_iterations: int = 2
) -> PipelineModel:
    """Train on all ``get_priced_rentals`` rows. Persist with ``save`` and ``PipelineModel.load``.

    Iterative reweighting approximates Huber loss: a rental whose log-rate residual from the last
    fit exceeds ``huber_delta`` (e.g. an amount in cents) has its influence capped at that threshold.
    """
    examples = _with_features(rentals).withColumn(
        "label", log("amount") - log("rental_duration_days")
    )
    numeric_cols = ["log_days", "car_age", "one_way", "years_elapsed"]
    categorical_cols = list(linear.season_and_location_features())
    examples = stage(examples.select("label", *numeric_cols, *categorical_cols))
    fit_args = (LinearRegression(regParam=1e-3), numeric_cols, categorical_cols)
    weight = huber_delta / greatest(expr("abs(label - prediction)"), lit(huber_delta))
    model = linear.fit(examples, *fit_args)
    for _ in range(reweight_iterations):
        model = linear.fit(model.transform(examples), *fit_args, weight=weight)
    return model


def score(model: PipelineModel, rentals: DataFrame) -> DataFrame:
    """Add ``predicted_amount``, the price per car for the whole rental. Actual prices are not used."""
    limit = lit(_MAX_LOG_RATE)
    log_rate = greatest(least("prediction", limit), -limit)
    predicted = exp(log_rate) * col("rental_duration_days")
    return model.transform(_with_features(rentals)).select(
        *rentals.columns, predicted.alias("predicted_amount")
    )


def _with_features(rentals: DataFrame) -> DataFrame:
    age = year("start_date") - col("year").cast("double")
    return rentals.withColumns(
        {
            **linear.season_and_location_features(),
            "log_days": log("rental_duration_days"),
            "car_age": when(age.between(-2, 40), age).otherwise(_TYPICAL_CAR_AGE),
            "one_way": star.is_one_way().cast("double"),
            "years_elapsed": months_between("start_date", lit("2024-01-01")) / 12,
        }
    )
