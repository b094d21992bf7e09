"""Machine learning jobs. Models with a cutoff train on the rentals before it and score the rest."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetmart import star
from fleetmart.functions.dates import date_literal
from fleetmart.ml import (
    anomalies,
    forecast,
    long_rentals,
    pricing,
    recommendations,
    retention,
    segments,
)
from fleetmart.ml.linear import DEFAULT_CUTOFF
from fleetmart.plans import inputs
from fleetmart.sources.warehouse import Warehouse, read_table, read_tables


def rental_amount_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    saved: str | None = None,
) -> DataFrame:
    """Train and save a pricing model, and predict amounts for rentals on or after the cutoff.

    Useful for quoting and for checking charged prices. Set ``saved`` to a model directory to score
    without training.
    """
    tables = read_tables(spark, data_dir, "rentals_fact", "car_dim", "date_dim")
    train_df, test_df = _split_at_cutoff(pricing.get_priced_rentals(*tables), cutoff)
    if saved:
        model = PipelineModel.load(saved)
    else:
        model = pricing.train(train_df)
        model.save(Warehouse(spark, data_dir, target).new_model_folder("rental_amount"))
    return pricing.score(model, test_df).select(
        "rental_id", "amount", "predicted_amount"
    )


def long_rental_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    saved: str | None = None,
) -> DataFrame:
    """Train and save a long-rental classifier, and score rentals on or after the cutoff.

    Predicts at pickup which cars will be out for more than a week. Set ``saved`` to a model
    directory to score without training.
    """
    tables = read_tables(
        spark, data_dir, "rentals_fact", "customer_dim", "car_dim", "date_dim"
    )
    train_df, test_df = _split_at_cutoff(
        long_rentals.build_labeled_rentals(*tables), cutoff
    )
    if saved:
        model = long_rentals.LongRentalModel.load(spark, saved)
    else:
        model = long_rentals.LongRentalModel.train(train_df)
        model.save(Warehouse(spark, data_dir, target).new_model_folder("long_rental"))
    return model.score(test_df).select("rental_id", "is_long_rental", "probability")


def customer_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of renting again within 90 days of the cutoff.

    Identifies valuable customers at risk of churn. The result includes the actual outcome.
    """
    tables = read_tables(spark, data_dir, "rentals_fact", "customer_dim", "date_dim")
    return retention.predict_return_probabilities(
        star.customer_rentals(*tables), cutoff
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by rental frequency, spend and behaviour.

    Useful for targeting offers. Segment assignment is deterministic.
    """
    tables = read_tables(spark, data_dir, "rentals_fact", "customer_dim")
    return segments.with_segments(segments.build_customer_profiles(*tables))


def car_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend five car models that each customer had not rented before the cutoff.

    Useful for offers and upgrades. Combines the customer's make preferences with popularity.
    """
    tables = read_tables(spark, data_dir, "rentals_fact", "customer_dim", "date_dim")
    train_df, _ = _split_at_cutoff(star.customer_rentals(*tables, "car_key"), cutoff)
    return recommendations.recommend(train_df, read_table(spark, data_dir, "car_dim"))


def location_demand_forecast(
    spark: SparkSession, data_dir: str, origin: date = forecast.DEFAULT_ORIGIN
) -> DataFrame:
    """Forecast daily pickups per location for four weeks from ``origin``, alongside the actuals.

    Useful for staff and fleet planning. The forecast uses only data from before ``origin``.
    """
    table_names = ("rentals_fact", "location_dim", "date_dim")
    facts, locations, date_dim = read_tables(spark, data_dir, *table_names)
    demand = forecast.daily_demand(facts, locations, date_dim)
    return forecast.forecast_demand(demand, locations, origin)


def rental_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming rental for anomalies against the stored facts, and report the reason.

    Review the highest scores first when checking for fraud and data entry errors.
    """
    return anomalies.score_rentals(
        inputs.rentals(spark, data_dir),
        read_table(spark, data_dir, "rentals_fact"),
        inputs.read_dimensions(spark, data_dir),
    )


def _split_at_cutoff(rentals: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("start_date") < date_literal(cutoff)
    return rentals.filter(is_before_cutoff), rentals.filter(~is_before_cutoff)
