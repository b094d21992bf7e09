"""Predict which customers will rent again within a given horizon."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    isnotnull,
    log1p,
    when,
)

from fleetmart.functions.dates import date_array, date_literal
from fleetmart.ml import linear
from fleetmart.sources.scratch import stage

HORIZON_DAYS = 90


def predict_return_probabilities(
    rentals: DataFrame,
    cutoff: date = linear.DEFAULT_CUTOFF,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict the probability that each pre-cutoff customer rents again within the horizon.

    ``rentals`` must have ``customer_id`` and ``start_date``. The model trains on two earlier
    snapshots whose labels were known by the cutoff: the latest possible one, and the same season a
    year earlier. The returned ``rented_again`` is the actual outcome and is not used for prediction.
    """
    training_cutoffs = {
        cutoff - timedelta(horizon),
        cutoff - timedelta(max(horizon, 365)),
    }
    snapshots = stage(
        _build_customer_features(rentals, sorted({cutoff, *training_cutoffs}), horizon)
    )
    is_scoring_cutoff = col("cutoff") == date_literal(cutoff)
    features = {
        "recency": log1p("recency_days"),
        "tenure": log1p("tenure_days"),
        "last_quarter": log1p("rentals_90d"),
        "last_year": log1p("rentals_365d"),
        "idle_share": col("recency_days") / col("tenure_days"),
    }
    snapshots = snapshots.withColumns(features)
    model = linear.fit(
        snapshots.filter(~is_scoring_cutoff).withColumn("label", col("rented_again")),
        LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4),
        list(features),
        merge_equal=True,
    )
    return model.transform(snapshots.filter(is_scoring_cutoff)).select(
        "customer_id", "recency_days", "rented_again", linear.positive_probability()
    )


def _build_customer_features(
    rentals: DataFrame, cutoffs: list[date], horizon: int
) -> DataFrame:
    """Build customer features as of each cutoff, labeled by whether they rented within the horizon."""
    days_before = datediff("cutoff", "start_date")
    past_rental_age = when(days_before > 0, days_before)
    return (
        rentals.withColumn("cutoff", explode(date_array(cutoffs)))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(past_rental_age).alias("recency_days"),
            F.max(past_rental_age).alias("tenure_days"),
            count_if(past_rental_age <= 90).alias("rentals_90d"),
            count_if(past_rental_age <= 365).alias("rentals_365d"),
            bool_or(days_before.between(1 - horizon, 0)).alias("rented_again"),
        )
        .filter(isnotnull("recency_days"))
    )
